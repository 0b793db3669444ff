"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

1. Words of all whole texts are counted in the tasks and the counts are added up.
2. Two words that differ by one letter agree before and behind it. A word is cut into ``PIECES`` parts, and for each part the word
   is filed under what stands before and behind that part, so near words always meet in one group, which is small.
3. A task takes some thousand filed words at a time and builds a bit-sliced position index: for each position and letter, one bit per word
   that has the letter there. All words are looked up at once: sets of words without an error and with one replaced, missing or
   additional letter are carried from letter to letter by a few operations on whole machine words.
4. Bits are in order of frequency, so the first bit left is the most frequent near word. Counts and first bits of all groups
   are put together by word; no pairs are written.

Words are stretches of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased. Null and empty texts have none. Repeated rows count
each time. Time grows with the length of a word, so a text that is a single word of many thousand letters is slow but whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.graph import groups
from chairside.llm.storage import written
from chairside.llm.words import slices

LEAST_LETTERS, LEAST_COUNT = 5, 3
PIECES = 3
BLOCK_WORDS = 2048
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_OTHERS = re.compile("[^A-Za-zÀ-ÿ]")
_BLOCK_CELLS = 1 << 22
_PIECE = 1 << 20
_KNOWN_WORDS = 200_000
_LOWER = {c: c + 32 for c in range(65, 91)}


def ascii_lower(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(_LOWER)


def pieces(text: str) -> Iterator[str]:
    """A text in parts of about a million characters that cut no word."""
    a = 0
    while a < len(text):
        stop = _OTHERS.search(text, a + _PIECE)
        b = stop.start() if stop else len(text)
        yield text[a:b]
        a = b


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it stands in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                for piece in pieces(text.as_py() or ""):
                    seen.update(LETTERS.findall(piece))
                    if len(seen) > _KNOWN_WORDS:
                        yield table(seen)
                        seen.clear()
        yield table(seen)

    def table(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(map(ascii_lower, seen), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets over a list of words: which have a given letter at a given position, and which have a given length."""

    def __init__(self, words: list[str]):
        self.codes, self.sizes = _codes(words), np.array([len(w) for w in words])
        self.width = -(-len(words) // 64)
        self._at: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def bits(self, marks: np.ndarray) -> np.ndarray:
        """Rows of one mark per word as rows of 64-bit sets."""
        packed = np.zeros((len(marks), self.width * 8), dtype=np.uint8)
        found = np.packbits(marks, axis=1, bitorder="little")
        packed[:, :found.shape[1]] = found
        return packed.view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters``, the words that have it at ``position``."""
        if position not in self._at:
            column = self.codes[:, position] if 0 <= position < self.codes.shape[1] else np.zeros(len(self.codes), np.uint32)
            there = np.unique(column[column > 0])
            self._at[position] = there, np.vstack([self.bits(column == there[:, None]), np.zeros((1, self.width), np.uint64)])
            self._at.pop(position - 3, None)
        there, sets = self._at[position]
        row = np.searchsorted(there, letters)
        row[there[np.minimum(row, len(there) - 1)] != letters if len(there) else slice(None)] = len(there)
        return sets[row]

    def one_error(self, words: list[str], among: np.ndarray, agree_at_most: np.ndarray) -> np.ndarray:
        """For each of ``words``, the indexed words within its set ``among`` that differ from it by exactly one letter replaced, missing or
        additional, and that don't share its first ``agree_at_most`` letters (0: no such condition)."""
        codes, sizes = _codes(words), np.array([len(w) for w in words])
        lengths = self.bits(self.sizes == np.arange(codes.shape[1] + 2)[:, None])
        same = np.tile(self.bits(np.ones((1, len(self.sizes)), dtype=bool)), (len(words), 1))
        replaced, extra, missing = (np.zeros_like(same) for _ in range(3))
        result, alike = np.zeros_like(same), np.zeros_like(same)
        for i in range(codes.shape[1]):
            here, behind, ahead = (self.having(i + shift, codes[:, i]) for shift in (0, -1, 1))
            extra = extra & behind | same
            replaced = replaced & here | same & ~here
            missing = (missing | same) & ahead
            same = same & here
            done = np.flatnonzero(sizes == i + 1)
            result[done] = replaced[done] & lengths[i + 1] | extra[done] & lengths[i] | (missing[done] | same[done]) & lengths[i + 2]
            agreed = agree_at_most == i + 1
            alike[agreed] = same[agreed]
        return result & among & ~alike


def _codes(words: list[str]) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1)


def _filed(words: DataFrame, least_letters: int) -> DataFrame:
    """Each word under its surroundings of each part, once as the shorter or equal of two near words and once as the longer.

    ``letters`` is the length of the shorter word and ``stop`` the end of the part in it, 0 for the last part.
    """
    # Rows are multiplied first: one expression for all parts stays small enough for the JVM to compile.
    cuts = F.array(*(F.struct(F.lit(less).alias("less"), F.lit(j).alias("j")) for less in (0, 1) for j in range(PIECES)))
    less, j = F.col("less"), F.col("j")
    shorter = F.length("word") - less
    start, stop = (F.floor(shorter * k / PIECES).cast("int") for k in (j, j + 1))
    around = F.concat_ws("/", j.cast("string"), F.substring("word", F.lit(1), start), F.substring("word", less + stop + 1, shorter - stop))
    return (words.select("word", "n", F.explode(cuts).alias("cut")).select("word", "n", "cut.*")
            .where((shorter >= least_letters) & (start < stop))  # a part without letters adds nothing
            .select("word", "n", shorter.alias("letters"), F.when(j < PIECES - 1, stop).otherwise(0).alias("stop"), around.alias("around")))


def _dealt(words: DataFrame, least_letters: int) -> DataFrame:
    """The filed words that share their place with another one, dealt out and sorted by ``group``. A large group is cut into blocks, and each
    block is looked up in each."""
    filed, place = _filed(words, least_letters), ["letters", "around"]
    shared = filed.groupBy(*place).count().where("count > 1").select(*place, F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    own, all_blocks = F.pmod(F.xxhash64("word"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    role = lambda index, asked: F.struct(index.alias("index"), asked.alias("asked"), (index == F.col("own")).alias("indexed"), (asked == F.col("own")).alias("looked_up"))
    roles = F.array_union(F.transform(all_blocks, lambda b: role(b, F.col("own"))), F.transform(all_blocks, lambda b: role(F.col("own"), b)))
    dealt = (filed.join(shared, place).withColumn("own", own)
             .select("word", "n", "letters", "stop", "around", F.explode(roles).alias("r")).select("word", "n", "letters", "stop", "around", "r.*"))
    group = ["letters", "around", "index", "asked"]
    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .select("word", "n", "stop", "letters", "indexed", "looked_up", F.xxhash64(*group).alias("group")))


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) with a near word: ``word``, ``n_near`` and ``nearest``, the near word of largest ``n``
    (the first in code-point order of equals) as a struct of ``n`` and ``word``."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for group in groups(batches, "group"):
            if group.num_rows < 2:
                continue
            if held and (rows + group.num_rows > BLOCK_WORDS or (rows + group.num_rows) * group["letters"][0].as_py() > _BLOCK_CELLS):
                yield _looked_up(pa.concat_tables(held))
                held, rows = [], 0
            held.append(group)
            rows += group.num_rows
        if held:
            yield _looked_up(pa.concat_tables(held))

    found = _dealt(words, least_letters).mapInArrow(look_up, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("nearest"))


def _looked_up(rows: pa.Table) -> pa.RecordBatch:
    """Near words within each group of ``rows``."""
    word, n, stop = np.array(rows["word"].to_pylist(), dtype=object), rows["n"].to_numpy(), rows["stop"].to_numpy()
    _, group = np.unique(rows["group"].to_numpy(), return_inverse=True)
    indexed, asked = (np.flatnonzero(rows[c].to_numpy()) for c in ("indexed", "looked_up"))
    indexed = np.array(sorted(indexed.tolist(), key=lambda i: (-n[i], word[i])), dtype=np.int64)
    if not len(indexed) or not len(asked):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64(), pa.string())], ["word", "n_near", "near_n", "near_word"])
    index = PositionIndex(word[indexed].tolist())
    sizes = np.array([len(w) for w in word[asked]])
    letters = rows["letters"].to_numpy()
    # Of a group's words with the longer length, only pairs with shorter ones belong to it.
    short = index.bits((index.sizes == letters[indexed])[None, :])
    among = index.bits(group[indexed] == np.arange(group.max() + 1)[:, None])[group[asked]]
    among[sizes > letters[asked]] &= short
    near = index.one_error(word[asked].tolist(), among, stop[asked])
    count = np.bitwise_count(near).sum(1, dtype=np.int64)
    hit = np.flatnonzero(count)
    first = (near[hit] != 0).argmax(1)
    lowest = near[hit, first]
    best = indexed[first * 64 + np.bitwise_count((lowest & -lowest) - np.uint64(1))]
    return pa.RecordBatch.from_arrays([pa.array(word[asked][hit], pa.string()), pa.array(count[hit]), pa.array(n[best]), pa.array(word[best], pa.string())],
                                      ["word", "n_near", "near_n", "near_word"])


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, from ``word`` and ``form``. Steps double with each round."""
    reached = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = written(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of at least ``least_letters`` letters that stands at least ``least_count`` times in ``documents``.

    ``form`` is its near word of largest count (of equals the first in code-point order), if that is at least twice as frequent, with its count
    ``form_n``; else both are null. ``root`` is reached by following forms to the last, and is the word itself if it has none.
    ``n`` counts the word and ``n_near`` its near words.
    """
    words = written(word_counts(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    near = near_words(words, least_letters)
    twice = F.col("nearest.n") >= 2 * F.col("n")
    formed = written(words.join(near, "word", "left").select(
        "word", F.when(twice, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(twice, F.col("nearest.n")).alias("form_n")), "near-words")
    roots = with_roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
