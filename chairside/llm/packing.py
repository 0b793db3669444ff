"""Sequence packing as a cutting-stock problem solved by column generation.

1. Every text is tokenized whole, with an end token, and stored. Documents longer than a sequence are cut into full
   sequences and a rest.
2. The lengths of all rests are counted in classes of ``UNIT`` tokens. A linear program over patterns (how many rests of
   each class share a sequence) minimises the number of sequences: a knapsack prices new patterns with the program's
   dual values until none helps. Only the histogram, at most ``capacity / UNIT`` counts, comes to the driver.
3. The patterns are broadcast. Each task ranks the rests it reads by class and fills patterns in the proportions of the
   plan, rounded down. What rounding leaves over waits for the next batch; at the end of a task it is laid end to end and
   cut where a sequence is full, so at most one sequence per task is mostly padding.

Null texts are empty and consist of their end token. Each row is a document of its own, repeated rows too.
"""

from __future__ import annotations

import functools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.storage import written
from chairside.llm.words import NOT_BLANK, Words, slices, text_bytes

CAPACITY = 4096
UNIT = 16
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
KNOWN_WORDS = 1_000_000
PLACED_BYTES = 4 << 20
_SEQUENCE_BITS = 33


_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of ASCII letters and of the Latin letters whose first UTF-8 byte is C3 (all but the signs x and :)."""
    letter = _LETTER[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
    letter[second] = letter[second - 1] = True
    return letter


def _between_letters_and_stops(data: np.ndarray) -> np.ndarray:
    letter, stop = _letters(data), _STOP[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = letter[1:] & stop[:-1] | stop[1:] & letter[:-1]
    return cut


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that drop white space, fold case and part letters from stops.

    Each distinct word is tokenized once and remembered in sorted arrays, up to ``KNOWN_WORDS`` words. Words of letters
    alone are tokenized many at a time; the vocabulary's end-of-word suffix shows where each ends.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32
        self.closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.begin = np.empty(0, self.width), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the number of each text's."""
        raw, _ = text_bytes(texts)
        # Special tokens are found before case is folded, so texts that may hold one keep their case.
        words = Words(texts, NOT_BLANK, lower=b"<|" not in raw.tobytes(), cuts=_between_letters_and_stops)
        distinct, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self._forget()
        found = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = found < len(self.known)
        new[inside] = self.known[found[inside]] != distinct[inside]
        if new.any():
            self._learn(words, distinct[new], at[new], found[new])
        word = self.place[np.searchsorted(self.known, distinct)][which]
        sizes = self.begin[word + 1] - self.begin[word]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.begin[word] - upto[:-1], sizes)]
        return ids, upto[words.first[1:]] - upto[words.first[:-1]]

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray, before: np.ndarray) -> None:
        strange = np.concatenate([[0], np.cumsum(~_letters(words.data))])
        plain = strange[words.ends[at]] == strange[words.starts[at]]
        spelled = lambda which: [words.data[a:b].tobytes() for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist())]
        texts = [b" ".join(spelled(at[plain])).decode(), *(w.decode() for w in spelled(at[~plain]))]
        letters, *others = (np.array(e.ids, self.width) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ends = np.flatnonzero(self.closing[letters]) + 1
        sizes = np.concatenate([np.diff(ends, prepend=0), [len(o) for o in others]]).astype(np.int64)
        place = np.empty(len(at), dtype=np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = len(self.begin) - 1 + np.arange(len(at))
        self.known, self.place = np.insert(self.known, before, hashes), np.insert(self.place, before, place)
        self.ids = np.concatenate([self.ids, letters, *others])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that words stay known from task to task."""
    return WordTokenizer(path)


def tokenized(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 16-bit if all ids fit, else 32-bit) of each row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        for batch in slices(batches, "text"):
            ids, sizes = own.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)]) * ids.itemsize
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes + 1), packed.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids binary")


def patterns(demand: np.ndarray, tolerance: float = 1e-3) -> list[tuple[float, np.ndarray]]:
    """Sequences to fill with each pattern, most used first, to place ``demand[i]`` pieces of ``i + 1`` units.

    A sequence holds ``len(demand)`` units. Gilmore-Gomory column generation: the basis starts with patterns of one
    class each; the pattern worth most at the current dual values enters until none is worth more than a sequence.
    """
    room = len(demand)
    classes = np.flatnonzero(demand)
    if not len(classes):
        return []
    sizes, need = classes + 1, demand[classes].astype(float)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(40 * room):
        worth = inverse.sum(0)
        best, pick = np.zeros(room + 1), np.full(room + 1, -1)
        for r in range(int(sizes[0]), room + 1):
            n = np.searchsorted(sizes, r, side="right")
            gain = best[r - sizes[:n]] + worth[:n]
            k = int(gain.argmax())
            best[r], pick[r] = max((gain[k], k), (best[r - 1], -1))
        if best[room] <= 1 + tolerance:
            break
        column, r = np.zeros(len(classes)), room
        while r > 0:
            if pick[r] < 0:
                r -= 1
            else:
                column[pick[r]] += 1
                r -= int(sizes[pick[r]])
        step, used = inverse @ column, inverse @ need
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        inverse[out] /= step[out]
        others = np.arange(len(classes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
    used = inverse @ need
    plan = []
    for j in np.argsort(-used):
        if used[j] > 0:
            full = np.zeros(room, dtype=np.int64)
            full[classes] = basis[:, j].round()
            plan.append((float(used[j]), full))
    return plan


class _Packer:
    """Places the pieces of one task. ``rows`` collects doc index, start, length, sequence and offset in it."""

    def __init__(self, plan: list[tuple[float, np.ndarray]], capacity: int, unit: int, first: int):
        self.plan, self.capacity, self.unit, self.next = plan, capacity, unit, first
        self.demand = sum((n * p for n, p in plan), np.zeros(capacity // unit))
        self.waiting: dict[int, list] = defaultdict(list)

    def place(self, pieces: list[tuple]) -> list[tuple]:
        """Pieces are (document, start, ids, ...); returned with sequence and offset when a pattern takes them."""
        out = []
        for piece in pieces:
            if len(piece[2]) == self.capacity:
                out.append((*piece, self.next, 0))
                self.next += 1
            else:
                self.waiting[-(-len(piece[2]) // self.unit) - 1].append(piece)
        there = np.array([len(self.waiting[i]) for i in range(len(self.demand))])
        share = there.sum() / max(self.demand.sum(), 1)
        for exact in (True, False):  # first in the proportions of the plan, then whatever is still complete
            for n, pattern in self.plan:
                used = np.flatnonzero(pattern)
                times = int((there[used] // pattern[used]).min())
                times = min(times, int(n * share)) if exact else times
                there[used] -= times * pattern[used]
                for _ in range(times):
                    at = 0
                    for i in used.tolist():
                        for _ in range(pattern[i]):
                            piece = self.waiting[i].pop()
                            out.append((*piece, self.next, at))
                            at += len(piece[2])
                    self.next += 1
        return out

    def rest(self) -> list[tuple]:
        """What is still waiting, laid end to end and cut at the end of each sequence."""
        out, at = [], 0
        for doc, start, ids, *more in (p for i in sorted(self.waiting, reverse=True) for p in self.waiting[i]):
            while len(ids):
                n = min(len(ids), self.capacity - at)
                out.append((doc, start, ids[:n], *more, self.next, at))
                start, ids, at = start + n, ids[n:], at + n
                if at == self.capacity:
                    self.next, at = self.next + 1, 0
        return out


def pack(spark: SparkSession, documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, unit: int = UNIT,
         end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents placed in sequences of at most ``capacity`` tokens, each token in exactly one piece.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0).
    ``tokenizer`` is the path of a tokenizer file that executors can read.
    """
    tokens = written(tokenized(documents, tokenizer, end_id), "tokens")
    rest = F.col("n_tokens") % capacity
    lengths = tokens.where(rest > 0).groupBy(F.ceil(rest / unit).alias("units")).count().collect()
    demand = np.zeros(capacity // unit, dtype=np.int64)
    for row in lengths:
        demand[row["units"] - 1] = row["count"]
    shared = spark.sparkContext.broadcast(patterns(demand))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(shared.value, capacity, unit, TaskContext.get().partitionId() << _SEQUENCE_BITS)
        for batch in slices(batches, "ids", PLACED_BYTES):
            pieces = []
            for doc, n, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids"))):
                ids = np.frombuffer(packed, dtype="<u2" if len(packed) == 2 * n else "<u4")
                pieces += [(doc, a, ids[a:a + capacity], n) for a in range(0, n, capacity)]
            yield from _piece_rows(packer.place(pieces), schema)
        yield from _piece_rows(packer.rest(), schema)

    doc_id = tokens.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", _arrow(doc_id)), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])
    return tokens.mapInArrow(place, f"doc_id {doc_id.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long, length long")


def _arrow(kind):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def _piece_rows(pieces: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(pieces), 5000):
        doc, start, ids, n, sequence, offset = zip(*pieces[a:a + 5000])
        columns = [doc, start, [x.astype("<u4").tobytes() for x in ids], n, sequence, offset, [len(x) for x in ids]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of a data folder packed into sequences of 4096 tokens, each piece with a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer file ``word_bpe_49k.json``; by default it is taken from ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
