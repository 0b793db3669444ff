"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

1. Each text becomes the set of its distinct word shingles and a sketch: per register, the smallest of the set's
   hashes on an exponentially spaced scale, one byte. Sketches of parts merge by taking the larger registers.
   Texts with equal sets are one class from here on, however many copies there are.
2. Bands of registers are hashed; classes that share a band are compared on all registers. The likelihood of the
   observed larger, smaller and equal registers, with both set sizes known, tells whether the similarity may reach
   the threshold. The test leaves a margin of about six standard deviations, so it sorts out only the hopeless.
3. Groups connected by such candidates get their full sets once, and links are confirmed on them.

Groups too large for one task are cut into blocks, and every two blocks meet in a task of their own. No pairs are
written: a task returns each member with the smallest one it is linked to, directly or not. At the default sizes
a pair at the threshold shares no band with a probability below one in a million.

Words are what stands between blanks, with A-Z lower-cased. A text with fewer words than a shingle is one shingle;
null texts and texts without words have an empty set and link with nothing. ``doc_id`` names a document: rows that
repeat an id count as one node. Rows with a null id are returned with a null component and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.graph import components, groups, in_block_pairs, linked_to_least
from chairside.llm.storage import written
from chairside.llm.words import NOT_BLANK, Words, mix, signed, slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_REGISTERS = 30, 4
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.1
MARGIN = 0.2
BLOCK_MEMBERS = 1500
BLOCK_SHINGLES = 1 << 20

_SCALE_SHIFT = 32  # keeps registers of single-element sets above zero
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted within it, and their numbers."""
    words = Words(texts, NOT_BLANK, lower=True)
    all_starts = words.windows(size)
    whole = np.flatnonzero((words.counts > 0) & (words.counts < size))
    hashes = words.runs(all_starts, size)
    at = np.searchsorted(all_starts, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    for i, h in zip(whole.tolist(), words.runs(words.first[whole], words.counts[whole])):
        sets[i] = np.array([h])
    return np.concatenate(sets) if sets else hashes, np.array([len(s) for s in sets], dtype=np.int64)


def registers_of(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of registers per set: the smallest hash as a step on a scale of powers of ``BASE``."""
    out = np.zeros((len(sizes), REGISTERS), dtype=np.uint8)
    filled = np.flatnonzero(sizes)
    if len(filled):
        begin = (np.cumsum(sizes) - sizes)[filled]
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for j in range(REGISTERS):
            least = np.minimum.reduceat(short * _FACTORS[j] + _OFFSETS[j], begin)
            exponential = -np.log1p(-(least + 0.5) / 2.0**32)
            out[filled, j] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + _SCALE_SHIFT, 0, 255)
    return out


def may_reach(similarity: float, own: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity of a set with each of ``others`` is at least ``similarity``.

    The log-likelihood of the counts of larger, smaller and equal registers is concave in the similarity, so its
    slope at the threshold tells on which side the maximum lies.
    """
    larger, smaller = (own > others).sum(1), (own < others).sum(1)
    equal = REGISTERS - larger - smaller
    u, v = n / (n + sizes), sizes / (n + sizes)
    c, log_base = (BASE - 1) / BASE, np.log(BASE)
    j = np.minimum(similarity, np.minimum(n, sizes) / np.maximum(n, sizes) * (1 - 1e-9))
    left = [1 - c * np.maximum(x - y * j, 1e-12) for x, y in ((u, v), (v, u))]
    p = [-np.log(x) / log_base for x in left]
    slope = [-c * y / (x * log_base) for x, y in zip(left, (v, u))]
    gain = larger * slope[0] / p[0] + smaller * slope[1] / p[1] - equal * (slope[0] + slope[1]) / (1 - p[0] - p[1])
    return (gain >= 0) & (np.minimum(n, sizes) >= similarity * np.maximum(n, sizes))


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest id that it reaches
    over links of at least ``percent`` % similarity, itself included) and ``kept`` (it is that document)."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, sizes = shingle_sets(batch.column("text"), shingle_words)
            upto = np.cumsum(sizes)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h)]) for h in (shingles, mix(shingles))]
            table = registers_of(shingles, sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *(pa.array(signed(s[upto] - s[upto - sizes])) for s in sums),
                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), len(sizes), [None, pa.py_buffer(table)]).cast(pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    sketches = written(docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                      .agg(F.min("doc_id").alias("class_id"), F.first("registers").alias("registers")), "classes")

    links = _confirmed(docs, classes, _candidates(classes, percent), shingle_words, percent)
    reached = components(links)
    named = classes.join(reached, classes.class_id == reached.node, "left").select(*same, F.coalesce("component", "class_id").alias("component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return (sketches.drop("registers").join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes that may be similar enough, as members and the smallest class they lead to."""
    band = lambda i: F.xxhash64(F.lit(i), F.expr(f"substring(registers, {i * BAND_REGISTERS + 1}, {BAND_REGISTERS})"))
    rows = classes.select("class_id", F.explode(F.array(*(band(i) for i in range(BANDS)))).alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("class_id")).alias("who")).where("members > 1")
    # Similar classes share many bands; of bands with the same members one is enough.
    shared = shared.groupBy("members", "who").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).alias("blocks")
    met = (rows.join(shared.select("band", blocks), "band")
           .join(classes.select("class_id", "n_shingles", "registers"), "class_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "pair"):
            ids, sizes = group["class_id"].to_numpy(), group["n_shingles"].to_numpy()
            table = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            found = linked_to_least(ids, lambda i: may_reach(percent / 100 - MARGIN, table[i], sizes[i], table, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return in_block_pairs(met, "band", "blocks", "class_id").mapInArrow(compare, "a long, b long")


def _confirmed(docs: DataFrame, classes: DataFrame, candidates: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links confirmed on full sets within the groups that candidates connect."""
    grouped = written(components(candidates), "candidate-groups")
    sizes = (grouped.join(classes, grouped.node == classes.class_id).groupBy("component")
             .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")))
    wanted = grouped.join(sizes, "component").withColumnRenamed("node", "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, n = shingle_sets(batch.column("text"), shingle_words)
            offsets = np.concatenate([[0], np.cumsum(n * 8)]).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(shingles)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "component", "blocks")), packed],
                                             ["doc_id", "component", "blocks", "shingles"])

    full = (docs.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "component", "blocks", "text")
            .mapInArrow(sets, "doc_id long, component long, blocks long, shingles binary"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "pair"):
            ids = group["doc_id"].to_numpy()
            found = linked_to_least(ids, _SetIndex(group["shingles"].to_pylist(), percent).linked)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return in_block_pairs(full, "component", "blocks", "doc_id").mapInArrow(confirm, "a long, b long")


class _SetIndex:
    """Sets with, for each element, the sets that hold it."""

    def __init__(self, packed: list[bytes], percent: int):
        self.sizes, self.percent = np.array([len(p) // 8 for p in packed]), percent
        _, element = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
        self.elements = np.split(element, np.cumsum(self.sizes)[:-1])
        self.holders = np.repeat(np.arange(len(packed)), self.sizes)[np.argsort(element, kind="stable")]
        self.upto = np.concatenate([[0], np.cumsum(np.bincount(element))])

    def linked(self, i: int) -> np.ndarray:
        a, n = self.upto[self.elements[i]], np.diff(self.upto)[self.elements[i]]
        at = np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)
        common = np.bincount(self.holders[at], minlength=len(self.sizes))
        return 100 * common >= self.percent * (self.sizes + self.sizes[i] - common)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of a data folder's documents: shingles of three words, similarity of 85 % or more."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
