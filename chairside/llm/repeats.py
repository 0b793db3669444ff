"""Substring deduplication: remove passages of ``window`` or more words that also stand elsewhere.

The corpus is its own reference, parsed in the manner of relative Lempel-Ziv factoring. Every text is cut into
overlapping blocks at anchors that its words alone decide (the smallest hash of a short word run within each
window), so equal passages are cut alike wherever they stand, and every window belongs to exactly one block.
All blocks are indexed by anchor. A block that equals an indexed block elsewhere is a factor: all its windows
are duplicates, and neighbouring factors merge into one duplicate span. Where a match breaks off, that is
where blocks share an anchor and then differ, the windows at this factor boundary are compared one by one.
Nothing is sampled: the result equals comparing all windows of all texts.

Only hashes are shuffled, one row per block (about one per 14 words) and one per boundary window. They are counted
with map-side aggregation and joined back, so a passage held by a third of all documents needs no large group.

Each row is a document of its own: repeated rows are duplicates of each other, and all of their long passages go.
Null texts have no words; texts shorter than a window stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.storage import written
from chairside.llm.words import NOT_BLANK, Words, joined, mix, signed, slices

WINDOW = 35
ANCHOR_WORDS = 8
_POSITION = np.uint64((1 << 28) - 1)


def _blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """The blocks of a slice: first window, number of windows, anchor hash and hash of all words covered."""
    first_words = words.windows(window)
    if not len(first_words):
        return (first_words,) * 2 + (np.empty(0, np.uint64),) * 2
    size = min(ANCHOR_WORDS, window)
    anchors = words.runs(np.arange(len(words) - size + 1), size)
    # Leftmost smallest anchor of each window: hash in the upper bits, position in the lower, minimum by doubling.
    least = (anchors & ~_POSITION) | np.arange(len(anchors), dtype=np.uint64)
    span, width = 1, window - size + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[first_words] & _POSITION).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != at[:-1]
    begin = np.flatnonzero(new)
    n = np.diff(np.append(begin, len(at)))
    lo, at = first_words[begin], at[begin]
    covered = words.runs(lo, n + window - 1)
    return lo, n, anchors[at], mix(covered ^ mix(((at - lo) << 32 | n).astype(np.uint64)))


def remove_repeats(spark: SparkSession, documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one blank.

    A word goes if any run of ``window`` words that covers it also starts at another place, in the same
    document or another one; all windows are judged on the texts as given.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), NOT_BLANK, lower=False)
            lo, n, anchor, block = _blocks(words, window)
            text = np.searchsorted(words.first, lo, side="right") - 1
            keys = batch.column("row_key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[text]), pa.array((lo - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(signed(anchor)), pa.array(signed(block))], ["row_key", "lo", "n", "anchor", "block"])

    # The blocks are cut once to count anchors and again to join the counts: that costs less than keeping a table of them.
    blocks = docs.mapInArrow(cut, "row_key long, lo int, n int, anchor long, block long")

    # Anchors seen once are unique text. Counts and shared blocks are written, so that each join has plain shuffles on both
    # sides, which adaptive execution can split where an anchor is very common.
    anchors = blocks.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("block") != F.max("block")).alias("varied"))
    anchors = written(anchors.where("times > 1").drop("times"), "text-anchors")
    shared = written(blocks.join(anchors.hint("shuffle_hash"), "anchor"), "text-blocks")

    # If all blocks of an anchor are equal, each is a factor as a whole.
    whole = shared.where("not varied").select("row_key", "lo", "n", F.lit(False).alias("check"))
    # Among differing blocks, those seen twice are factors too; one of each kind is compared with the other kinds.
    varied = shared.where("varied").drop("varied")
    kinds = varied.groupBy("anchor", "block").agg(F.count("*").alias("times"), F.min(F.struct("row_key", "lo")).alias("one"))
    varied = varied.join(written(kinds, "text-block-kinds").hint("shuffle_hash"), ["anchor", "block"])
    whole = whole.union(varied.where("times > 1").select("row_key", "lo", "n", F.lit(False)))
    unsure = varied.where("times = 1 or (one.row_key = row_key and one.lo = lo)").select("row_key", "lo", "n", F.lit(True))
    marks = written(whole.union(unsure), "text-factors")

    def of_rows(rows: DataFrame) -> DataFrame:
        """Runs of windows gathered per document; their number is bounded by the document's own length."""
        return rows.groupBy("row_key").agg(F.collect_set(F.struct("lo", "n")).alias("runs"))

    def boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), NOT_BLANK, lower=False)
            lo, n, text = _runs(batch.column("runs"))
            text, starts = np.repeat(text, n), np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = starts + words.first[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("row_key").to_numpy()[text]), pa.array(starts.astype(np.int32)),
                 pa.array(signed(words.runs(at, window))), pa.array(signed(words.runs(at, window, kind=1)))],
                ["row_key", "lo", "a", "b"])

    to_check = docs.join(of_rows(marks.where("check")).hint("shuffle_hash"), "row_key")
    windows = written(to_check.select("row_key", "text", "runs")
                      .mapInArrow(boundary_windows, "row_key long, lo int, a long, b long"), "text-windows")
    twice = windows.groupBy("a", "b").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    found = windows.join(written(twice, "text-repeated-windows").hint("shuffle_hash"), ["a", "b"]).select("row_key", "lo", F.lit(1).alias("n"))
    removed = of_rows(marks.where("not check").select("row_key", "lo", "n").union(found))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), NOT_BLANK, lower=False)
            lo, n, text = _runs(batch.column("runs"))
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, lo + words.first[text], 1)
            np.add.at(change, lo + words.first[text] + n + window - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            upto = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts.astype(np.int64)),
                 pa.array(upto[words.first[1:]] - upto[words.first[:-1]]), joined(words, ~gone)],
                ["doc_id", "n_words", "n_removed", "kept"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return (docs.join(removed.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "runs")
            .mapInArrow(keep, f"doc_id {doc_id}, n_words long, n_removed long, kept string"))


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and row index of every run in a column of run lists."""
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    runs = column.flatten()
    return (runs.field("lo").to_numpy().astype(np.int64), runs.field("n").to_numpy().astype(np.int64),
            np.repeat(np.arange(len(sizes)), sizes))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document of a data folder without its repeated passages, as a digest."""
    rest = remove_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
