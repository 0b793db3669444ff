"""Benchmark decontamination: find test-set text in training documents and cut it out.

The benchmark's n-grams are hashed into a set that is broadcast; every document is scanned whole, each
window is looked up, and hits are verified on the words themselves. Words are runs of lower-cased ASCII
letters, digits and non-ASCII characters. An item with fewer than ``ngram`` words is one window of its own
length; an item without words never matches.

The broadcast set is built from at most ``SET_BYTES`` of benchmark text. That much takes about 100 MB in each worker, and 600 MB on
the driver while it is built. A larger benchmark is cut by a hash
of its rows into as many parts as that takes and the documents are scanned once per part. Every part sees the
original texts; passages are cut out only when the hits of all parts are known.

Null or empty documents have no words and no hits. Repeated items count once per item id; items with a null
id mark words as hit but are not listed. Each row is judged by itself, so repeated documents get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.words import ALPHANUMERIC, Words, joined, lists, slices

NGRAM = 10
SET_BYTES = 16 << 20
_FILTER_BITS = 22


class _Grams(NamedTuple):
    """The different windows of one length, by hash: where one of each starts, and the items that hold it."""

    hashes: np.ndarray
    sample: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    cells: np.ndarray  # the upper bits of each hash mark a cell of this small table, which most windows fail to hit


class BenchmarkGrams:
    """The n-grams of benchmark items, by length of the window, in arrays that take about six times the memory of the text."""

    def __init__(self, ids: list, texts: list, ngram: int):
        words = Words(pa.array(texts, pa.large_string()), ALPHANUMERIC, lower=True)
        words = Words(joined(words, np.ones(len(words), dtype=bool)), ALPHANUMERIC, lower=False)
        self.ids, self.text = ids, words.data.tobytes()
        self.starts, self.ends = words.starts.astype(np.int32), words.ends.astype(np.int32)
        self.by_length: dict[int, _Grams] = {}
        for n in np.unique(np.minimum(words.counts, ngram)).tolist():
            starts = words.windows(n) if n else words.starts[:0]
            item = words.text_of[starts]
            own = np.minimum(words.counts, ngram)[item] == n
            starts, item = starts[own], item[own]
            if not len(starts):
                continue
            a, b = words.runs(starts, n), words.runs(starts, n, kind=1)
            order = np.lexsort((item, b, a))
            a, b, starts, item = a[order], b[order], starts[order], item[order]
            new = np.ones(len(a), dtype=bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            listed = new.copy()
            listed[1:] |= item[1:] != item[:-1]  # an item that repeats a window holds it once
            cells = np.zeros(1 << _FILTER_BITS, dtype=bool)
            cells[a >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[n] = _Grams(a[new], starts[new].astype(np.int32), np.append(np.flatnonzero(new[listed]), listed.sum()).astype(np.int32),
                                       item[listed].astype(np.int32), cells)

    def holders(self, n: int, at: int, window: bytes) -> set | None:
        """Ids of the items that hold ``window``, whose hash is that of place ``at``; None if it only has an equal hash."""
        grams = self.by_length[n]
        for k in range(at, len(grams.hashes)):
            if grams.hashes[k] != grams.hashes[at]:
                break
            s = grams.sample[k]
            if self.text[self.starts[s]:self.ends[s + n - 1]] == window:
                return {self.ids[i] for i in grams.items[grams.first_item[k]:grams.first_item[k + 1]].tolist()}
        return None


def _joined(words: Words, start: int, n: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start:start + n], words.ends[start:start + n]))


def _scan(words: Words, grams: BenchmarkGrams) -> tuple[np.ndarray, list[set]]:
    """Which words are hit, and the items found in each text."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    items: list[set] = [set() for _ in words.counts]
    for n, known in grams.by_length.items():
        starts = words.windows(n)
        found = words.runs(starts, n)
        near = known.cells[found >> np.uint64(64 - _FILTER_BITS)]
        starts, found = starts[near], found[near]
        at = np.minimum(np.searchsorted(known.hashes, found), len(known.hashes) - 1)
        same = known.hashes[at] == found
        starts, at = starts[same], at[same]
        texts = np.searchsorted(words.first, starts, side="right") - 1
        seen: dict[bytes, set | None] = {}
        for s, k, t in zip(starts.tolist(), at.tolist(), texts.tolist()):
            raw = words.data[words.starts[s]:words.ends[s + n - 1]].tobytes()
            if raw not in seen:
                seen[raw] = grams.holders(n, k, _joined(words, s, n))
            if seen[raw] is not None:
                items[t] |= seen[raw]
                change[s] += 1
                change[s + n] -= 1
    return np.cumsum(change[:-1]) > 0, items


def _parts(benchmark: DataFrame, ngram: int, set_bytes: int) -> Iterator[BenchmarkGrams]:
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // set_bytes) or 1
    for k in range(parts):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) if parts > 1 else rows
        got = part.toArrow()
        yield BenchmarkGrams(got.column("item_id").to_pylist(), got.column("text").to_pylist(), ngram)


def find_benchmark_text(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, ngram: int = NGRAM,
                        set_bytes: int = SET_BYTES) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, the hit words' positions as runs ``hits`` (start, end exclusive)
    and the ids of the benchmark ``items`` found, as text in text order."""
    return _with_hits(spark, documents.select("doc_id", "text"), benchmark, ngram, set_bytes).drop("text")


def _with_hits(spark: SparkSession, texts: DataFrame, benchmark: DataFrame, ngram: int, set_bytes: int,
               use: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """The rows of ``texts``, which has a column ``text``, with ``n_words``, ``hits`` and ``items`` added.

    ``use``, if given, turns these rows into rows like those of ``texts``. All steps share one ``mapInArrow``, because every
    further one in a task would keep a Python worker of its own, with that worker's memory.
    """
    others = texts.columns
    found = texts.select("*", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<start:long,end:long>>").alias("hits"),
                         F.array().cast("array<string>").alias("items"))
    parts = [spark.sparkContext.broadcast(grams) for grams in _parts(benchmark, ngram, set_bytes)]

    def scan(batches: Iterator[pa.RecordBatch], grams: BenchmarkGrams) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            hit, items = _scan(words, grams)
            before = batch.column("hits")
            for i, runs in enumerate(before.to_pylist()) if len(before.flatten()) else ():
                for run in runs:
                    hit[words.first[i] + run["start"]:words.first[i] + run["end"]] = True
            for known, now in zip(batch.column("items").to_pylist(), items):
                now.update(known)
            starts, ends = hit_runs(words, hit)
            at = np.searchsorted(starts, words.first)
            base = np.repeat(words.first[:-1], np.diff(at))
            runs = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
            named = [sorted(x for x in s if x is not None) for s in items]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(words.counts.astype(np.int64)),
                 lists(runs, np.diff(at)), pa.array(named, pa.list_(pa.string()))],
                [*others, "n_words", "hits", "items"])

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            batches = scan(batches, part.value)
        return use(batches) if use else batches

    return found.mapInArrow(scan_all, texts.schema if use else found.schema)


def hit_runs(words: Words, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of marked words, none crossing from one text into the next."""
    edge = np.zeros(len(hit) + 2, dtype=bool)
    edge[1:-1] = hit
    opens, closes = edge[1:-1] & ~edge[:-2], edge[1:-1] & ~edge[2:]
    cuts = words.first[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(hit))]
    opens[cuts], closes[cuts - 1] = hit[cuts], hit[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def remove_benchmark_text(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, ngram: int = NGRAM,
                          set_bytes: int = SET_BYTES) -> DataFrame:
    """The documents with every hit passage cut out of ``text`` and all other columns as they were.

    ``n_chars``, if there, follows the new text. Documents of which no word is left are dropped; documents
    without hits stay untouched, whatever they hold.
    """
    columns = documents.columns
    rest = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in columns if c != "text")).alias("rest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hits, n_words = batch.column("hits"), batch.column("n_words").to_pylist()
            batch = batch.select(["rest", "text"])
            hit = np.flatnonzero(hits.value_lengths().to_numpy())
            if not len(hit):
                yield batch
                continue
            texts = batch.column("text").to_pylist()
            keep = np.ones(len(texts), dtype=bool)
            words = Words(batch.column("text").take(pa.array(hit)), ALPHANUMERIC, lower=True)
            for k, (i, runs) in enumerate(zip(hit.tolist(), hits.take(pa.array(hit)).to_pylist())):
                begin, parts = words.offsets[k], []
                for run in runs:
                    parts.append(words.raw[begin:words.starts[words.first[k] + run["start"]]].tobytes())
                    begin = words.ends[words.first[k] + run["end"] - 1]
                parts.append(words.raw[begin:words.offsets[k + 1]].tobytes())
                texts[i] = b"".join(parts).decode()
                keep[i] = sum(run["end"] - run["start"] for run in runs) < n_words[i]
            new = pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, batch.column("text").type)], schema=batch.schema)
            yield new.filter(pa.array(keep))

    left = _with_hits(spark, documents.select(rest, "text"), benchmark, ngram, set_bytes, cut)
    new = {"text": F.col("text")}
    if "n_chars" in columns:
        new["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    return left.select(*(new.get(c, F.col("rest")[c]).alias(c) for c in columns))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of a data folder is benchmark text, with a digest of the items found."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    found = find_benchmark_text(spark, read("documents"), read("benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
