"""A Merkle manifest of a document table: one hash that stands for all rows, and a short proof for each row.

Each row is hashed to a leaf. Per language, leaves in order of ``doc_id`` are hashed in runs of eight until one node is left; these
subroots, in order of language, are hashed in the same way to the root.

The tree is stored as blocks of ``BLOCK_LEVELS`` levels. Inside a block, nodes lie in van Emde Boas order: the upper half of the levels comes
first and then, one after another, the subtrees below it, each laid out by the same rule. Wherever a cache or a page ends, a path from
leaf to root then crosses few of them. ``addresses`` works out where a node lies; building blocks and looking up siblings both use it. The
roots of a level's blocks are the nodes of the next level's, so a table of any size takes a few rounds of small tasks.

Rows that repeat an id are leaves of their own, in order of their hashes. Rows without an id come first. A table without rows has no leaves.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.storage import written

FAN = 8
BLOCK_LEVELS = 3
_HEX = 64
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over the values, each led by its length in bytes; null is a hyphen."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


@functools.cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each level of a full tree, root first, where its nodes lie in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper = addresses(levels // 2)
    lower = addresses(levels - levels // 2)
    above, below = (sum(map(len, part)) for part in (upper, lower))
    starts = above + np.arange(FAN ** len(upper))[:, None] * below
    return [*upper, *((starts + level).ravel() for level in lower)]


def steps(nodes: int) -> int:
    """How often runs of eight are hashed until one node is left."""
    n = 0
    while nodes > 1:
        nodes, n = -(-nodes // FAN), n + 1
    return n


def block_of(leaves: list[bytes], height: int) -> bytes:
    """The tree over up to ``FAN ** height`` leaves as bytes in van Emde Boas order. Nodes are hexadecimal text; places without one are blank."""
    places = addresses(height + 1)
    stored = np.full((places[-1].max() + 1 if height else 1, _HEX), 32, dtype=np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        stored[places[depth][:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, _HEX)
        if depth:
            level = [sha256(b"".join(level[a:a + FAN])).hexdigest().encode() for a in range(0, len(level), FAN)]
    return stored.tobytes()


def siblings(block: bytes, leaf: int) -> list[tuple[bytes, bytes]]:
    """What stands before and after a leaf's path in each run of ``block``, from the leaf up to below the block's root."""
    height = steps_stored(len(block) // _HEX)
    found = []
    for depth in range(height, 0, -1):
        first = leaf // FAN * FAN
        run = [block[a * _HEX:(a + 1) * _HEX] for a in addresses(height + 1)[depth][first:first + FAN].tolist()]
        found.append((b"".join(run[:leaf - first]), b"".join(run[leaf - first + 1:]).rstrip()))
        leaf //= FAN
    return found


@functools.cache
def steps_stored(nodes: int) -> int:
    """The height of a full tree with so many nodes."""
    return next(h for h in range(64) if (FAN ** (h + 1) - 1) // (FAN - 1) >= nodes)


def folded(leaf: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf gives with the siblings on its path."""
    for before, after in path:
        leaf = sha256(before + leaf + after).hexdigest().encode()
    return leaf


def _packed(path: list[tuple[bytes, bytes]]) -> bytes:
    return b"\n".join(b + b"," + a for b, a in path)


def _unpacked(path: bytes | None) -> list[tuple[bytes, bytes]]:
    return [tuple(run.split(b",")) for run in path.split(b"\n")] if path else []


def numbered(leaves: DataFrame, tree: str, *order: str) -> DataFrame:
    """``leaves`` with ``position`` (from 0) and ``nodes`` (how many there are) within each value of ``tree``, in the given order.

    Rows are dealt in ranges and counted per range, so a tree may hold any share of them.
    """
    spread = leaves.repartitionByRange(F.col(tree).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order))
    spread = spread.sortWithinPartitions(F.col(tree).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order))
    place = F.monotonically_increasing_id()
    rows = written(spread.select("*", place.alias("place"), F.shiftright(place, 33).alias("range")), "ordered-leaves")
    ranges = rows.groupBy(F.col(tree).alias("t"), F.col("range").alias("r")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("t")
    before = F.sum("n").over(whole.orderBy("r").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("t", "r", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("nodes"))
    return (rows.join(ranges, F.col(tree).eqNullSafe(F.col("t")) & (F.col("range") == F.col("r")))
            .select(*leaves.columns, (F.col("place") + F.col("shift")).alias("position"), "nodes"))


def _blocks(nodes: DataFrame, kept: list[str], height: int) -> DataFrame:
    """Blocks over ``nodes`` (``tree``, ``position``, ``nodes``, ``node``): ``tree``, ``block``, ``nodes``, ``stored``, ``root`` and lists of the columns ``kept``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches, size):
            n = rows["nodes"][0].as_py()
            stored = block_of([x.encode() for x in rows["node"].to_pylist()], min(height, steps(n)))
            columns = [rows["tree"][0].as_py(), rows["position"][0].as_py() // size, n, stored, stored[:_HEX].decode(), *(rows[c].to_pylist() for c in kept)]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(columns, types)], names)

    size = FAN ** height
    types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), *(pa.list_(pa.int64() if c == "doc_id" else pa.string()) for c in kept)]
    names = ["tree", "block", "nodes", "stored", "root", *kept]
    kinds = ["string", "long", "long", "binary", "string", *("array<long>" if c == "doc_id" else "array<string>" for c in kept)]
    dealt = nodes.withColumn("block", F.floor(F.col("position") / size)).repartition("tree", "block").sortWithinPartitions("tree", "position")
    return dealt.drop("block").mapInArrow(build, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def _whole_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows in order of position, one table per block; a block starts at each multiple of its size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cuts = np.flatnonzero(batch.column("position").to_numpy() % size == 0).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if held and a in cuts:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _levels(leaves: DataFrame, kept: list[str], height: int) -> list[DataFrame]:
    """The blocks of each level, leaves first, up to the level where every tree is down to one block."""
    size = FAN ** height
    levels = [written(_blocks(leaves, kept, height), "manifest-blocks")]
    while not (more := levels[-1].where(F.col("nodes") > size)).isEmpty():
        roots = more.select("tree", F.col("block").alias("position"), F.ceil(F.col("nodes") / size).alias("nodes"), F.col("root").alias("node"))
        levels.append(written(_blocks(roots, [], height), "manifest-blocks"))
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame, size: int) -> DataFrame:
    """The lowest blocks, each with ``above``: the path from its root to the root of all. ``tops`` holds ``tree``, ``above`` and more columns per tree."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, nodes, stored, above in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "nodes", "stored", "above"))):
                first = block * size
                below = [_packed(siblings(stored, i) + _unpacked(above)) for i in range(min(size, nodes - first))]
                yield pa.RecordBatch.from_arrays([pa.array([tree] * len(below), pa.string()), pa.array(range(first, first + len(below)), pa.int64()),
                                                  pa.array(below, pa.binary())], ["tree", "block", "above"])

    whole = tops.select(F.col("tree").alias("t"), F.col("above").alias("top"))
    below = None
    for blocks in reversed(levels):
        # A tree down to one block ends here; the others go on in the level above.
        ended = blocks.where(F.col("nodes") <= size).join(whole, F.col("tree").eqNullSafe(F.col("t"))).withColumnRenamed("top", "above").drop("t")
        if below is not None:
            upper = below.select(F.col("tree").alias("t"), F.col("block").alias("b"), "above")
            inner = blocks.where(F.col("nodes") > size).join(upper, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b")))
            ended = ended.unionByName(inner.drop("t", "b"))
        below = ended if blocks is levels[0] else ended.mapInArrow(descend, "tree string, block long, above binary")
    return below


def manifest(documents: DataFrame, received: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` (of the table), ``proof_sha256``, ``folded_root`` and ``verified``.

    ``proof_sha256`` is the hash of all siblings on the way from the leaf to the root. ``received`` names the column that holds a row's text as a
    copy of the table has it: ``folded_root`` is worked out from that text and the manifest's siblings, and the row is ``verified`` if it is the root.
    """
    leaf = lambda text: leaf_hash(*(F.col(text if c == "text" else c) for c in COLUMNS))
    hashed = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("tree"),
                                      leaf("text").alias("node"), leaf(received).alias("received")), "leaves")
    size = FAN ** block_levels
    levels = _levels(numbered(hashed, "tree", "doc_id", "node", "received"), ["doc_id", "received"], block_levels)
    subroots = levels[0].where(F.col("nodes") <= size).select("tree", "root")
    for blocks in levels[1:]:
        subroots = subroots.union(blocks.where(F.col("nodes") <= size).select("tree", "root"))

    # The subroots are the leaves of one more tree.
    over = _levels(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("node")), "tree", "lang"), ["lang"], block_levels)
    top = over[-1].select(F.col("root").alias("whole"))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, above, langs in zip(*(batch.column(c).to_pylist() for c in ("stored", "above", "lang"))):
                height = steps_stored(len(stored) // _HEX)
                nodes = [stored[a * _HEX:(a + 1) * _HEX] for a in addresses(height + 1)[height][:len(langs)].tolist()]
                paths = [_packed(siblings(stored, i) + _unpacked(above)) for i in range(len(langs))]
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(paths, pa.binary()), pa.array([n.decode() for n in nodes])],
                                                 ["tree", "above", "subroot"])

    start = top.select(F.lit("").alias("tree"), F.lit(b"").alias("above"))
    tops = written(_paths(over, start, size).mapInArrow(lead, "tree string, above binary, subroot string"), "subroots")
    named = tops.select(F.col("tree").alias("t"), "subroot").crossJoin(F.broadcast(top))  # one row
    below = _paths(levels, tops, size)
    whole = below.join(named, F.col("tree").eqNullSafe(F.col("t")))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, received, stored, above, subroot, root in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "received", "stored", "above", "subroot", "whole"))):
                height, upper, rows = steps_stored(len(stored) // _HEX), _unpacked(above), []
                for i, (doc_id, copy) in enumerate(zip(ids, received)):
                    at = int(addresses(height + 1)[height][i]) * _HEX
                    path = siblings(stored, i) + upper
                    got = folded(copy.encode(), path).decode()
                    rows.append((doc_id, stored[at:at + _HEX].decode(), subroot, root, sha256(b"".join(b + a for b, a in path)).hexdigest(), got, got == root))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.string()] * 5, pa.bool_()])],
                                                 ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return whole.select("doc_id", "received", "stored", "above", "subroot", "whole").mapInArrow(
        prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
