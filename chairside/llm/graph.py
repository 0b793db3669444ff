"""Connected components of large link tables, and links found inside bounded blocks of one group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a``, ``b``): ``node`` and ``component``, the smallest node reachable.

    Rounds of large-star and small-star steps: each replaces links by links to the smallest known neighbour until
    every node points straight at its component's smallest node. Rounds grow with the logarithm of the longest path.
    Each round is written to the shared folder; nothing but two counts comes to the driver.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        doubled = stars.groupBy("a").count().where("count > 1").isEmpty()
        if doubled and stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = written(small.union(least.select("a", "m")).distinct(), "links")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))


def linked_to_least(ids: np.ndarray, linked: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Components within one block: each member with a link, and the smallest id that it reaches.

    ``linked(i)`` marks the members linked to member ``i``. A member is asked once, and only members not yet
    reached are followed, so a dense group costs one pass over its members and yields one row for each.
    """
    order = np.argsort(ids, kind="stable")
    fresh = np.ones(len(ids), dtype=bool)
    members, roots = [], []
    for root in order.tolist():
        if not fresh[root]:
            continue
        fresh[root] = False
        queue = [root]
        while queue:
            near = np.flatnonzero(linked(queue.pop()) & fresh)
            fresh[near] = False
            queue.extend(near.tolist())
            members.extend(near.tolist())
            roots.extend([root] * len(near))
        if not fresh.any():
            break
    return ids[members], ids[roots]


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, one table at a time, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def in_block_pairs(rows: DataFrame, key: str, blocks: str, member: str) -> DataFrame:
    """Give every group of ``key`` as pairs of blocks, so that each two members meet in one of them.

    ``blocks`` says how many blocks a row's group is cut into by a hash of ``member``. The result has ``pair``, a long
    that names the group and its two blocks, and is dealt out and sorted by it. A group of one block stays as it is.
    Comparing takes long for few bytes, so the number of partitions is fixed: otherwise small ones would be joined.
    """
    own = F.pmod(F.xxhash64(member), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks).cast("long") - 1)).alias("_other")
    paired = rows.withColumn("_own", own).select("*", other)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return (paired.withColumn("pair", pair).drop("_own", "_other", key, blocks)
            .repartition(partitions, "pair").sortWithinPartitions("pair"))
