"""Running balances per key without sorting a whole key in one task.

For each key the rows are added in a fixed order; the question is the total and the highest
running total reached after any row (the "peak"). Rows are cut into blocks by a coarse split
column (the day): inside a block a window gives the in-block running sums, each block is reduced
to (sum, peak), and a second window over the few blocks of each key combines them in order:
``peak(key) = max over blocks of (sum of earlier blocks + block peak)``. A plan that receives a
third of all payments is thereby spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_summaries(df: DataFrame, key: str, split: str, order: Sequence[Column], value: str) -> DataFrame:
    """Per (``key``, ``split``) block: ``_bsum``, in-block running peak ``_bpeak`` and ``_brows``."""
    in_block = Window.partitionBy(key, split).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_run", F.sum(value).over(in_block))
            .groupBy(key, split)
            .agg(F.sum(value).alias("_bsum"), F.max("_run").alias("_bpeak"), F.count(F.lit(1)).alias("_brows")))


def combine_blocks(blocks: DataFrame, key: str, split: str) -> DataFrame:
    """Per ``key``: ``total``, ``peak`` and ``rows`` from its block summaries in ``split`` order."""
    earlier = Window.partitionBy(key).orderBy(F.col(split).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)))
    return blocks.groupBy(key).agg(F.sum("_bsum").alias("total"), F.max(F.col("_before") + F.col("_bpeak")).alias("peak"),
                                   F.sum("_brows").alias("rows"))


def running_peak(df: DataFrame, key: str, split: str, order: Sequence[Column], value: str) -> DataFrame:
    """Per ``key``: ``total`` of ``value``, ``peak`` running total, and ``rows``.

    Rows are taken in the order (``split``, *``order``); ``split`` must be a column of ``df``.
    """
    return combine_blocks(block_summaries(df, key, split, order, value), key, split)


def running_lines(df: DataFrame, key: str, split: str, order: Sequence[Column], value: str, number: str, total: str) -> DataFrame:
    """Add each row's position within ``key`` as ``number`` and the sum of ``value`` up to it as ``total``.

    Rows are taken in the order (``split``, *``order``). ``key`` and ``split`` are never null. Rows are added up within their
    block, so a key that holds a third of all rows is spread over as many tasks as it has blocks.
    """
    in_block = Window.partitionBy(key, split).orderBy(*order)
    rows = df.withColumns({"_n": F.row_number().over(in_block),
                           "_run": F.sum(value).over(in_block.rowsBetween(Window.unboundedPreceding, 0))})
    earlier = Window.partitionBy("_key").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(F.col(key).alias("_key"), F.col(split).alias("_split"))
              .agg(F.max("_n").alias("_rows"), F.sum(value).alias("_sum"))
              .select("_key", "_split", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    return (rows.join(blocks, (F.col(key) == F.col("_key")) & (F.col(split) == F.col("_split")))
            .withColumns({number: F.col("_before") + F.col("_n"), total: F.col("_carried") + F.col("_run")})
            .drop("_n", "_run", "_key", "_split", "_before", "_carried"))
