"""Row numbering that stays distributed when one group or one sort key holds most of the rows.

``number_within`` numbers rows inside each group (payments of a patient, payments of a plan) in
two levels: rows are first counted per (group, first order key), the small table of counts gives
each (group, first key) block its offset, and rows are then numbered inside their block. A
patient holding a third of all payments is thereby spread over as many tasks as it has payment
dates, instead of one task sorting all its rows.

``global_position`` numbers a whole table in one total order without a single-partition window:
the table is range-partitioned and sorted, materialised once in the shared checkpoint folder,
partition sizes are counted, and each row gets its partition's offset plus its index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.session import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def number_within(df: DataFrame, keys: Sequence[str], split: str, order: Sequence[Column], name: str,
                  split_ascending: bool = True) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``keys``, ordered by ``split`` then ``order``.

    ``split`` must be a column of ``df``; NULL sorts first ascending and last descending, as
    Spark's default orderings do.
    """
    keys = list(keys)
    split_order = F.col(split).asc_nulls_first() if split_ascending else F.col(split).desc_nulls_last()
    inner = Window.partitionBy(*keys, split).orderBy(*order)
    numbered = df.withColumn("_in_block", F.row_number().over(inner))
    # Block sizes come from the numbered rows, which are already partitioned by (keys, split), so
    # the input is read and shuffled once and the block counts need no shuffle of their own.
    blocks = numbered.groupBy(*keys, split).agg(F.max("_in_block").alias("_block_rows"))
    running = Window.partitionBy(*keys).orderBy(split_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*[F.col(k).alias(f"_o_{k}") for k in keys + [split]],
                            F.coalesce(F.sum("_block_rows").over(running), F.lit(0)).alias("_block_offset"))
    joined = numbered.join(offsets, [numbered[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys + [split]], "inner")
    return (joined.withColumn(name, (F.col("_block_offset") + F.col("_in_block")).cast("bigint"))
            .drop("_in_block", "_block_offset", *[f"_o_{k}" for k in keys + [split]]))


def global_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order`` (no ties allowed).

    The sorted data is checkpointed to the shared folder, so the partition sizes and the row
    indexes come from one materialisation and survive executor loss.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_rows = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    with_part = sorted_rows.withColumn("_part", F.shiftright("_row_id", _INDEX_BITS))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sorted data: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    mask = (1 << _INDEX_BITS) - 1
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(mask)) + 1).cast("bigint"))
            .drop("_part", "_offset", "_row_id"))


def rank_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``name`` = 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k with a final merge; the numbering window
    then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
