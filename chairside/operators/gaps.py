"""Smallest unused positive ids, found without a single-partition window.

With the used ids sorted, ``u_1 < u_2 < ...``, the number of free ids below ``u_r`` is
``c_r = u_r - r``. The free ids between ``u_r`` and ``u_{r+1}`` are therefore the ``j``-th free
ids for ``c_r < j <= c_{r+1}``, each equal to ``j + r``. So the first ``m`` free ids come from one
distributed sort of the used ids (their ranks), one equi-join of each rank with the next, and an
explode of exactly ``m`` numbers in total. Ids are first counted per range of ``RANGE`` numbers, and
only the ranges up to the one that holds the ``m``-th free id are sorted. Long runs are cut into chunks that are spread over
tasks before the numbers are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.numbering import global_position

CHUNK = 4096  # free ids generated per task-level chunk of a run
RANGE_BITS = 16
RANGE = 1 << RANGE_BITS


def _enough(used: DataFrame, m: int) -> int | None:
    """End of the first range up to which at least ``m`` ids are free; None if no range with used ids gets that far."""
    ranges = used.groupBy(F.shiftright(F.col("id") - 1, RANGE_BITS).alias("range")).agg(F.count(F.lit(1)).alias("n"))
    ends = ranges.select(((F.col("range") + 1) * RANGE).alias("end"), F.sum("n").over(Window.orderBy("range")).alias("taken"))
    return ends.where(F.col("end") - F.col("taken") >= m).agg(F.min("end").alias("end")).first()["end"]


def first_free_ids(ids: DataFrame, id_col: str, m: int) -> DataFrame:
    """The ``m`` smallest positive integers absent from ``ids[id_col]``: columns ``rank`` (1..m)
    and ``free_id``."""
    spark = ids.sparkSession
    if m <= 0:
        return spark.createDataFrame([], "rank int, free_id bigint")
    used = ids.select(F.col(id_col).cast("bigint").alias("id")).filter(F.col("id") > 0).distinct()
    end = _enough(used, m)
    runs = free_runs(used if end is None else used.where(F.col("id") <= end))
    return numbers_of(runs, 0, m)


def free_runs(used: DataFrame) -> DataFrame:
    """Runs of free ids between the distinct positive ids in ``used``: the ``j``-th free id is ``j + r`` for ``c < j <= e``.

    The last run has no end (``e`` is NULL); runs without free ids are left out.
    """
    ranked = global_position(used, [F.col("id").asc()], "r")
    below = ranked.select("r", (F.col("id") - F.col("r")).alias("c"))
    below = below.unionByName(used.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("r"),
                                                                F.lit(0).cast("bigint").alias("c")))
    after = below.select((F.col("r") - 1).alias("_r"), F.col("c").alias("e"))
    return (below.join(after, below.r == after._r, "left").select("r", "c", "e")
            .filter(F.col("e").isNull() | (F.col("c") < F.col("e"))))


def numbers_of(runs: DataFrame, taken: int, m: int) -> DataFrame:
    """The ``m`` free ids after the first ``taken`` ones, as ``rank`` (1..m) and ``free_id``."""
    last = F.lit(taken + m)
    runs = (runs.filter((F.col("c") < last) & (F.col("e").isNull() | (F.col("e") > taken)))
            .select("r", F.greatest("c", F.lit(taken)).cast("bigint").alias("c"), F.least(F.coalesce("e", last), last).cast("bigint").alias("e")))
    chunks = runs.select("r", "c", "e", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                             F.floor((F.col("e") - F.col("c") - 1) / CHUNK)
                                                             .cast("bigint"))).alias("k"))
    chunks = chunks.repartition("r", "k")
    lo = F.col("c") + 1 + F.col("k") * CHUNK
    hi = F.least(F.col("e"), F.col("c") + (F.col("k") + 1) * CHUNK)
    js = chunks.select("r", F.explode(F.sequence(lo, hi)).alias("j"))
    return js.select((F.col("j") - taken).cast("int").alias("rank"), (F.col("j") + F.col("r")).alias("free_id"))
