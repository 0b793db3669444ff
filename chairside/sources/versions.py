"""Backups that copy only what changed, and restoring from them.

A table is cut into parts by a hash of its first column. A part whose content an earlier backup holds already is referred to and not
copied again. A backup counts once its rows in ``contents`` are written, so an interrupted one is as if it had never begun.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.session import path_exists
from chairside.sources.snapshots import append, publish

PARTS = 16


def _content(df: DataFrame):
    """A value that is equal only for equal rows, in whatever order: their number and two sums of hashes. Nulls count by their column."""
    columns = [c for name in df.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    total = lambda kind: F.sum(F.xxhash64(F.lit(kind), *columns).cast("decimal(38,0)"))
    return F.concat_ws(":", F.count("*"), total(1), total(2))


def back_up(tables: dict[str, DataFrame], root: str, ts: str, parts: int = PARTS) -> DataFrame:
    """Back up all ``tables`` as ``ts`` under ``root``; returns how many parts and rows each table has and how many parts were copied."""
    spark = next(iter(tables.values())).sparkSession
    contents = f"{root}/contents"
    earlier = spark.read.parquet(contents) if path_exists(spark, contents) else None
    if earlier is not None and not earlier.where(F.col("ts") == ts).isEmpty():
        raise ValueError(f"there is a backup {ts} already")
    held = {} if earlier is None else {(r["table_name"], r["part"], r["content"]): r["folder"] for r in earlier.where("part >= 0").collect()}
    rows, report = [], []
    for name, df in tables.items():
        dealt = df.withColumn("part", F.pmod(F.xxhash64(F.col(f"`{df.columns[0]}`")), F.lit(parts)).cast("int"))
        now = dealt.groupBy("part").agg(_content(df).alias("content")).collect()  # one row per part
        new = [r["part"] for r in now if (name, r["part"], r["content"]) not in held]
        if new:
            dealt.where(F.col("part").isin(new)).repartition("part").write.partitionBy("part").parquet(f"{root}/{ts}/{name}")
        rows.append((ts, name, -1, df.schema.json(), ""))
        rows += [(ts, name, r["part"], r["content"], held.get((name, r["part"], r["content"]), f"{ts}/{name}/part={r['part']}")) for r in now]
        report.append((name, len(now), len(new), sum(int(r["content"].split(":")[0]) for r in now)))
    append(spark.createDataFrame(rows, "ts string, table_name string, part int, content string, folder string").coalesce(1), contents)
    return spark.createDataFrame(report, "table_name string, parts int, copied int, rows long")


def restored(spark: SparkSession, root: str, ts: str, table: str) -> DataFrame:
    """A table as the backup ``ts`` holds it."""
    rows = spark.read.parquet(f"{root}/contents").where((F.col("ts") == ts) & (F.col("table_name") == table)).collect()
    schema = next((T.StructType.fromJson(json.loads(r["content"])) for r in rows if r["part"] < 0), None)
    if schema is None:
        raise ValueError(f"no backup {ts} of {table}")
    folders = [f"{root}/{r['folder']}" for r in rows if r["part"] >= 0]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def difference(before: DataFrame, after: DataFrame):
    """One row with ``missing`` (rows of ``before`` that ``after`` lacks) and ``added`` (the reverse). Repeated rows count as often as they occur."""
    both = before.select("*", F.lit(1).alias("_sign")).union(after.select(*before.columns, F.lit(-1)))
    surplus = both.groupBy(*before.columns).agg(F.sum("_sign").alias("_n"))
    count = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("long")
    return surplus.agg(count(F.col("_n")).alias("missing"), count(-F.col("_n")).alias("added"))


def restore(spark: SparkSession, root: str, ts: str, damaged: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table of ``damaged`` anew to ``out_dir`` as the backup ``ts`` holds it. The backup stays as it is.

    Returns per table its ``rows`` now, and the rows that had gone ``missing`` or been ``added`` since the backup; an altered row counts as both.
    """
    reports = []
    for name, df in damaged.items():
        seen = Observation()  # counted while the table is written
        table = publish(restored(spark, root, ts, name).observe(seen, F.count("*").alias("rows")), f"{out_dir}/{name}")
        reports.append(difference(table, df).select(F.lit(name).alias("table_name"), F.lit(seen.get["rows"]).cast("long").alias("rows"), "missing", "added"))
    return reduce(DataFrame.union, reports)
