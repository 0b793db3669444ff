"""Publishing tables as immutable snapshots in a shared folder.

Jobs never write over a path they read. Each result goes to a new folder; a published table is
read back from its files, which also cuts the lineage of what comes after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chairside.session import matching_names, set_mark


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` as new Parquet files under ``path``; existing files are left untouched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Name of the newest complete version of what is kept under ``path``, or None."""
    return max(matching_names(spark, f"{path}/marks/*"), default=None)


def next_version(before: str | None) -> str:
    """A name for the version after ``before``. It counts once ``complete`` marks it; what an interrupted run leaves never does."""
    return f"{int(before.split('-')[0]) + 1 if before else 0:08d}-{uuid.uuid4().hex[:12]}"


def complete(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the one that readers find, after all of its files are written."""
    set_mark(spark, f"{path}/marks/{version}")
