"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.session import path_exists, read_partitioned

ROWS_PER_FILE = 1_000_000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def not_yet_in(batch: DataFrame, sink: str, key: str, part: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` the sink does not hold yet.

    The sink is partitioned by ``part`` and a repeated row carries the same ``part`` value, so
    only the sink partitions the batch touches are read (dynamic partition pruning).
    """
    spark = batch.sparkSession
    if not path_exists(spark, sink):
        return batch
    touched = batch.select(part).distinct()
    have = read_partitioned(spark, sink).join(touched, part, "left_semi").select(F.col(key).alias("_have"))
    return batch.join(have, batch[key] == have["_have"], "left_anti")


def by_day(df: DataFrame, key: str, batch_rows: int) -> DataFrame:
    """Group the rows of each day before a day-partitioned write: into one task, or for a large batch into several by a
    hash of ``key``, so that a batch from a single day isn't left to one task."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, "day", F.pmod(F.xxhash64(key), F.lit(1 + batch_rows // ROWS_PER_FILE)))
