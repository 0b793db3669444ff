"""Intermediate tables in the cluster's shared folder: written once, they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chairside.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new sub-folder of the shared folder, read back."""
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
