"""Delimited-text exports of ordered reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(rows: DataFrame, order_col: str, out_dir: str, sep: str = ",") -> str:
    """Write ``rows`` as CSV files with a header row, in ``order_col`` order.

    The rows come range-partitioned in ``order_col`` order (see ``global_position``), so sorting
    within each partition keeps the part files in global order without another shuffle.
    """
    (rows.sortWithinPartitions(order_col)
     .write.mode("errorifexists").option("header", True).option("sep", sep).csv(out_dir))
    return out_dir


def to_json_rows(df: DataFrame, column: str = "value") -> DataFrame:
    """Each row as the text of one JSON object with every column, NULLs kept as JSON null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(column))
