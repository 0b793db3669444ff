"""Row scopes and lookups shared by the page jobs: live or trashed rows, one id, one day, one
patient's rows and a patient's active plans. All are filters on stored columns, so they reach
the Parquet scan as pushed filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def live(df: DataFrame) -> DataFrame:
    """Rows not in the trash (``is_deleted`` = 0)."""
    return df.filter(F.col("is_deleted") == 0)


def trash(df: DataFrame) -> DataFrame:
    """Rows in the trash, most recently deleted first."""
    return df.filter(F.col("is_deleted") == 1).orderBy(F.col("deleted_at").desc_nulls_last(), F.col("id").desc())


def by_id(df: DataFrame, row_id: int, scope: str = "all") -> DataFrame:
    """The row with ``row_id``; with scope 'live' only when it is not in the trash."""
    rows = df.filter(F.col("id") == row_id)
    return live(rows) if scope == "live" else rows


def on_day(df: DataFrame, col: str, day: dt.date) -> DataFrame:
    """Rows whose stored day text equals ``day`` exactly."""
    return df.filter(F.col(col) == day.isoformat())


def rows_of_patient(df: DataFrame, patient_id: int, order_col: str) -> DataFrame:
    """One patient's rows, newest ``order_col`` first, then id."""
    return df.filter(F.col("patient_id") == patient_id).orderBy(F.col(order_col).desc_nulls_last(),
                                                                F.col("id").desc())


def active_plans_of(plans: DataFrame, patient_id: int) -> DataFrame:
    """A patient's plans with status exactly 'active'."""
    return plans.filter((F.col("patient_id") == patient_id) & (F.col("status") == "active"))
