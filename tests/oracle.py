"""Compare a Spark result with the same result computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["patients", "treatment_plans", "payments", "payment_entries", "patient_entries", "appointments",
          "tooth_changes", "prescriptions", "activity_log", "clinic_settings", "staff_users", "ortho_patients",
          "ortho_installments"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _same(b, a)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, duck_df: pd.DataFrame, key: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    assert len(got) == len(duck_df), f"row count: spark {len(got)} vs duckdb {len(duck_df)}"

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r)

    sort_cols = key or cols
    g = sorted(rows_of(got, sort_cols + cols), key=lambda r: sort_key(r[:len(sort_cols)]))
    e = sorted(rows_of(duck_df, sort_cols + cols), key=lambda r: sort_key(r[:len(sort_cols)]))
    n = len(sort_cols)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a[n:], b[n:]):
            assert _same(x, y), f"row {i} column {c}: spark {x!r} vs duckdb {y!r}; spark row {a[n:]}, duckdb row {b[n:]}"
