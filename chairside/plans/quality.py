"""Data-quality audits for the constraints the transactional store enforced and Spark does not:
required columns, unique keys and references between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions import text
from chairside.sources.tables import Tables

# Columns the store declares NOT NULL, per table.
REQUIRED_COLUMNS = {
    "patients": ["full_name", "phone", "is_deleted", "created_at"],
    "treatment_plans": ["patient_id", "description", "total_cost", "initial_payment", "installments_count",
                        "amount_paid", "status", "created_at"],
    "payments": ["patient_id", "amount", "payment_date", "payment_method", "created_at"],
    "prescriptions": ["patient_id", "created_at"],
    "activity_log": ["action", "created_at"],
    "staff_users": ["username", "full_name", "role", "created_at"],
}

# Keys the store declares unique: (table, key column).
UNIQUE_KEYS = [("patients", "id"), ("treatment_plans", "id"), ("payments", "id"), ("appointments", "id"),
               ("prescriptions", "id"), ("activity_log", "id"), ("staff_users", "username"), ("clinic_settings", "key")]

# References: (child table, child column, parent table, parent column).
REFERENCES = [("treatment_plans", "patient_id", "patients", "id"), ("payments", "patient_id", "patients", "id"),
              ("appointments", "patient_id", "patients", "id"), ("tooth_changes", "patient_id", "patients", "id"),
              ("prescriptions", "patient_id", "patients", "id"),
              ("payments", "treatment_plan_id", "treatment_plans", "id")]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL and blank counts of ``columns`` in one pass over ``df``, one row per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{len(aggs)}"))
        blank = (F.count_if(F.col(c).isNotNull() & (text.ustrip(F.col(c)) == ""))
                 if isinstance(types[c], T.StringType) else F.lit(0).cast("bigint"))
        aggs.append(blank.alias(f"n{len(aggs)}"))
    row = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{2 * i}, n{2 * i + 1}" for i, c in enumerate(columns))
    return row.select(F.lit(table).alias("table_name"),
                      F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count, blank_count)"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank values in the required columns, per table and column."""
    t = Tables(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [null_counts(getattr(t, name), name, cols) for name, cols in REQUIRED_COLUMNS.items()])


def key_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
                      F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of declared unique keys that occur more than once."""
    t = Tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [key_duplicates(getattr(t, tb), tb, k) for tb, k in UNIQUE_KEYS])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    lost = child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys._pk, "left_anti")
    per_key = lost.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.lit(relation).alias("relation"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose patient or plan reference points to nothing (soft-deleted parents count)."""
    t = Tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [orphans(getattr(t, c), fk, getattr(t, p), pk, f"{c}.{fk}")
                                          for c, fk, p, pk in REFERENCES])


def _null_audit_sql() -> str:
    string_cols = {"full_name", "phone", "description", "status", "payment_date", "payment_method", "action",
                   "username", "role"}
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            blank = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"
                     if c in string_cols else "0")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {blank} AS blank_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_AUDIT_SQL = _null_audit_sql()

DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tb}' AS table_name, '{k}' AS key_name, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {tb} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS duplicated_keys, "
    f"(SELECT count({k}) - count(DISTINCT {k}) FROM {tb}) AS excess_rows"
    for tb, k in UNIQUE_KEYS)

ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{fk}' AS relation, count(*) AS orphan_rows, count(DISTINCT {fk}) AS orphan_keys FROM {c} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, fk, p, pk in REFERENCES)
