"""Ingest of the raw tables into typed, de-duplicated tables, and timestamped full backups."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.session import path_exists, run_folder
from chairside.sources.snapshots import append, publish
from chairside.sources.tables import TABLES, load, table_path

INGESTED_TABLES = ["patients", "treatment_plans", "payments", "payment_entries", "patient_entries", "appointments",
                   "tooth_changes", "prescriptions", "activity_log", "clinic_settings", "staff_users", "ortho_patients"]

BACKUP_TABLES = ["patients", "treatment_plans", "payments", "appointments", "tooth_changes", "prescriptions",
                 "activity_log", "clinic_settings", "staff_users", "ortho_patients"]


def ingest(spark: SparkSession, data_dir: str, out_dir: str, tables: list[str] = INGESTED_TABLES) -> DataFrame:
    """Load each table with its declared schema, drop exact repeated rows and write it typed.

    Returns the load report: rows read, rows kept and repeats dropped per table. Rows that differ
    in any column (white space and case included) are all kept; NULLs compare equal.
    """
    reports = []
    for name in tables:
        raw = load(spark, data_dir, name)
        kept = publish(raw.distinct(), f"{out_dir}/{name}")
        read_n = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        kept_n = kept.agg(F.count(F.lit(1)).alias("rows_kept"))
        reports.append(read_n.join(kept_n, how="inner").select(
            F.lit(name).alias("table_name"), "rows_read", "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("repeats_dropped")))
    report = reduce(DataFrame.unionByName, reports)
    return publish(report, f"{out_dir}/_load_report")


def ingest_clinic_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated copies of every raw table with a load report."""
    return ingest(spark, data_dir, out_dir or run_folder(spark, "ingest"))


def backup(spark: SparkSession, data_dir: str, root: str, ts: str, tables: list[str] = BACKUP_TABLES) -> DataFrame:
    """Copy every table whole under ``root/ts`` and log the backup in the activity feed.

    A backup folder is written once: an existing ``root/ts`` makes the job fail instead of being
    overwritten. Tables are copied as stored, columns without a declaration included. Returns the rows written per table.
    """
    counts = []
    for name in tables:
        written = publish(spark.read.parquet(table_path(data_dir, name)), f"{root}/{ts}/{name}")
        counts.append(written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    stamp = dt.datetime.strptime(ts, "%Y%m%d_%H%M%S")
    feed = load(spark, data_dir, "activity_log").select("id")
    if path_exists(spark, f"{root}/activity_appended"):
        feed = feed.union(spark.read.parquet(f"{root}/activity_appended").select("id"))
    next_id = (feed.agg(F.max("id").alias("last")).first()["last"] or 0) + 1
    log = spark.createDataFrame([(next_id, None, None, "backup", f"full backup {ts}", None, stamp)],
                                "id bigint, user_id bigint, username string, action string, details string, ip_address string, "
                                "created_at timestamp_ntz")
    append(log, f"{root}/activity_appended")
    return reduce(DataFrame.unionByName, counts)


def clinic_snapshot_backup(spark: SparkSession, data_dir: str, ts: str = "20261231_000000",
                           root: str | None = None) -> DataFrame:
    """Timestamped full backup of every table; returns rows written per table."""
    return backup(spark, data_dir, root or run_folder(spark, "backups"), ts)


INGEST_CLINIC_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_kept, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats_dropped"
    for t in INGESTED_TABLES)

CLINIC_SNAPSHOT_BACKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in BACKUP_TABLES)

__all__ = ["TABLES", "ingest", "backup", "ingest_clinic_tables", "clinic_snapshot_backup"]
