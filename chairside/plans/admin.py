"""Administration jobs: settings, staff accounts, the audit feed and orthodontic patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators.numbering import global_position, rank_top
from chairside.operators.scope import by_id
from chairside.plans.registry import ASCII_LOWER, ASCII_UPPER
from chairside.sources.tables import Tables

ACTIVITY_COLUMNS = ["id", "user_id", "username", "action", "details", "ip_address", "created_at"]


def ortho_patient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthodontic patients, newest registration first."""
    rows = Tables(spark, data_dir).ortho_patients
    rows = global_position(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "list_pos")
    return rows.select("list_pos", "id", "full_name", "phone", "start_date", "notes", "created_at")


def safe_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff accounts without any credential column, in id order."""
    users = Tables(spark, data_dir).staff_users.select("id", "username", "full_name", "role", "created_at")
    users = global_position(users, [F.col("id").asc()], "pos")
    return users.select("pos", "id", "username", "full_name", "role", "created_at")



def staff_lookup(spark: SparkSession, data_dir: str, user_id: int = 12) -> DataFrame:
    """One staff account by id with its JSON document, without credentials."""
    user = by_id(Tables(spark, data_dir).staff_users, user_id).select("id", "username", "full_name", "role")
    return user.withColumn("doc", F.to_json(F.struct(*user.columns), {"ignoreNullFields": "false"}))

def staff_with_roles(users: DataFrame) -> DataFrame:
    """Staff accounts with the role label the application shows next to the user's name."""
    return users.select("id", "username", "full_name", "role", text.role_label(F.col("role")).alias("role_label"))


def latest_activity(log: DataFrame, k: int) -> DataFrame:
    """The ``k`` latest audit records with replays collapsed, ranked 1..k.

    Replays repeat whole rows, so only the narrow (id, created_at) keys are de-duplicated and
    ranked; the ``k`` winning keys (a bounded broadcast) then pick their full rows.
    """
    keys = log.select("id", "created_at").distinct()
    top = rank_top(keys, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], k)
    rows = log.join(F.broadcast(top.select(F.col("id").alias("_id"), "rank")), F.col("id") == F.col("_id"), "inner")
    return rows.dropDuplicates(["id"]).select("rank", *ACTIVITY_COLUMNS)


def recent_activity(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most recent audit records."""
    return latest_activity(Tables(spark, data_dir).activity_log, k)


def settings_map_of(settings: DataFrame) -> DataFrame:
    """All settings as one key-to-value map.

    The settings table is a small fixed set of keys (one per option of the settings page), so
    gathering it into one row is bounded by design.
    """
    return settings.agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("settings"))


def settings_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row holding every setting in a map, for use as a broadcast dimension."""
    return settings_map_of(Tables(spark, data_dir).clinic_settings)


def settings_like(settings: DataFrame, pattern: str) -> DataFrame:
    """Settings whose key matches a LIKE pattern, ASCII letters in either case."""
    folded = F.translate(F.col("key"), ASCII_UPPER, ASCII_LOWER)
    return settings.filter(folded.like(pattern.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))))


def clinic_header_settings(spark: SparkSession, data_dir: str, pattern: str = "clinic_%") -> DataFrame:
    """Settings used in document headers: keys matching ``clinic_%`` ('_' is a wildcard)."""
    return settings_like(Tables(spark, data_dir).clinic_settings, pattern).select("key", "value")


ORTHO_PATIENT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS list_pos, id, full_name, phone, start_date,
       notes, created_at
FROM ortho_patients
"""

SAFE_USER_LIST_SQL = """
SELECT row_number() OVER (ORDER BY id) AS pos, id, username, full_name, role, created_at FROM staff_users
"""

RECENT_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity_log)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank, *
FROM d ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 100
"""

CLINIC_HEADER_SETTINGS_SQL = """
SELECT key, value FROM clinic_settings
WHERE translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'clinic_%'
"""
