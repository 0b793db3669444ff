"""Patient register jobs: lists, trash, search, lookups, JSON documents and free ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import iso_day_text
from chairside.operators.gaps import first_free_ids
from chairside.operators.numbering import global_position, rank_top
from chairside.plans.defaults import REPORT_YEAR
from chairside.sources.tables import Tables

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def live(patients: DataFrame) -> DataFrame:
    return patients.filter(F.col("is_deleted") == 0)


def register_rows(patients: DataFrame, year: int) -> DataFrame:
    """Live patients with the labels of the register page."""
    return live(patients).select(
        F.col("id").alias("patient_id"), "full_name", "phone", text.gender_label(F.col("gender")).alias("gender_label"),
        text.age_text(F.col("date_of_birth"), year).alias("age_text"),
        iso_day_text(F.col("created_at")).alias("created_date"))


def live_patients(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The register of live patients with gender label, age text and registration day."""
    return register_rows(Tables(spark, data_dir).patients, year)


def patient_trash(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Soft-deleted patients, most recently deleted first, with the trash page's age."""
    p = Tables(spark, data_dir).patients.filter(F.col("is_deleted") == 1)
    dob = F.col("date_of_birth")
    age = F.when(dob.isNull() | (dob == ""), F.lit(None)).otherwise(F.try_subtract(F.lit(year), text.lenient_int(dob)))
    rows = p.select(F.col("id").alias("patient_id"), "full_name", "phone",
                    text.blank_to(F.col("email"), text.DASH).alias("email_text"), "date_of_birth",
                    age.try_cast("int").alias("age"), "deleted_at")
    rows = global_position(rows, [F.col("deleted_at").desc_nulls_last(), F.col("patient_id").desc()], "list_pos")
    return rows.select("list_pos", "patient_id", "full_name", "phone", "email_text", "date_of_birth", "age",
                       "deleted_at")


def is_number_query(q: str) -> bool:
    """True when the search text is made only of Unicode decimal digits."""
    return len(q) > 0 and all(ch.isdecimal() for ch in q)


def search_patients(patients: DataFrame, q: str) -> DataFrame:
    """Live patients matching the search box.

    A query of digits only is an id; anything else is a substring of name or phone in which
    ASCII letters match either case, other letters match exactly, '%' and '_' are wildcards and a
    backslash is an ordinary character.
    """
    people = live(patients)
    if is_number_query(q):
        hit = people.filter(F.col("id") == F.lit(int(q)))
    else:
        folded = q.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER)).replace("\\", "\\\\")
        pattern = f"%{folded}%"

        def fold(c):
            return F.translate(c, ASCII_UPPER, ASCII_LOWER)

        hit = people.filter(fold(F.col("full_name")).like(pattern) | fold(F.col("phone")).like(pattern))
    return hit.select(F.col("id").alias("patient_id"), "full_name", "phone")


def patient_search(spark: SparkSession, data_dir: str, q: str = "Ka") -> DataFrame:
    """Live patients whose name or phone contains ``q``."""
    return search_patients(Tables(spark, data_dir).patients, q)


def patient_search_by_number(spark: SparkSession, data_dir: str, q: str = "٤٢") -> DataFrame:
    """The live patient whose id is the number typed (any Unicode decimal digits)."""
    return search_patients(Tables(spark, data_dir).patients, q)


def row_contains_search(spark: SparkSession, data_dir: str, q: str = " RA ", year: int = REPORT_YEAR) -> DataFrame:
    """Register rows whose displayed text contains ``q``, ignoring case."""
    rows = register_rows(Tables(spark, data_dir).patients, year)
    needle = q.strip()
    if not needle:
        return rows
    shown = F.concat_ws("", F.col("patient_id").cast("string"), "full_name", "phone", "gender_label", "age_text",
                        "created_date")
    return rows.filter(F.lower(shown).contains(F.lower(F.lit(needle))))


def patient_lookup(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """One live patient record by id, all stored columns."""
    return live(Tables(spark, data_dir).patients).filter(F.col("id") == patient_id)


def id_by_name(spark: SparkSession, data_dir: str, q: str = "  حساب شركة التأمين الصحي ") -> DataFrame:
    """The smallest id of a live patient whose stored name equals the trimmed ``q``."""
    people = live(Tables(spark, data_dir).patients).filter(F.col("full_name") == q.strip())
    return people.orderBy("id").limit(1).select(F.col("id").alias("patient_id"), "full_name")


def pick_list(patients: DataFrame, scope: str = "live", order: str = "full_name") -> DataFrame:
    """(patient_id, full_name) for pickers: all patients by id, or live patients by name."""
    rows = live(patients) if scope == "live" else patients
    rows = rows.select(F.col("id").alias("patient_id"), "full_name")
    keys = [F.col(order).asc_nulls_first()] + ([F.col("patient_id").asc()] if order != "patient_id" else [])
    return global_position(rows, keys, "pos").select("pos", "patient_id", "full_name")


def patient_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live patients ordered by stored name (code-point order), then id."""
    return pick_list(Tables(spark, data_dir).patients, "live", "full_name")


def finance_patient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All patients by id, soft-deleted ones included, as offered for a new plan or payment."""
    return pick_list(Tables(spark, data_dir).patients, "all", "patient_id")


def recent_patients(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recently registered patients, deleted ones included."""
    p = Tables(spark, data_dir).patients
    top = rank_top(p, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], k)
    return top.select("rank", F.col("id").alias("patient_id"), "full_name", "phone", "is_deleted", "created_at")


def patient_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per live patient, nulls kept as JSON null."""
    p = live(Tables(spark, data_dir).patients)
    stamp = "yyyy-MM-dd HH:mm:ss"
    doc = F.to_json(F.struct(
        "id", "full_name", "phone", "email", "date_of_birth", "gender", "address", "notes", "is_deleted",
        F.date_format("deleted_at", stamp).alias("deleted_at"), F.date_format("created_at", stamp).alias("created_at")),
        {"ignoreNullFields": "false"})
    return p.select(F.col("id").alias("patient_id"), doc.alias("doc"))


def next_free_patient_ids(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` smallest positive ids no patient row uses (soft-deleted ids stay used)."""
    return first_free_ids(Tables(spark, data_dir).patients, "id", k).select("rank", "free_id")


LIVE_PATIENTS_SQL = """
WITH p AS (
  SELECT *, translate(regexp_replace(date_of_birth, '^\\s+|\\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789') AS t
  FROM patients WHERE is_deleted = 0
), v AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n FROM p
)
SELECT id AS patient_id, full_name, phone, CASE WHEN gender = 'male' THEN 'ذكر' ELSE 'أنثى' END AS gender_label,
       CASE WHEN date_of_birth IS NULL OR date_of_birth = '' OR n IS NULL THEN '—'
            WHEN n > 1000 THEN CAST(2026 - n AS VARCHAR) || ' سنة' ELSE CAST(n AS VARCHAR) || ' سنة' END AS age_text,
       strftime(created_at, '%Y-%m-%d') AS created_date
FROM v
"""

PATIENT_TRASH_SQL = """
WITH p AS (
  SELECT *, translate(regexp_replace(date_of_birth, '^\\s+|\\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789') AS t
  FROM patients WHERE is_deleted = 1
)
SELECT row_number() OVER (ORDER BY deleted_at DESC NULLS LAST, id DESC) AS list_pos, id AS patient_id, full_name, phone,
       CASE WHEN email IS NULL OR email = '' THEN '—' ELSE email END AS email_text, date_of_birth,
       CASE WHEN date_of_birth IS NULL OR date_of_birth = '' THEN NULL
            ELSE CAST(2026 - coalesce(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END,
                                      CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                                           THEN CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END, 0) AS INTEGER) END AS age,
       deleted_at
FROM p
"""

PATIENT_SEARCH_SQL = """
SELECT id AS patient_id, full_name, phone FROM patients
WHERE is_deleted = 0
  AND (translate(full_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%'
       OR translate(phone, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%')
"""

PATIENT_SEARCH_BY_NUMBER_SQL = """
SELECT id AS patient_id, full_name, phone FROM patients WHERE is_deleted = 0 AND id = 42
"""

ROW_CONTAINS_SEARCH_SQL = f"""
SELECT * FROM ({LIVE_PATIENTS_SQL}) r
WHERE contains(lower(concat_ws('', CAST(patient_id AS VARCHAR), full_name, phone, gender_label, age_text, created_date)), 'ra')
"""

PATIENT_LOOKUP_SQL = """
SELECT * FROM patients WHERE id = 1 AND is_deleted = 0
"""

ID_BY_NAME_SQL = """
SELECT id AS patient_id, full_name FROM patients
WHERE is_deleted = 0 AND full_name = 'حساب شركة التأمين الصحي' ORDER BY id LIMIT 1
"""

PATIENT_PICK_LIST_SQL = """
SELECT row_number() OVER (ORDER BY full_name COLLATE "binary", id) AS pos, id AS patient_id, full_name
FROM patients WHERE is_deleted = 0
"""

FINANCE_PATIENT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY id) AS pos, id AS patient_id, full_name FROM patients
"""

RECENT_PATIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank, id AS patient_id,
       full_name, phone, is_deleted, created_at
FROM patients ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 5
"""

NEXT_FREE_PATIENT_IDS_SQL = """
WITH c AS (
  SELECT n FROM range(1, (SELECT coalesce(max(id), 0) + 6 FROM patients)) r(n)
  WHERE n NOT IN (SELECT id FROM patients)
)
SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER) AS rank, n AS free_id FROM c ORDER BY n LIMIT 5
"""
