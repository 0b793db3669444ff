"""Prescription jobs: the live-patient guard, drug display lines and the profile list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import iso_minute_text
from chairside.functions.drugs import drug_elements, drug_line
from chairside.operators.numbering import number_within
from chairside.plans.registry import live
from chairside.sources.tables import Tables


def with_live_patient(df: DataFrame, patients: DataFrame, fk: str = "patient_id") -> DataFrame:
    """Rows whose patient id is non-zero and belongs to a live patient (semi join)."""
    ids = live(patients).select(F.col("id").alias("_pid"))
    return df.filter(F.col(fk) != 0).join(ids, F.col(fk) == ids._pid, "left_semi")


def prescriptions_of_live_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions of live patients, unchanged."""
    t = Tables(spark, data_dir)
    return with_live_patient(t.prescriptions, t.patients).select(
        F.col("id").alias("prescription_id"), "patient_id", "rx_number", "prescription_date", "drugs", "created_at")


def drug_lines(prescriptions: DataFrame) -> DataFrame:
    """One display line per drug of each prescription, numbered from 1."""
    return prescriptions.select(F.col("id").alias("prescription_id"),
                                F.posexplode(drug_elements(F.col("drugs"))).alias("_pos", "_e")).select(
        "prescription_id", (F.col("_pos") + 1).cast("int").alias("item_no"), drug_line(F.col("_e")).alias("line"))


def prescription_drug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lines of every prescription's stored drug list."""
    return drug_lines(Tables(spark, data_dir).prescriptions)


def prescription_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display fields of each prescription, newest first within each patient."""
    rx = Tables(spark, data_dir).prescriptions.withColumn("_day", F.to_date("created_at"))
    numbered = number_within(rx, ["patient_id"], "_day",
                             [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "pos",
                             split_ascending=False)
    rx_text = F.when(F.col("rx_number").isNull() | (F.col("rx_number") == 0), F.lit(text.DASH)).otherwise(
        F.col("rx_number").cast("string"))
    return numbered.select(F.col("id").alias("prescription_id"), "patient_id", "pos", rx_text.alias("rx_text"),
                           text.blank_to(F.col("prescription_date"), text.DASH).alias("date_text"),
                           text.blank_to(F.col("patient_age"), text.DASH).alias("age_text"),
                           iso_minute_text(F.col("created_at")).alias("created_minute"))


PRESCRIPTIONS_OF_LIVE_PATIENTS_SQL = """
SELECT r.id AS prescription_id, r.patient_id, r.rx_number, r.prescription_date, r.drugs, r.created_at
FROM prescriptions r WHERE r.patient_id <> 0 AND r.patient_id IN (SELECT id FROM patients WHERE is_deleted = 0)
"""

PRESCRIPTION_DRUG_LINES_SQL = """
WITH j AS (
  SELECT id, CASE WHEN json_valid(drugs) THEN CAST(drugs AS JSON) END AS v FROM prescriptions
), e AS (
  SELECT id, i, CAST(json_extract(v, '$[' || i || ']') AS JSON) AS el, FALSE AS from_string
  FROM j, range(CAST(CASE WHEN json_type(v) = 'ARRAY' THEN json_array_length(v) ELSE 0 END AS BIGINT)) r(i)
  UNION ALL SELECT id, 0, v, FALSE FROM j WHERE json_type(v) = 'OBJECT'
  UNION ALL SELECT id, 0, v, TRUE FROM j WHERE json_type(v) = 'VARCHAR'
), f AS (
  SELECT id, i, from_string OR json_type(el) = 'OBJECT' AS is_obj,
         CASE WHEN from_string THEN json_extract_string(el, '$') ELSE json_extract_string(el, '$.name') END AS name,
         CASE WHEN from_string THEN NULL ELSE json_extract_string(el, '$.dosage') END AS dosage,
         CASE WHEN from_string THEN NULL ELSE json_extract_string(el, '$.frequency') END AS frequency
  FROM e
)
SELECT id AS prescription_id, CAST(i + 1 AS INTEGER) AS item_no,
       CASE WHEN is_obj THEN coalesce(name, '')
            || CASE WHEN dosage IS NOT NULL AND dosage <> '' THEN ' – ' || dosage ELSE '' END
            || CASE WHEN frequency IS NOT NULL AND frequency <> '' THEN ' – ' || frequency ELSE '' END
            ELSE '' END AS line
FROM f
"""

PRESCRIPTION_LIST_SQL = """
SELECT id AS prescription_id, patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC NULLS LAST, id DESC) AS pos,
       CASE WHEN rx_number IS NULL OR rx_number = 0 THEN '—' ELSE CAST(rx_number AS VARCHAR) END AS rx_text,
       CASE WHEN prescription_date IS NULL OR prescription_date = '' THEN '—' ELSE prescription_date END AS date_text,
       CASE WHEN patient_age IS NULL OR patient_age = '' THEN '—' ELSE patient_age END AS age_text,
       strftime(created_at, '%Y-%m-%d %H:%M') AS created_minute
FROM prescriptions
"""
