"""Arrears jobs: the overdue list, its headline figures, cards and the collectable population."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators import arrears
from chairside.operators.numbering import global_position
from chairside.plans.defaults import CYCLE_DAYS, GRACE_DAYS, REPORT_DATE
from chairside.sources.tables import Tables


def overdue_plans(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                  cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Every active instalment plan behind by at least half a dinar on ``as_of``."""
    t = Tables(spark, data_dir)
    return arrears.overdue(t.treatment_plans, t.patients, as_of, cycle_days, grace_days)


def overdue_totals(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                   cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Number of overdue plans, overdue money and plans three or more instalments behind."""
    return arrears.overdue_totals(overdue_plans(spark, data_dir, as_of, cycle_days, grace_days))


def overdue_header_text(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                        cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Overdue page headline; the total is written whole in Arabic-Indic digits."""
    totals = overdue_totals(spark, data_dir, as_of, cycle_days, grace_days)
    whole = F.col("total_overdue").cast("bigint").cast("string")
    return totals.select(F.col("plan_count").alias("overdue_count"), "heavy_count",
                         text.arabic_digits(whole).alias("total_overdue_ar"))


def overdue_cards(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                  cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Card fields of each overdue plan, in order of lateness."""
    rows = overdue_plans(spark, data_dir, as_of, cycle_days, grace_days)
    cards = rows.select(
        "plan_id", "days_late",
        F.substring(F.col("patient_name"), 1, 1).alias("avatar"),
        text.blank_to(F.col("patient_phone"), text.DASH).alias("phone_text"),
        F.col("monthly_inst").cast("bigint").alias("monthly_inst_int"),
        F.date_format("created_date", "yyyy-MM-dd").alias("start_text"),
        F.date_format("next_due", "yyyy-MM-dd").alias("next_due_text"))
    cards = global_position(cards, [F.col("days_late").desc(), F.col("plan_id").asc()], "card_pos")
    return cards.select("plan_id", "card_pos", "avatar", "phone_text", "monthly_inst_int", "start_text",
                        "next_due_text")


def overdue_by_patient(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                       cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Collection list: per patient with overdue plans, how many plans are behind, the overdue
    money, the most instalments behind on one plan and the worst lateness, worst first."""
    rows = overdue_plans(spark, data_dir, as_of, cycle_days, grace_days)
    per = rows.groupBy("patient_id").agg(
        F.first("patient_name").alias("patient_name"), F.first("patient_phone").alias("patient_phone"),
        F.count(F.lit(1)).alias("plans_behind"), F.sum("overdue_amount").alias("overdue_amount"),
        F.max("overdue_months").alias("max_overdue_months"), F.max("days_late").alias("max_days_late"))
    per = global_position(per, [F.col("max_days_late").desc(), F.col("overdue_amount").desc(),
                                F.col("patient_id").asc()], "list_pos")
    return per.select("list_pos", "patient_id", "patient_name", "patient_phone", "plans_behind", "overdue_amount",
                      "max_overdue_months", arrears.severity(F.col("max_days_late")).alias("severity"),
                      "max_days_late")


def collectable_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active plans with instalments and a balance, with the patient's name and phone."""
    t = Tables(spark, data_dir)
    plans = arrears.collectable(t.treatment_plans)
    people = t.patients.select(F.col("id").alias("_pid"), F.col("full_name").alias("patient_name"),
                               F.col("phone").alias("patient_phone"))
    return (plans.join(people, plans.patient_id == people._pid, "inner")
            .select(F.col("id").alias("plan_id"), "patient_id", "patient_name", "patient_phone", "description",
                    "total_cost", "initial_payment", "installments_count", "amount_paid",
                    (F.col("total_cost") - F.col("amount_paid")).alias("remaining"), "created_at"))


# Independent statement of the overdue list for DuckDB: instalments are enumerated one by one
# instead of the closed form used by the job.
OVERDUE_PLANS_SQL = """
WITH cand AS (
  SELECT t.id AS plan_id, t.patient_id, p.full_name AS patient_name, p.phone AS patient_phone,
         t.description, t.total_cost, t.amount_paid, coalesce(t.initial_payment, 0) AS init,
         t.installments_count AS n, CAST(t.created_at AS DATE) AS created_date,
         date_diff('day', CAST(t.created_at AS DATE), DATE '2026-12-24') AS d
  FROM treatment_plans t JOIN patients p ON p.id = t.patient_id
  WHERE t.status = 'active' AND t.installments_count > 0 AND t.total_cost - t.amount_paid > 0
), inst AS (
  SELECT *, (total_cost - init) / n AS monthly_inst,
         (SELECT count(*) FROM range(1, n + 1) r(k)
           WHERE created_date + CAST(30 * k + 20 AS INTEGER) <= DATE '2026-12-24') AS om
  FROM cand
), due AS (
  SELECT *, init + om * monthly_inst AS expected_paid, init + om * monthly_inst - amount_paid AS overdue_amount
  FROM inst WHERE monthly_inst > 0 AND om > 0
)
SELECT plan_id, patient_id, patient_name, patient_phone, description, total_cost, amount_paid,
       total_cost - amount_paid AS remaining, expected_paid, overdue_amount,
       CAST(om AS INTEGER) AS overdue_months, CAST(d - 30 * om AS INTEGER) AS days_late, monthly_inst,
       (SELECT min(created_date + CAST(30 * k AS INTEGER)) FROM range(om + 1, n + 2) r(k)
         WHERE created_date + CAST(30 * k AS INTEGER) >= DATE '2026-12-24') AS next_due,
       created_date,
       CASE WHEN d - 30 * om >= 60 THEN 'high' WHEN d - 30 * om >= 30 THEN 'mid' ELSE 'low' END AS severity
FROM due WHERE overdue_amount >= 0.5
"""

OVERDUE_TOTALS_SQL = f"""
SELECT count(*) AS plan_count, coalesce(sum(overdue_amount), 0.0) AS total_overdue,
       count(*) FILTER (WHERE overdue_months >= 3) AS heavy_count
FROM ({OVERDUE_PLANS_SQL}) o
"""

OVERDUE_HEADER_TEXT_SQL = f"""
SELECT plan_count AS overdue_count, heavy_count,
       translate(CAST(CAST(trunc(total_overdue) AS BIGINT) AS VARCHAR), '0123456789', '٠١٢٣٤٥٦٧٨٩') AS total_overdue_ar
FROM ({OVERDUE_TOTALS_SQL}) t
"""

OVERDUE_CARDS_SQL = f"""
SELECT plan_id, row_number() OVER (ORDER BY days_late DESC, plan_id) AS card_pos,
       substr(patient_name, 1, 1) AS avatar,
       CASE WHEN patient_phone IS NULL OR patient_phone = '' THEN '—' ELSE patient_phone END AS phone_text,
       CAST(trunc(monthly_inst) AS BIGINT) AS monthly_inst_int,
       strftime(created_date, '%Y-%m-%d') AS start_text, strftime(next_due, '%Y-%m-%d') AS next_due_text
FROM ({OVERDUE_PLANS_SQL}) o
"""

COLLECTABLE_PLANS_SQL = """
SELECT t.id AS plan_id, t.patient_id, p.full_name AS patient_name, p.phone AS patient_phone, t.description,
       t.total_cost, t.initial_payment, t.installments_count, t.amount_paid,
       t.total_cost - t.amount_paid AS remaining, t.created_at
FROM treatment_plans t JOIN patients p ON p.id = t.patient_id
WHERE t.status = 'active' AND t.installments_count > 0 AND t.total_cost - t.amount_paid > 0
"""

OVERDUE_BY_PATIENT_SQL = f"""
SELECT row_number() OVER (ORDER BY max(days_late) DESC, sum(overdue_amount) DESC, patient_id) AS list_pos,
       patient_id, any_value(patient_name) AS patient_name, any_value(patient_phone) AS patient_phone,
       count(*) AS plans_behind, sum(overdue_amount) AS overdue_amount, max(overdue_months) AS max_overdue_months,
       CASE WHEN max(days_late) >= 60 THEN 'high' WHEN max(days_late) >= 30 THEN 'mid' ELSE 'low' END AS severity,
       max(days_late) AS max_days_late
FROM ({OVERDUE_PLANS_SQL}) o GROUP BY patient_id
"""
