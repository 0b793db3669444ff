"""Follow-up jobs: patients to call back, orthodontic arrears and the day's messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import strict_day
from chairside.operators.money import money_sum
from chairside.operators.scope import live, on_day
from chairside.plans import arrears, visits
from chairside.plans.defaults import REPORT_DATE
from chairside.sources.tables import Tables

RECALL_DAYS = 180  # days after the last completed visit until a check-up is due
VISIT_DAY = dt.date(2026, 12, 26)  # the working day after the reporting date
ALERT_DAYS = 7  # lateness at which an overdue instalment is reminded of, unless the settings say otherwise


def recall_list(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, gap_days: int = RECALL_DAYS) -> DataFrame:
    """Live patients whose last completed visit is ``gap_days`` or more ago and who have no visit booked."""
    t = Tables(spark, data_dir)
    day = strict_day(F.col("appointment_date"))
    seen = (visits.live_appointments(t.appointments).where(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(F.max(F.when(F.col("status") == "completed", day)).alias("last_visit"),
                   F.max(F.when(F.col("status") == "scheduled", day)).alias("_booked")))
    due = seen.where((F.col("last_visit") <= F.lit(as_of - dt.timedelta(gap_days)))
                       & (F.col("_booked").isNull() | (F.col("_booked") < F.lit(as_of))))
    return due.join(live(t.patients), F.col("patient_id") == F.col("id")).select(
        "patient_id", "full_name", "phone", "last_visit", F.datediff(F.lit(as_of), "last_visit").alias("days_since"))


def ortho_arrears(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Orthodontic patients with unpaid instalments past their due date: how many, how much and since when."""
    t = Tables(spark, data_dir)
    due = strict_day(F.col("due_date"))
    late = (t.ortho_installments.where((F.col("paid") == 0) & (due < F.lit(as_of))).groupBy("ortho_patient_id")
            .agg(F.count(F.lit(1)).alias("overdue_count"), money_sum(F.col("amount")).alias("overdue_amount"),
                 F.min(due).alias("oldest_due")))
    return late.join(t.ortho_patients, F.col("ortho_patient_id") == F.col("id")).select(
        "ortho_patient_id", "full_name", "phone", "overdue_count", "overdue_amount", "oldest_due",
        F.datediff(F.lit(as_of), "oldest_due").alias("days_late"))


def wanted_kinds(settings: DataFrame) -> DataFrame:
    """The kinds of message switched on in the settings, with the least lateness at which each is sent (at most three rows)."""
    value = lambda key: F.max(F.when(F.col("key") == key, text.ustrip(F.col("value"))))
    options = settings.agg(*(value(key).alias(key) for key in (
        "notify_appointments", "notify_installments", "notify_followup", "overdue_alert_days")))
    alert_days = F.coalesce(text.whole_number(F.col("overdue_alert_days")), F.lit(ALERT_DAYS).cast("bigint"))
    kind = lambda name, switch, least: F.struct(F.lit(name).alias("kind"), F.col(switch).alias("switch"), least.alias("least_days"))
    always = F.lit(None).cast("bigint")
    return options.select(F.inline(F.array(
        kind("appointment", "notify_appointments", always), kind("installment", "notify_installments", alert_days),
        kind("followup", "notify_followup", always)))).where(F.col("switch").isin("1", "on")).select("kind", "least_days")


def daily_reminders(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, visit_day: dt.date = VISIT_DAY) -> DataFrame:
    """The day's messages: visits on the next working day, overdue instalments and check-ups now due, as the settings allow."""
    t = Tables(spark, data_dir)
    booked = on_day(visits.live_appointments(t.appointments), "appointment_date", visit_day).where(F.col("status") == "scheduled")
    message = lambda rows, kind, ref, name, phone, late: rows.select(
        F.lit(kind).alias("kind"), F.col(ref).alias("ref_id"), F.col(name).alias("patient_name"),
        F.col(phone).alias("patient_phone"), late.cast("bigint").alias("_late"))
    messages = (
        message(visits.named_appointments(booked, t.patients, keep_deleted_patients=False), "appointment", "id", "patient_name", "patient_phone", F.lit(None))
        .unionByName(message(arrears.overdue_plans(spark, data_dir, as_of), "installment", "plan_id", "patient_name", "patient_phone", F.col("days_late")))
        .unionByName(message(recall_list(spark, data_dir, as_of), "followup", "patient_id", "full_name", "phone", F.lit(None))))
    return (messages.join(F.broadcast(wanted_kinds(t.clinic_settings)), "kind")
            .where(F.col("least_days").isNull() | (F.col("_late") >= F.col("least_days")))
            .select("kind", "ref_id", "patient_name", "patient_phone"))


_DAY_SQL = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({0} AS DATE) END"

RECALL_LIST_SQL = f"""
WITH a AS (SELECT patient_id, status, {_DAY_SQL.format('appointment_date')} AS day FROM appointments WHERE is_deleted = 0)
SELECT p.id AS patient_id, p.full_name, p.phone, max(a.day) AS last_visit, CAST(DATE '2026-12-24' - max(a.day) AS INTEGER) AS days_since
FROM patients p JOIN a ON a.patient_id = p.id AND a.status = 'completed' AND a.day IS NOT NULL
WHERE p.is_deleted = 0 AND NOT EXISTS (SELECT 1 FROM a b WHERE b.patient_id = p.id AND b.status = 'scheduled' AND b.day >= DATE '2026-12-24')
GROUP BY p.id, p.full_name, p.phone HAVING max(a.day) <= DATE '2026-06-27'
"""

ORTHO_ARREARS_SQL = f"""
WITH i AS (SELECT *, {_DAY_SQL.format('due_date')} AS due FROM ortho_installments WHERE paid = 0)
SELECT p.id AS ortho_patient_id, p.full_name, p.phone, count(*) AS overdue_count, sum(i.amount) AS overdue_amount, min(due) AS oldest_due,
       CAST(DATE '2026-12-24' - min(due) AS INTEGER) AS days_late
FROM ortho_patients p JOIN i ON i.ortho_patient_id = p.id WHERE due < DATE '2026-12-24' GROUP BY p.id, p.full_name, p.phone
"""

DAILY_REMINDERS_SQL = f"""
WITH s AS (SELECT key, trim(value, ' \t\n\r') AS value FROM clinic_settings), o AS (SELECT key FROM s WHERE value IN ('1', 'on'))
SELECT 'appointment' AS kind, appointment_id AS ref_id, patient_name, patient_phone FROM ({visits.APPOINTMENTS_WITH_NAMES_SQL}) a
WHERE status = 'scheduled' AND appointment_date = '2026-12-26' AND 'notify_appointments' IN (SELECT key FROM o)
UNION ALL
SELECT 'installment', plan_id, patient_name, patient_phone FROM ({arrears.OVERDUE_PLANS_SQL}) d
WHERE 'notify_installments' IN (SELECT key FROM o)
  AND days_late >= coalesce((SELECT TRY_CAST(value AS BIGINT) FROM s WHERE key = 'overdue_alert_days' AND regexp_full_match(value, '[+-]?[0-9]+')), 7)
UNION ALL
SELECT 'followup', patient_id, full_name, phone FROM ({RECALL_LIST_SQL}) r WHERE 'notify_followup' IN (SELECT key FROM o)
"""
