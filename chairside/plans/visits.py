"""Visit jobs: appointment lists with display names, the day schedule, trash and visit statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import strict_day, weekday0
from chairside.operators.numbering import global_position
from chairside.plans.reports import round_half_even, winners_with_names
from chairside.sources.tables import Tables

# The day the schedule job shows unless told otherwise.
SCHEDULE_DAY = dt.date(2026, 12, 20)


def live_appointments(appointments: DataFrame) -> DataFrame:
    return appointments.filter(F.col("is_deleted") == 0)


def named_appointments(appointments: DataFrame, patients: DataFrame, keep_deleted_patients: bool) -> DataFrame:
    """Appointments left-joined to their patient with display name and phone.

    The name is the patient's name, else the guest name, else a dash; the phone likewise with an
    empty default. Without ``keep_deleted_patients`` the visits of soft-deleted patients drop
    out while guests and visits of missing patients stay.
    """
    people = patients.select(F.col("id").alias("_pid"), F.col("full_name").alias("_pname"),
                             F.col("phone").alias("_pphone"), F.col("is_deleted").alias("_pdel"))
    rows = appointments.join(people, appointments.patient_id == people._pid, "left")
    if not keep_deleted_patients:
        rows = rows.filter(F.col("_pid").isNull() | (F.col("_pdel") == 0))
    return (rows.withColumn("patient_name", text.first_filled(F.col("_pname"), F.col("guest_name"), default=text.DASH))
            .withColumn("patient_phone", text.first_filled(F.col("_pphone"), F.col("guest_phone"), default=""))
            .drop("_pid", "_pname", "_pphone", "_pdel"))


def appointments_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live appointments with display name and phone, newest date first."""
    t = Tables(spark, data_dir)
    rows = named_appointments(live_appointments(t.appointments), t.patients, keep_deleted_patients=False).select(
        F.col("id").alias("appointment_id"), "patient_id", "appointment_date", "appointment_time", "status",
        "patient_name", "patient_phone")
    rows = global_position(rows, [F.col("appointment_date").desc_nulls_last(),
                                  F.col("appointment_time").asc_nulls_first(), F.col("appointment_id").asc()],
                           "list_pos")
    return rows.select("list_pos", "appointment_id", "patient_id", "appointment_date", "appointment_time", "status",
                       "patient_name", "patient_phone")


def day_schedule(spark: SparkSession, data_dir: str, day: dt.date = SCHEDULE_DAY) -> DataFrame:
    """One day's live schedule in time order with 12-hour times and Arabic status labels."""
    t = Tables(spark, data_dir)
    appts = live_appointments(t.appointments).filter(F.col("appointment_date") == day.isoformat())
    rows = named_appointments(appts, t.patients, keep_deleted_patients=False).select(
        F.col("id").alias("appointment_id"), "appointment_time",
        text.time12(F.col("appointment_time")).alias("time_label"), "duration_minutes",
        text.lookup(F.col("status"), text.VISIT_STATUS_AR).alias("status_label"), "patient_name", "patient_phone")
    rows = global_position(rows, [F.col("appointment_time").asc_nulls_first(), F.col("appointment_id").asc()], "slot")
    return rows.select("slot", "appointment_id", "appointment_time", "time_label", "duration_minutes", "status_label",
                       "patient_name", "patient_phone")


def deleted_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appointment trash, most recently deleted first."""
    t = Tables(spark, data_dir)
    rows = named_appointments(t.appointments.filter(F.col("is_deleted") == 1), t.patients,
                              keep_deleted_patients=True).select(
        F.col("id").alias("appointment_id"), "patient_id", "appointment_date", "deleted_at", "patient_name",
        "patient_phone")
    rows = global_position(rows, [F.col("deleted_at").desc_nulls_last(), F.col("appointment_id").desc()], "list_pos")
    return rows.select("list_pos", "appointment_id", "patient_id", "appointment_date", "deleted_at", "patient_name",
                       "patient_phone")


def appointment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live appointments per stored status value."""
    appts = live_appointments(Tables(spark, data_dir).appointments)
    return appts.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


def busy_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live appointments per weekday (0 = Sunday), all seven days, busiest flagged."""
    appts = live_appointments(Tables(spark, data_dir).appointments)
    counts = (appts.select(weekday0(strict_day(F.col("appointment_date"))).alias("_dow"))
              .filter(F.col("_dow").isNotNull()).groupBy("_dow").agg(F.count(F.lit(1)).alias("_cnt")))
    # Seven weekdays: a fixed seven-row spine, broadcast by size.
    days = appts.sparkSession.range(7).select(F.col("id").cast("int").alias("dow"))
    filled = days.join(F.broadcast(counts), days.dow == counts._dow, "left").select(
        "dow", F.coalesce("_cnt", F.lit(0)).cast("bigint").alias("cnt"))
    top = F.max("cnt").over(Window.partitionBy(F.lit(1)))
    return filled.select("dow", "cnt", ((F.col("cnt") == top) & (top > 0)).alias("busiest"))


def visit_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live appointments per weekday (0 = Sunday) and starting hour, every one of the 7 x 24 cells
    present, for planning staff. Counted are appointments with a real 'yyyy-MM-dd' date and a time
    'H:MM' or 'HH:MM' whose hour is 0..23."""
    appts = live_appointments(Tables(spark, data_dir).appointments)
    parts = F.split(F.col("appointment_time"), ":", -1)
    hour = text.whole_number(parts.getItem(0))
    valid = (F.size(parts) >= 2) & hour.between(0, 23)
    counts = (appts.select(weekday0(strict_day(F.col("appointment_date"))).alias("_dow"),
                           F.when(valid, hour).cast("int").alias("_hour"))
              .filter(F.col("_dow").isNotNull() & F.col("_hour").isNotNull())
              .groupBy("_dow", "_hour").agg(F.count(F.lit(1)).alias("_cnt")))
    # The 168 weekday-hour cells: a fixed grid, and the counts joined to it have at most 168 rows.
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("dow"), (F.col("id") % 24).cast("int")
                                      .alias("hour"))
    rows = grid.join(F.broadcast(counts), (grid.dow == counts._dow) & (grid.hour == counts._hour), "left")
    return rows.select("dow", "hour", F.coalesce("_cnt", F.lit(0)).cast("bigint").alias("cnt"))


def completed_live_visits(appointments: DataFrame) -> DataFrame:
    return appointments.filter((F.col("status") == "completed") & (F.col("is_deleted") == 0))


def top_visitors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` patients with the most completed live visits and their latest visit date."""
    t = Tables(spark, data_dir)
    visits = (completed_live_visits(t.appointments).filter(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("visit_count"), F.max("appointment_date").alias("last_visit")))
    top = winners_with_names(visits, t.patients, [F.col("visit_count").desc(), F.col("patient_id").asc()], k, True)
    return top.select("rank", "patient_id", "full_name", "phone", "visit_count", "last_visit")


def last_visits(appointments: DataFrame) -> DataFrame:
    """Latest completed, non-deleted visit date (as stored text) per patient id."""
    return (completed_live_visits(appointments).filter(F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(F.max("appointment_date").alias("last_visit")))


def last_completed_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's most recent completed visit date."""
    return last_visits(Tables(spark, data_dir).appointments)


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of live appointments that were completed, as a whole percent."""
    appts = live_appointments(Tables(spark, data_dir).appointments)
    agg = appts.agg(F.count_if(F.col("status") == "completed").alias("completed"), F.count(F.lit(1)).alias("total"))
    pct = F.when(F.col("total") > 0, round_half_even(F.col("completed") / F.col("total") * 100, 0)).otherwise(0)
    return agg.select("completed", "total", pct.cast("bigint").alias("pct"))


_NAMES_SQL = """
  coalesce(nullif(trim(p.full_name), ''), nullif(trim(a.guest_name), ''), '—') AS patient_name,
  coalesce(nullif(trim(p.phone), ''), nullif(trim(a.guest_phone), ''), '') AS patient_phone
"""

APPOINTMENTS_WITH_NAMES_SQL = f"""
SELECT row_number() OVER (ORDER BY a.appointment_date DESC NULLS LAST, a.appointment_time ASC NULLS FIRST, a.id)
         AS list_pos,
       a.id AS appointment_id, a.patient_id, a.appointment_date, a.appointment_time, a.status, {_NAMES_SQL}
FROM appointments a LEFT JOIN patients p ON p.id = a.patient_id
WHERE a.is_deleted = 0 AND (p.id IS NULL OR p.is_deleted = 0)
"""

DAY_SCHEDULE_SQL = f"""
WITH d AS (
  SELECT a.*, {_NAMES_SQL}, string_split(a.appointment_time, ':') AS parts
  FROM appointments a LEFT JOIN patients p ON p.id = a.patient_id
  WHERE a.is_deleted = 0 AND (p.id IS NULL OR p.is_deleted = 0) AND a.appointment_date = '2026-12-20'
), h AS (
  SELECT *, CASE WHEN regexp_full_match(trim(parts[1], ' \t\n\r'), '[+-]?[0-9]+')
                 THEN CAST(trim(parts[1], ' \t\n\r') AS BIGINT) END AS hh
  FROM d
)
SELECT row_number() OVER (ORDER BY appointment_time NULLS FIRST, id) AS slot, id AS appointment_id, appointment_time,
       CASE WHEN appointment_time IS NOT NULL AND hh IS NOT NULL AND len(parts) >= 2
            THEN CAST(CASE WHEN ((hh % 12) + 12) % 12 = 0 THEN 12 ELSE ((hh % 12) + 12) % 12 END AS VARCHAR)
                 || ':' || parts[2] || ' ' || CASE WHEN hh < 12 THEN 'ص' ELSE 'م' END
            ELSE appointment_time END AS time_label,
       duration_minutes,
       CASE status WHEN 'scheduled' THEN 'مجدول' WHEN 'completed' THEN 'مكتمل' WHEN 'cancelled' THEN 'ملغي'
                   WHEN 'no_show' THEN 'لم يحضر' ELSE status END AS status_label,
       patient_name, patient_phone
FROM h
"""

DELETED_APPOINTMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY a.deleted_at DESC NULLS LAST, a.id DESC) AS list_pos, a.id AS appointment_id,
       a.patient_id, a.appointment_date, a.deleted_at, {_NAMES_SQL}
FROM appointments a LEFT JOIN patients p ON p.id = a.patient_id
WHERE a.is_deleted = 1
"""

APPOINTMENT_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS cnt FROM appointments WHERE is_deleted = 0 GROUP BY status
"""

BUSY_WEEKDAYS_SQL = """
WITH c AS (
  SELECT CAST(dayofweek(CAST(appointment_date AS DATE)) AS INTEGER) AS dow, count(*) AS cnt
  FROM appointments
  WHERE is_deleted = 0 AND regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(appointment_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1
), f AS (
  SELECT CAST(d.dow AS INTEGER) AS dow, coalesce(c.cnt, 0) AS cnt
  FROM range(7) d(dow) LEFT JOIN c ON c.dow = d.dow
)
SELECT dow, cnt, cnt = max(cnt) OVER () AND max(cnt) OVER () > 0 AS busiest FROM f
"""

TOP_VISITORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, p.id) AS INTEGER) AS rank, p.id AS patient_id, p.full_name,
       p.phone, count(*) AS visit_count, max(a.appointment_date) AS last_visit
FROM appointments a JOIN patients p ON p.id = a.patient_id
WHERE a.status = 'completed' AND a.is_deleted = 0
GROUP BY p.id, p.full_name, p.phone
ORDER BY visit_count DESC, patient_id LIMIT 10
"""

LAST_COMPLETED_VISIT_SQL = """
SELECT patient_id, max(appointment_date) AS last_visit FROM appointments
WHERE status = 'completed' AND is_deleted = 0 AND patient_id IS NOT NULL GROUP BY patient_id
"""

COMPLETION_RATE_SQL = """
SELECT count(*) FILTER (WHERE status = 'completed') AS completed, count(*) AS total,
       CASE WHEN count(*) > 0 THEN CAST(round_even(count(*) FILTER (WHERE status = 'completed') / count(*) * 100, 0)
            AS BIGINT) ELSE 0 END AS pct
FROM appointments WHERE is_deleted = 0
"""

VISIT_LOAD_BY_HOUR_SQL = """
WITH a AS (
  SELECT CAST(dayofweek(CAST(appointment_date AS DATE)) AS INTEGER) AS dow, string_split(appointment_time, ':') AS parts
  FROM appointments
  WHERE is_deleted = 0 AND regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(appointment_date, '%Y-%m-%d') IS NOT NULL
), h AS (
  SELECT dow, CASE WHEN len(parts) >= 2 AND regexp_full_match(trim(parts[1], ' \t\n\r'), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(parts[1], ' \t\n\r') AS BIGINT) END AS hour
  FROM a
), c AS (
  SELECT dow, CAST(hour AS INTEGER) AS hour, count(*) AS cnt FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2
)
SELECT CAST(g.i // 24 AS INTEGER) AS dow, CAST(g.i % 24 AS INTEGER) AS hour, coalesce(c.cnt, 0) AS cnt
FROM range(168) g(i) LEFT JOIN c ON c.dow = g.i // 24 AND c.hour = g.i % 24
"""
