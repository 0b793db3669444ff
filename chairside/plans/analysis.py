"""Management reports: income per treatment, how fast plans are paid off, attendance, tooth histories and staff activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import strict_day
from chairside.operators.running import running_lines
from chairside.plans.chart import _VALID_TEETH_SQL, classify_changes
from chairside.plans.defaults import REPORT_DATE
from chairside.plans.registry import live
from chairside.session import run_folder
from chairside.sources.snapshots import publish
from chairside.sources.tables import Tables

MONEY = "decimal(38,10)"
# Areas of the application, the actions logged in each, and the areas that a role may use if not all.
AREAS = {
    "patients": ["add_patient", "update_patient", "delete_patient", "restore_patient", "save_tooth"],
    "finance": ["add_plan", "add_payment", "delete_plan", "export_payments", "export_plans"],
    "medical": ["save_prescription"],
    "settings": ["update_settings", "change_password", "add_user", "backup"],
}
ROLE_AREAS = {"accountant": ["patients", "finance"], "doctor": ["patients", "medical"], "reception": ["patients"]}
ADMIN_ONLY = ["add_user", "backup"]


def _money(c: str):
    return F.coalesce(F.sum(F.col(c).try_cast(MONEY)), F.lit(0))


def _cents(c):
    return F.round(c, 2).cast("double")


def treatment_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per treatment the plans sold, their value and the money received for them, whoever paid.

    Payments are added up by plan before they meet the plans, so a plan with very many payments is one row there.
    """
    t = Tables(spark, data_dir)
    paid = t.payments.where("treatment_plan_id is not null").groupBy(F.col("treatment_plan_id").alias("_plan")).agg(_money("amount").alias("_paid"))
    plans = t.treatment_plans.select("id", "patient_id", "total_cost", F.lower(text.ustrip(F.coalesce("description", F.lit("")))).alias("treatment"))
    return (plans.join(paid, plans.id == paid._plan, "left").groupBy("treatment")
            .agg(F.count("*").alias("plans"), F.count_distinct("patient_id").alias("patients"), _cents(_money("total_cost")).alias("sold"),
                 _cents(_money("_paid")).alias("received")))


def collection_by_sale_month(spark: SparkSession, data_dir: str, last_month: str = "2026-12") -> DataFrame:
    """For the plans sold in each month, the money collected by the end of every month since, up to ``last_month``."""
    t = Tables(spark, data_dir)
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    last = int(last_month[:4]) * 12 + int(last_month[5:]) - 1
    plans = t.treatment_plans.select(F.col("id").alias("_plan"), number("created_at").alias("sale"), "total_cost").where(F.col("sale") <= last)
    sold = plans.groupBy("sale").agg(_money("total_cost").alias("sold"))
    by_plan = (t.payments.where("treatment_plan_id is not null")
               .groupBy("treatment_plan_id", number(F.coalesce(strict_day(F.col("payment_date")), "created_at")).alias("month")).agg(_money("amount").alias("paid")))
    # Payments before the sale count from the first month on.
    paid = (by_plan.join(plans, by_plan.treatment_plan_id == plans._plan).groupBy("sale", F.greatest("month", "sale").alias("month")).agg(F.sum("paid").alias("paid")))
    months = sold.select("sale", "sold", F.explode(F.sequence("sale", F.lit(last))).alias("month"))
    so_far = Window.partitionBy("sale").orderBy("month")  # one row per month
    rows = months.join(paid, ["sale", "month"], "left").withColumn("collected", F.sum(F.coalesce("paid", F.lit(0))).over(so_far))
    return rows.select(F.format_string("%04d-%02d", F.floor(F.col("sale") / 12), F.col("sale") % 12 + 1).alias("sale_month"),
                       (F.col("month") - F.col("sale")).cast("int").alias("months_after"), _cents(F.col("sold")).alias("sold"),
                       _cents(F.col("collected")).alias("collected"),
                       F.try_divide(F.col("collected").cast("double"), F.col("sold").cast("double")).alias("share"))


def upcoming_visit_attendance(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Booked visits of live patients, with how often the patient kept or missed earlier ones."""
    t = Tables(spark, data_dir)
    visits = live(t.appointments).select("id", "patient_id", "status", "appointment_date").where("patient_id is not null")
    day = strict_day(F.col("appointment_date"))
    booked = visits.where((F.col("status") == "scheduled") & (F.col("appointment_date") >= as_of.isoformat()) & (day >= F.lit(as_of)))
    past = visits.where(F.col("status").isin("completed", "no_show")).groupBy(F.col("patient_id").alias("_p")).agg(
        F.count_if(F.col("status") == "completed").alias("kept"), F.count_if(F.col("status") == "no_show").alias("missed"))
    people = live(t.patients).select(F.col("id").alias("_id"), "full_name", "phone").join(past, F.col("_id") == F.col("_p"), "left")
    kept, missed = (F.coalesce(c, F.lit(0)) for c in ("kept", "missed"))
    return booked.join(people, booked.patient_id == people._id).select(
        F.col("id").alias("appointment_id"), "patient_id", "full_name", "phone", day.alias("visit_date"), kept.alias("kept"), missed.alias("missed"),
        F.try_divide(missed, kept + missed).alias("miss_rate"))


def tooth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status that a charted tooth had, and from when to when it held."""
    t = Tables(spark, data_dir)
    valid = classify_changes(t.tooth_changes, t.patients).where("reason is null")
    # One status per moment leaves few rows per tooth.
    moments = valid.groupBy("patient_id", F.col("tooth_key").alias("tooth_num"), "updated_at").agg(F.max("status").alias("status"))
    tooth = Window.partitionBy("patient_id", "tooth_num").orderBy("updated_at")
    begins = moments.where("updated_at is not null").withColumn("_before", F.lag("status").over(tooth)).where(~F.col("status").eqNullSafe(F.col("_before")))
    return begins.select("patient_id", "tooth_num", "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(tooth).alias("valid_to"))


def staff_access_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each staff account did, when it was last used, and how many of its actions its role doesn't permit.

    The events that weren't permitted are written as a table ``not_permitted`` in ``out_dir``.
    """
    t = Tables(spark, data_dir)
    forbidden = {role: [a for area, actions in AREAS.items() if area not in areas for a in actions] for role, areas in ROLE_AREAS.items()}
    denied = F.col("action").isin(ADMIN_ONLY) & (F.col("role") != "admin")
    for role, actions in forbidden.items():
        denied |= (F.col("role") == role) & F.col("action").isin(actions)
    staff = t.staff_users.select(F.col("id").alias("_user"), "username", "role")
    log = t.activity_log.select("id", "user_id", "action", "created_at").where("user_id is not null").dropDuplicates(["id"])
    events = log.join(staff.drop("username"), log.user_id == staff._user).withColumn("denied", F.coalesce(denied, F.lit(False)))
    publish(events.where("denied").select("id", "user_id", "role", "action", "created_at"), f"{out_dir or run_folder(spark, 'access-review')}/not_permitted")
    used = events.groupBy("user_id").agg(F.count("*").alias("events"), F.max("created_at").alias("last_event"), F.count_if("denied").alias("not_permitted"))
    none = F.lit(0)
    return staff.join(used, staff._user == used.user_id, "left").select(
        F.col("_user").alias("user_id"), "username", text.role_label(F.col("role")).alias("role_label"), F.coalesce("events", none).alias("events"),
        "last_event", F.coalesce("not_permitted", none).alias("not_permitted"))


def credit_unlinked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the money that patients paid without naming a plan covers their open plans, oldest first. No balance changes."""
    t = Tables(spark, data_dir)
    known = t.treatment_plans.select(F.col("id").alias("_plan"))
    unlinked = t.payments.join(known, F.col("treatment_plan_id") == F.col("_plan"), "left_anti")
    credit = unlinked.groupBy(F.col("patient_id").alias("_payer")).agg(F.round(_money("amount"), 2).alias("credit"))
    owed = F.round(F.col("total_cost").try_cast(MONEY) - F.col("amount_paid").try_cast(MONEY), 2)
    plans = (t.treatment_plans.where("status = 'active'").select("id", "patient_id", "created_at", owed.alias("owed")).where("owed > 0 and patient_id is not null")
             .withColumn("_day", F.coalesce(F.unix_date(F.to_date("created_at")), F.lit(-2**31))))
    lines = running_lines(plans, "patient_id", "_day", [F.col("created_at"), F.col("id")], "owed", "_number", "_upto")
    left = F.coalesce("credit", F.lit(0)) - (F.col("_upto") - F.col("owed"))  # after the older plans
    given = F.greatest(F.least(left, F.col("owed")), F.lit(0))
    return lines.join(credit, lines.patient_id == credit._payer, "left").select(
        F.col("id").alias("plan_id"), "patient_id", F.col("owed").cast("double").alias("open_amount"), given.cast("double").alias("credited"),
        (F.col("owed") - given).cast("double").alias("still_open"))


_DAY = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({0} AS DATE) IS NOT NULL"

TREATMENT_INCOME_SQL = """
WITH r AS (SELECT treatment_plan_id AS id, sum(amount) AS paid FROM payments GROUP BY 1)
SELECT lower(trim(coalesce(description, ''), ' \t\n\r')) AS treatment, count(*) AS plans, count(DISTINCT patient_id) AS patients,
       round(coalesce(sum(total_cost), 0), 2) AS sold, round(coalesce(sum(paid), 0), 2) AS received
FROM treatment_plans t LEFT JOIN r USING (id) GROUP BY 1
"""

COLLECTION_BY_SALE_MONTH_SQL = f"""
WITH p AS (SELECT id, year(created_at) * 12 + month(created_at) - 1 AS sale, total_cost FROM treatment_plans),
m AS (
  SELECT p.sale, year(d) * 12 + month(d) - 1 AS month, amount
  FROM (SELECT *, CASE WHEN {_DAY.format('payment_date')} THEN CAST(payment_date AS DATE) ELSE CAST(created_at AS DATE) END AS d FROM payments) y
  JOIN p ON p.id = y.treatment_plan_id
), s AS (SELECT sale, coalesce(sum(total_cost), 0) AS sold FROM p WHERE sale <= 2026 * 12 + 11 GROUP BY 1)
SELECT printf('%04d-%02d', sale // 12, sale % 12 + 1) AS sale_month, CAST(k AS INTEGER) AS months_after, round(sold, 2) AS sold, round(c, 2) AS collected,
       CASE WHEN sold <> 0 THEN c / sold END AS share
FROM (SELECT s.*, k, coalesce((SELECT sum(amount) FROM m WHERE m.sale = s.sale AND m.month <= s.sale + k), 0) AS c
      FROM s, range(0, 2000) r(k) WHERE s.sale + k <= 2026 * 12 + 11) x
"""

UPCOMING_VISIT_ATTENDANCE_SQL = f"""
WITH h AS (
  SELECT patient_id, count(*) FILTER (status = 'completed') AS kept, count(*) FILTER (status = 'no_show') AS missed
  FROM appointments WHERE is_deleted = 0 GROUP BY 1
)
SELECT a.id AS appointment_id, a.patient_id, p.full_name, p.phone, CAST(a.appointment_date AS DATE) AS visit_date, h.kept, h.missed,
       CASE WHEN h.kept + h.missed > 0 THEN h.missed / (h.kept + h.missed) END AS miss_rate
FROM (SELECT * FROM appointments WHERE is_deleted = 0 AND status = 'scheduled' AND {_DAY.format('appointment_date')}) a
JOIN patients p ON p.id = a.patient_id AND p.is_deleted = 0 JOIN h ON h.patient_id = a.patient_id
WHERE a.appointment_date >= '2026-12-24'
"""

TOOTH_HISTORY_SQL = f"""
WITH m AS (SELECT patient_id, tooth_num, updated_at, max(status) AS status FROM ({_VALID_TEETH_SQL}) v WHERE updated_at IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM m QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY patient_id, tooth_num ORDER BY updated_at))
SELECT patient_id, tooth_num, status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY patient_id, tooth_num ORDER BY updated_at) AS valid_to
FROM b
"""

STAFF_ACCESS_REVIEW_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM activity_log ORDER BY id),
j AS (
  SELECT u.id AS user_id, e.id, e.created_at, coalesce(
    (e.action IN ('add_user', 'backup') AND u.role <> 'admin')
    OR (u.role = 'accountant' AND e.action IN ('save_prescription', 'update_settings', 'change_password'))
    OR (u.role = 'doctor' AND e.action IN ('add_plan', 'add_payment', 'delete_plan', 'export_payments', 'export_plans', 'update_settings', 'change_password'))
    OR (u.role = 'reception' AND e.action IN ('add_plan', 'add_payment', 'delete_plan', 'export_payments', 'export_plans', 'save_prescription',
                                              'update_settings', 'change_password')), false) AS denied
  FROM staff_users u JOIN e ON e.user_id = u.id
)
SELECT u.id AS user_id, u.username, CASE u.role WHEN 'admin' THEN 'مدير النظام' WHEN 'reception' THEN 'استقبال' WHEN 'accountant' THEN 'محاسب'
       WHEN 'doctor' THEN 'طبيب' ELSE 'موظف' END AS role_label,
       count(j.id) AS events, max(j.created_at) AS last_event, count(j.id) FILTER (j.denied) AS not_permitted
FROM staff_users u LEFT JOIN j ON j.user_id = u.id GROUP BY u.id, u.username, u.role
"""

CREDIT_UNLINKED_PAYMENTS_SQL = """
WITH c AS (
  SELECT patient_id, round(sum(amount), 2) AS credit FROM payments
  WHERE treatment_plan_id IS NULL OR treatment_plan_id NOT IN (SELECT id FROM treatment_plans) GROUP BY 1
), o AS (
  SELECT id, patient_id, created_at, round(total_cost - amount_paid, 2) AS owed FROM treatment_plans WHERE status = 'active'
), l AS (
  SELECT *, coalesce(sum(owed) OVER (PARTITION BY patient_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS older
  FROM o WHERE owed > 0
)
SELECT id AS plan_id, patient_id, owed AS open_amount, round(greatest(least(coalesce(credit, 0) - older, owed), 0), 2) AS credited,
       round(owed - greatest(least(coalesce(credit, 0) - older, owed), 0), 2) AS still_open
FROM l LEFT JOIN c USING (patient_id)
"""
