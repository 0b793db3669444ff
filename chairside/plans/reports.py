"""Report jobs: money totals, KPI rows, monthly series, top-k lists and the reports page."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import month_key, months_back, ntz, strict_day
from chairside.operators import arrears
from chairside.operators.money import money_sum, money_sum0
from chairside.operators.numbering import rank_top
from chairside.plans.arrears import OVERDUE_PLANS_SQL
from chairside.plans.defaults import CYCLE_DAYS, GRACE_DAYS, REPORT_DATE, REPORT_YEAR
from chairside.sources.tables import Tables


def one_row(parts: list[DataFrame], aggs: list[Column]) -> DataFrame:
    """Several whole-table figures in one row and one pass per table.

    Each part projects one table to the measures it feeds (others are absent); the parts are
    unioned and aggregated once, so no join between one-row results is needed.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(*aggs)


def _active_remaining() -> Column:
    return F.when(F.col("status") == "active", F.col("total_cost") - F.col("amount_paid"))


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income received, value of all plans and remaining balance on active plans."""
    t = Tables(spark, data_dir)
    return one_row(
        [t.payments.select(F.col("amount").alias("income")),
         t.treatment_plans.select(F.col("total_cost").alias("plan_value"), _active_remaining().alias("active_rem"))],
        [money_sum0(F.col("income")).alias("total_income"), money_sum0(F.col("plan_value")).alias("total_plan_value"),
         money_sum0(F.col("active_rem")).alias("active_remaining")])


def day_text_range(lo: dt.date | None = None, hi: dt.date | None = None) -> Column:
    """Text bounds on ``payment_date`` that every valid day in [lo, hi) satisfies.

    A valid stored day is exactly 'yyyy-MM-dd', whose text order is the date order, so these
    bounds keep every row the date check keeps; being plain comparisons on the stored column they
    reach the Parquet scan and let row-group statistics skip the rest of the history.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("payment_date") >= lo.isoformat())
    if hi is not None:
        cond = cond & (F.col("payment_date") < hi.isoformat())
    return cond


def monthly_income_of(payments: DataFrame, n: int, as_of: dt.date) -> DataFrame:
    """Income per 'yyyy-MM' over payments dated on or after ``as_of`` minus ``n`` months."""
    start = months_back(as_of, n)
    day = strict_day(F.col("payment_date"))
    return (payments.filter(day_text_range(start)).select(day.alias("day"), "amount")
            .filter(F.col("day") >= F.lit(start))
            .groupBy(month_key(F.col("day")).alias("month"))
            .agg(money_sum(F.col("amount")).alias("total")))


def monthly_income(spark: SparkSession, data_dir: str, n: int = 12, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Income per calendar month over the trailing ``n`` months (reports chart)."""
    return monthly_income_of(Tables(spark, data_dir).payments, n, as_of)


def dashboard_monthly_income(spark: SparkSession, data_dir: str, n: int = 6,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Income per calendar month over the trailing ``n`` months (dashboard chart)."""
    return monthly_income_of(Tables(spark, data_dir).payments, n, as_of)


def monthly_new_patients_of(patients: DataFrame, n: int, as_of: dt.date) -> DataFrame:
    start = months_back(as_of, n)
    return (patients.filter(F.col("created_at") >= ntz(start))
            .groupBy(month_key(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("total")))


def monthly_new_patients(spark: SparkSession, data_dir: str, n: int = 12, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """New registrations per month over the trailing ``n`` months, deleted patients included."""
    return monthly_new_patients_of(Tables(spark, data_dir).patients, n, as_of)


def merge_series(income: DataFrame, patients: DataFrame) -> DataFrame:
    """Full outer merge of two monthly series on month, gaps filled with zero."""
    inc = income.select("month", F.col("total").alias("income"))
    pat = patients.select(F.col("month").alias("_m"), F.col("total").alias("new_patients"))
    merged = inc.join(pat, inc.month == pat._m, "full_outer")
    return merged.select(F.coalesce("month", "_m").alias("month"),
                         F.coalesce("income", F.lit(0.0)).alias("income"),
                         F.coalesce("new_patients", F.lit(0)).cast("bigint").alias("new_patients"))


def income_vs_patients_series(spark: SparkSession, data_dir: str, n: int = 12,
                              as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One monthly series of income and new patients, every month of either present."""
    t = Tables(spark, data_dir)
    return merge_series(monthly_income_of(t.payments, n, as_of), monthly_new_patients_of(t.patients, n, as_of))


def _positioned(df: DataFrame) -> DataFrame:
    # A series has one row per month: small and bounded, so one ordered window is fine.
    return df.withColumn("pos", F.row_number().over(Window.orderBy("month")).cast("bigint"))


def income_chart_labels(spark: SparkSession, data_dir: str, n: int = 12, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Reports chart series with Arabic month-and-year labels."""
    s = _positioned(income_vs_patients_series(spark, data_dir, n, as_of))
    return s.select("pos", "month", text.month_name(F.col("month"), True).alias("label"), "income", "new_patients")


def dashboard_chart_labels(spark: SparkSession, data_dir: str, n: int = 6, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Dashboard chart series with Arabic month names."""
    s = _positioned(dashboard_monthly_income(spark, data_dir, n, as_of))
    return s.select("pos", "month", text.month_name(F.col("month"), False).alias("label"), "total")


def income_of_month(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, month: int = 11) -> DataFrame:
    """Total income of one calendar month."""
    day = strict_day(F.col("payment_date"))
    first = dt.date(year, month, 1)
    pays = (Tables(spark, data_dir).payments.filter(day_text_range(first, months_back(first, -1)))
            .select(day.alias("day"), "amount").filter((F.year("day") == year) & (F.month("day") == month)))
    return pays.agg(F.lit(year).alias("year"), F.lit(month).alias("month"), money_sum0(F.col("amount")).alias("total"))


def new_patients_of_month(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, month: int = 12) -> DataFrame:
    """Registrations of one calendar month, over all patients and over live ones."""
    p = Tables(spark, data_dir).patients.filter(
        (F.year("created_at") == year) & (F.month("created_at") == month))
    return p.agg(F.lit(year).alias("year"), F.lit(month).alias("month"), F.count(F.lit(1)).alias("all_count"),
                 F.count_if(F.col("is_deleted") == 0).alias("live_count"))


def income_change(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """This month's income against last month's, with difference, percent and direction."""
    this_m = as_of.strftime("%Y-%m")
    last_m = months_back(as_of, 1).strftime("%Y-%m")
    day = strict_day(F.col("payment_date"))
    lo = months_back(as_of, 1).replace(day=1)
    hi = months_back(as_of.replace(day=1), -1)
    pays = (Tables(spark, data_dir).payments.filter(day_text_range(min(lo, as_of.replace(day=1)), hi))
            .select(month_key(day).alias("m"), "amount").filter(F.col("m").isin(this_m, last_m)))
    sums = pays.agg(money_sum0(F.when(F.col("m") == this_m, F.col("amount"))).alias("this_income"),
                    money_sum0(F.when(F.col("m") == last_m, F.col("amount"))).alias("last_income"))
    diff = F.col("this_income") - F.col("last_income")
    pct = F.when(F.col("last_income") > 0, round_half_even(diff / F.col("last_income") * 100, 1)).otherwise(F.lit(0.0))
    return sums.select(F.lit(this_m).alias("this_month"), F.lit(last_m).alias("last_month"), "this_income",
                       "last_income", diff.alias("diff"), pct.alias("pct"),
                       F.when(diff > 0, F.lit("up")).when(diff < 0, F.lit("down")).otherwise(F.lit("same"))
                       .alias("direction"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even on its exact binary value, like Python's ``round``.

    ``format_number`` rounds HALF_EVEN on the exact value of the double; the grouping commas are
    removed before reading the text back.
    """
    return F.regexp_replace(F.format_number(x, digits), ",", "").cast("double")


def top_payers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` patients who paid most; patients with nothing paid are then left out.

    Ranking every patient (zero for those without payments) and then dropping totals of zero or
    less gives the same rows as ranking only the patients with a positive total, so payments are
    summed per patient (map-side partial sums), kept for existing patients by a semi join on ids,
    ranked, and only the ``k`` winners are joined to their names.
    """
    t = Tables(spark, data_dir)
    paid = (t.payments.groupBy("patient_id").agg(money_sum(F.col("amount")).alias("total_paid"))
            .filter(F.col("total_paid") > 0))
    ids = t.patients.select(F.col("id").alias("_pid"))
    paid = paid.join(ids, paid.patient_id == ids._pid, "left_semi")
    top = rank_top(paid, [F.col("total_paid").desc(), F.col("patient_id").asc()], k)
    names = t.patients.select(F.col("id").alias("_nid"), "full_name")
    rows = top.join(names, top.patient_id == names._nid, "left")
    return rows.select("rank", "patient_id", "full_name", "total_paid")


def winners_with_names(totals: DataFrame, patients: DataFrame, order: list, k: int, with_phone: bool) -> DataFrame:
    """Top ``k`` of per-patient ``totals`` (column patient_id) among existing patients, with the
    stored name (and phone) joined to the ``k`` winners only."""
    ids = patients.select(F.col("id").alias("_pid"))
    known = totals.join(ids, totals.patient_id == ids._pid, "left_semi")
    top = rank_top(known, order, k)
    cols = [F.col("id").alias("_nid"), "full_name"] + (["phone"] if with_phone else [])
    names = patients.select(*cols)
    return top.join(names, top.patient_id == names._nid, "left").drop("_nid")


def top_debtors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` patients owing most on active plans."""
    t = Tables(spark, data_dir)
    owed = (t.treatment_plans.filter((F.col("status") == "active") & (F.col("total_cost") - F.col("amount_paid") > 0))
            .groupBy("patient_id").agg(money_sum(F.col("total_cost") - F.col("amount_paid")).alias("remaining")))
    top = winners_with_names(owed, t.patients, [F.col("remaining").desc(), F.col("patient_id").asc()], k, True)
    return top.select("rank", "patient_id", "full_name", "phone", "remaining")


def patient_money_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, paid and remaining over all plans of each patient; zero without plans."""
    t = Tables(spark, data_dir)
    sums = t.treatment_plans.groupBy(F.col("patient_id").alias("_pid")).agg(
        money_sum(F.col("total_cost")).alias("_cost"), money_sum(F.col("amount_paid")).alias("_paid"))
    people = t.patients.select(F.col("id").alias("patient_id"))
    rows = people.join(sums, people.patient_id == sums._pid, "left")
    cost, paid = F.coalesce("_cost", F.lit(0.0)), F.coalesce("_paid", F.lit(0.0))
    return rows.select("patient_id", cost.alias("total_cost"), paid.alias("total_paid"), (cost - paid).alias("remaining"))


def installment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans, active plans and active remaining balance over plans that have a patient."""
    t = Tables(spark, data_dir)
    ids = t.patients.select(F.col("id").alias("_pid"))
    plans = t.treatment_plans.join(ids, F.col("patient_id") == ids._pid, "left_semi")
    return plans.agg(F.count(F.lit(1)).alias("total_plans"),
                     F.count_if(F.col("status") == "active").alias("active_plans"),
                     F.count(F.lit(1)).alias("total_installments"),
                     money_sum0(_active_remaining()).alias("active_remaining"))


def dashboard_kpis(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                   cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Dashboard headline numbers on ``as_of``."""
    t = Tables(spark, data_dir)
    day_text = as_of.isoformat()
    month_start, next_month = as_of.replace(day=1), months_back(as_of.replace(day=1), -1)
    pats = t.patients.select(
        F.lit(1).alias("patient"),
        F.when((F.col("is_deleted") == 0) & (F.col("created_at") >= ntz(month_start))
               & (F.col("created_at") < ntz(next_month)), 1).alias("new_live"))
    pays = t.payments.select(F.col("amount").alias("income"),
                             F.when(F.col("payment_date") == day_text, F.col("amount")).alias("today"))
    plans = t.treatment_plans.select(_active_remaining().alias("active_rem"))
    late = arrears.overdue(t.treatment_plans, t.patients, as_of, cycle_days, grace_days).select(
        F.lit(1).alias("overdue"))
    return one_row([pats, pays, plans, late], [
        F.count("patient").alias("total_patients"), money_sum0(F.col("income")).alias("total_income"),
        money_sum0(F.col("active_rem")).alias("total_remaining"), money_sum0(F.col("today")).alias("today_income"),
        F.count("new_live").alias("new_patients_month"), F.count("overdue").alias("overdue_count")])


def system_report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Patients, income, active plans, appointments and visits completed on ``as_of``."""
    t = Tables(spark, data_dir)
    return one_row(
        [t.patients.select(F.lit(1).alias("patient")),
         t.payments.select(F.col("amount").alias("income")),
         t.treatment_plans.select(F.when(F.col("status") == "active", 1).alias("active")),
         t.appointments.select(F.lit(1).alias("appt"),
                               F.when((F.col("appointment_date") == as_of.isoformat())
                                      & (F.col("status") == "completed"), 1).alias("done_today"))],
        [F.count("patient").alias("total_patients"), money_sum0(F.col("income")).alias("total_income"),
         F.count("active").alias("active_plans"), F.count("appt").alias("total_appointments"),
         F.count("done_today").alias("completed_today")])


def report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, outstanding active balance, live patients and live appointments."""
    t = Tables(spark, data_dir)
    return one_row(
        [t.payments.select(F.col("amount").alias("income")),
         t.treatment_plans.select(_active_remaining().alias("active_rem")),
         t.patients.select(F.when(F.col("is_deleted") == 0, 1).alias("live_patient")),
         t.appointments.select(F.when(F.col("is_deleted") == 0, 1).alias("live_appt"))],
        [money_sum0(F.col("income")).alias("total_income"), money_sum0(F.col("active_rem")).alias("total_remaining"),
         F.count("live_patient").alias("total_patients"), F.count("live_appt").alias("total_appointments")])


FINANCIAL_SUMMARY_SQL = """
SELECT (SELECT coalesce(sum(amount), 0.0) FROM payments) AS total_income,
       (SELECT coalesce(sum(total_cost), 0.0) FROM treatment_plans) AS total_plan_value,
       (SELECT coalesce(sum(total_cost - amount_paid), 0.0) FROM treatment_plans WHERE status = 'active') AS active_remaining
"""


def _monthly_income_sql(start: str) -> str:
    return f"""
SELECT strftime(CAST(payment_date AS DATE), '%Y-%m') AS month, sum(amount) AS total
FROM payments
WHERE regexp_full_match(payment_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(payment_date, '%Y-%m-%d') IS NOT NULL
  AND CAST(payment_date AS DATE) >= DATE '{start}'
GROUP BY 1
"""


MONTHLY_INCOME_SQL = _monthly_income_sql("2025-12-24")
DASHBOARD_MONTHLY_INCOME_SQL = _monthly_income_sql("2026-06-24")

MONTHLY_NEW_PATIENTS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS total
FROM patients WHERE created_at >= TIMESTAMP '2025-12-24 00:00:00' GROUP BY 1
"""

INCOME_VS_PATIENTS_SERIES_SQL = f"""
SELECT coalesce(i.month, p.month) AS month, coalesce(i.total, 0.0) AS income,
       coalesce(p.total, 0) AS new_patients
FROM ({MONTHLY_INCOME_SQL}) i FULL OUTER JOIN ({MONTHLY_NEW_PATIENTS_SQL}) p ON i.month = p.month
"""

_MONTHS_SQL = ("['يناير', 'فبراير', 'مارس', 'أبريل', 'مايو', 'يونيو', 'يوليو', 'أغسطس', 'سبتمبر', 'أكتوبر', "
               "'نوفمبر', 'ديسمبر']")

INCOME_CHART_LABELS_SQL = f"""
SELECT row_number() OVER (ORDER BY month) AS pos, month,
       {_MONTHS_SQL}[CAST(substr(month, 6, 2) AS INTEGER)] || ' ' || substr(month, 1, 4) AS label,
       income, new_patients
FROM ({INCOME_VS_PATIENTS_SERIES_SQL}) s
"""

DASHBOARD_CHART_LABELS_SQL = f"""
SELECT row_number() OVER (ORDER BY month) AS pos, month,
       {_MONTHS_SQL}[CAST(substr(month, 6, 2) AS INTEGER)] AS label, total
FROM ({DASHBOARD_MONTHLY_INCOME_SQL}) s
"""

INCOME_OF_MONTH_SQL = """
SELECT 2026 AS year, 11 AS month, coalesce(sum(amount), 0.0) AS total
FROM payments
WHERE regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(payment_date, '%Y-%m-%d') IS NOT NULL
  AND year(CAST(payment_date AS DATE)) = 2026 AND month(CAST(payment_date AS DATE)) = 11
"""

NEW_PATIENTS_OF_MONTH_SQL = """
SELECT 2026 AS year, 12 AS month, count(*) AS all_count, count(*) FILTER (WHERE is_deleted = 0) AS live_count
FROM patients WHERE year(created_at) = 2026 AND month(created_at) = 12
"""

INCOME_CHANGE_SQL = """
WITH d AS (
  SELECT strftime(CAST(payment_date AS DATE), '%Y-%m') AS m, amount FROM payments
  WHERE regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(payment_date, '%Y-%m-%d') IS NOT NULL
), s AS (
  SELECT coalesce(sum(amount) FILTER (WHERE m = '2026-12'), 0.0) AS this_income,
         coalesce(sum(amount) FILTER (WHERE m = '2026-11'), 0.0) AS last_income FROM d
)
SELECT '2026-12' AS this_month, '2026-11' AS last_month, this_income, last_income,
       this_income - last_income AS diff,
       CASE WHEN last_income > 0 THEN round_even((this_income - last_income) / last_income * 100, 1) ELSE 0.0 END AS pct,
       CASE WHEN this_income - last_income > 0 THEN 'up' WHEN this_income - last_income < 0 THEN 'down'
            ELSE 'same' END AS direction
FROM s
"""

TOP_PAYERS_SQL = """
WITH t AS (
  SELECT p.id AS patient_id, p.full_name, coalesce(sum(y.amount), 0.0) AS total_paid
  FROM patients p LEFT JOIN payments y ON y.patient_id = p.id GROUP BY p.id, p.full_name
  ORDER BY total_paid DESC, patient_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY total_paid DESC, patient_id) AS INTEGER) AS rank, patient_id, full_name,
       total_paid
FROM t WHERE total_paid > 0
"""

TOP_DEBTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(t.total_cost - t.amount_paid) DESC, p.id) AS INTEGER) AS rank,
       p.id AS patient_id, p.full_name, p.phone, sum(t.total_cost - t.amount_paid) AS remaining
FROM treatment_plans t JOIN patients p ON p.id = t.patient_id
WHERE t.status = 'active' AND t.total_cost - t.amount_paid > 0
GROUP BY p.id, p.full_name, p.phone
ORDER BY remaining DESC, patient_id LIMIT 10
"""

PATIENT_MONEY_SUMMARY_SQL = """
SELECT p.id AS patient_id, coalesce(sum(t.total_cost), 0.0) AS total_cost, coalesce(sum(t.amount_paid), 0.0) AS total_paid,
       coalesce(sum(t.total_cost), 0.0) - coalesce(sum(t.amount_paid), 0.0) AS remaining
FROM patients p LEFT JOIN treatment_plans t ON t.patient_id = p.id GROUP BY p.id
"""

INSTALLMENT_KPIS_SQL = """
SELECT count(*) AS total_plans, count(*) FILTER (WHERE t.status = 'active') AS active_plans,
       count(*) AS total_installments,
       coalesce(sum(t.total_cost - t.amount_paid) FILTER (WHERE t.status = 'active'), 0.0) AS active_remaining
FROM treatment_plans t WHERE t.patient_id IN (SELECT id FROM patients)
"""

DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM patients) AS total_patients,
       (SELECT coalesce(sum(amount), 0.0) FROM payments) AS total_income,
       (SELECT coalesce(sum(total_cost - amount_paid), 0.0) FROM treatment_plans WHERE status = 'active') AS total_remaining,
       (SELECT coalesce(sum(amount), 0.0) FROM payments WHERE payment_date = '2026-12-24') AS today_income,
       (SELECT count(*) FROM patients WHERE is_deleted = 0 AND strftime(created_at, '%Y-%m') = '2026-12') AS new_patients_month,
       (SELECT count(*) FROM ({OVERDUE_PLANS_SQL}) o) AS overdue_count
"""


SYSTEM_REPORT_SQL = """
SELECT (SELECT count(*) FROM patients) AS total_patients,
       (SELECT coalesce(sum(amount), 0.0) FROM payments) AS total_income,
       (SELECT count(*) FROM treatment_plans WHERE status = 'active') AS active_plans,
       (SELECT count(*) FROM appointments) AS total_appointments,
       (SELECT count(*) FROM appointments WHERE appointment_date = '2026-12-24' AND status = 'completed') AS completed_today
"""

REPORT_HEADER_SQL = """
SELECT (SELECT coalesce(sum(amount), 0.0) FROM payments) AS total_income,
       (SELECT coalesce(sum(total_cost - amount_paid), 0.0) FROM treatment_plans WHERE status = 'active') AS total_remaining,
       (SELECT count(*) FROM patients WHERE is_deleted = 0) AS total_patients,
       (SELECT count(*) FROM appointments WHERE is_deleted = 0) AS total_appointments
"""
