"""Arrears of instalment plans in closed form.

A plan of ``n`` instalments created on day ``c`` falls due every ``cycle`` days from ``c`` and an
instalment counts as overdue once ``grace`` more days have passed. Instead of walking the
instalments of every plan, the number due by ``as_of`` is one floor division:

    due      = clamp(floor((d - grace) / cycle), 0, n)        with d = as_of - c in days
    next_due = c + cycle * k, k = max(due + 1, ceil(d / cycle)), when k <= n + 1

Everything is a column expression over one row, so the job is a scan, a filter, one join with
the patients and a projection; no explode, loop or Python function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.operators.money import money_sum0


def collectable(plans: DataFrame) -> DataFrame:
    """Plans that can fall behind: status exactly 'active', instalments, and a positive balance."""
    return plans.filter((F.col("status") == "active") & (F.col("installments_count") > 0)
                        & ((F.col("total_cost") - F.col("amount_paid")) > 0))


def overdue(plans: DataFrame, patients: DataFrame, as_of: dt.date, cycle_days: int = 30,
            grace_days: int = 20, min_amount: float = 0.5) -> DataFrame:
    """Overdue plans on ``as_of`` with amounts, lateness, next due date and severity."""
    n = F.col("installments_count")
    created = F.to_date("created_at")
    d = F.datediff(F.lit(as_of), created)
    init = F.coalesce(F.col("initial_payment"), F.lit(0.0))
    monthly = (F.col("total_cost") - init) / n
    due = F.greatest(F.lit(0), F.least(n, F.floor((d - grace_days) / cycle_days).cast("int")))
    expected = init + due * monthly
    over = expected - F.col("amount_paid")
    late = d - due * cycle_days
    k = F.greatest(due + 1, F.ceil(d / cycle_days).cast("int"))
    late_plans = collectable(plans).filter((monthly > 0) & (due > 0) & (over >= min_amount))
    people = patients.select(F.col("id").alias("_pid"), F.col("full_name").alias("patient_name"),
                             F.col("phone").alias("patient_phone"))
    rows = late_plans.join(people, late_plans.patient_id == people._pid, "inner")
    return rows.select(
        F.col("id").alias("plan_id"), "patient_id", "patient_name", "patient_phone", "description", "total_cost",
        "amount_paid", (F.col("total_cost") - F.col("amount_paid")).alias("remaining"), expected.alias("expected_paid"),
        over.alias("overdue_amount"), due.cast("int").alias("overdue_months"), late.cast("int").alias("days_late"),
        monthly.alias("monthly_inst"), F.when(k <= n + 1, F.date_add(created, k * cycle_days)).alias("next_due"),
        created.alias("created_date"), severity(late).alias("severity"))


def severity(days_late):
    return (F.when(days_late >= 60, F.lit("high")).when(days_late >= 30, F.lit("mid")).otherwise(F.lit("low")))


def overdue_totals(rows: DataFrame, heavy_months: int = 3) -> DataFrame:
    """Plan count, overdue money and the number of plans ``heavy_months`` or more behind."""
    return rows.agg(F.count(F.lit(1)).alias("plan_count"),
                    money_sum0(F.col("overdue_amount")).alias("total_overdue"),
                    F.count_if(F.col("overdue_months") >= heavy_months).alias("heavy_count"))
