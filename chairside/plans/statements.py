"""Bookkeeping jobs: statements of account, payments that look submitted twice and the instalment forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.dates import month_key, strict_day
from chairside.operators.arrears import collectable
from chairside.operators.money import money_sum, only_known_patients
from chairside.operators.running import running_lines
from chairside.plans.defaults import CYCLE_DAYS
from chairside.sources.tables import Tables


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's plan charges and the payments credited to them in date order, with the running balance.

    A payment counts on the account of the plan's patient, whoever paid; payments without a known plan are left out.
    Charges come before payments of the same day.
    """
    t = Tables(spark, data_dir)
    plans = only_known_patients(t.treatment_plans, t.patients)
    charges = plans.select("patient_id", F.lit("charge").alias("kind"), F.col("id").alias("ref_id"),
                           F.to_date("created_at").alias("entry_date"), F.col("total_cost").alias("amount"))
    owners = plans.select(F.col("id").alias("_plan"), F.col("patient_id").alias("_owner"))
    credited = t.payments.select("treatment_plan_id", F.col("id").alias("ref_id"),  # a date is shorter than what it is read from
                                 F.coalesce(strict_day(F.col("payment_date")), F.to_date("created_at")).alias("entry_date"), "amount")
    payments = credited.join(owners, F.col("treatment_plan_id") == F.col("_plan")).select(
        F.col("_owner").alias("patient_id"), F.lit("payment").alias("kind"), "ref_id", "entry_date", "amount")
    exact = F.coalesce(F.col("amount").try_cast("decimal(38,10)"), F.lit(0))
    undated = F.lit(-2**31)  # entries without any date come first
    entries = charges.unionByName(payments).withColumn("_day", F.coalesce(F.unix_date("entry_date"), undated)).drop("entry_date")
    # The lines and the sums of their days need the same columns from here on, so both read this one shuffle.
    entries = entries.repartition("patient_id", "_day").withColumn("_signed", F.when(F.col("kind") == "charge", exact).otherwise(-exact))
    lines = running_lines(entries, "patient_id", "_day", [F.col("kind"), F.col("ref_id")], "_signed", "line_no", "_balance")
    return lines.select("patient_id", "line_no", "kind", "ref_id", F.date_from_unix_date(F.nullif("_day", undated)).alias("entry_date"), "amount",
                        F.round("_balance", 2).cast("double").alias("balance"))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that repeat an earlier one in patient, plan, amount and stored date, each with the first of its copies."""
    payments = Tables(spark, data_dir).payments.select("id", "patient_id", "treatment_plan_id", "amount", "payment_date")
    same = ["patient_id", "treatment_plan_id", "amount", "payment_date"]
    repeated = (payments.groupBy(*same).agg(F.min("id").alias("original_id"), F.max("id").alias("_last"))
                .where(F.col("_last") > F.col("original_id")).select(*(F.col(c).alias(f"_{c}") for c in same), "original_id"))
    matched = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    return (payments.join(repeated, matched).where(F.col("id") > F.col("original_id"))
            .select(F.col("id").alias("payment_id"), "original_id", *same))


def installments_due_by_month(spark: SparkSession, data_dir: str, cycle_days: int = CYCLE_DAYS) -> DataFrame:
    """Instalments of active plans by the month they fall due, their value and the part not yet paid.

    What is paid covers the initial payment first, then the instalments in order.
    """
    t = Tables(spark, data_dir)
    n, init = F.col("installments_count"), F.coalesce("initial_payment", F.lit(0.0))
    value = (F.col("total_cost") - init) / n
    plans = only_known_patients(collectable(t.treatment_plans), t.patients).where(value > 0)
    each = plans.select(F.to_date("created_at").alias("created"), value.alias("value"), (F.col("amount_paid") - init).alias("covered"),
                        F.explode(F.sequence(F.lit(1), n)).alias("k"))
    unpaid = F.greatest(F.lit(0.0), F.least(F.col("value"), F.col("k") * F.col("value") - F.col("covered")))
    return (each.groupBy(month_key(F.date_add("created", F.col("k") * cycle_days)).alias("month"))
            .agg(F.count(F.lit(1)).alias("installments"), F.round(money_sum(F.col("value")), 2).alias("due_amount"),
                 F.round(money_sum(unpaid), 2).alias("open_amount")))


ACCOUNT_STATEMENTS_SQL = """
WITH p AS (SELECT * FROM treatment_plans WHERE patient_id IN (SELECT id FROM patients)), e AS (
  SELECT patient_id, 'charge' AS kind, id AS ref_id, CAST(created_at AS DATE) AS entry_date, total_cost AS amount, total_cost AS signed FROM p
  UNION ALL
  SELECT p.patient_id, 'payment', y.id,
         coalesce(CASE WHEN regexp_full_match(y.payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(y.payment_date AS DATE) END,
                  CAST(y.created_at AS DATE)), y.amount, -y.amount
  FROM payments y JOIN p ON p.id = y.treatment_plan_id
)
SELECT patient_id, row_number() OVER w AS line_no, kind, ref_id, entry_date, amount,
       CAST(round(sum(CAST(signed AS DECIMAL(28, 10))) OVER w, 2) AS DOUBLE) AS balance
FROM e WINDOW w AS (PARTITION BY patient_id ORDER BY entry_date NULLS FIRST, kind, ref_id ROWS UNBOUNDED PRECEDING)
"""

DUPLICATE_PAYMENTS_SQL = """
SELECT y.id AS payment_id, min(o.id) AS original_id, y.patient_id, y.treatment_plan_id, y.amount, y.payment_date
FROM payments y JOIN payments o ON o.patient_id IS NOT DISTINCT FROM y.patient_id AND o.amount IS NOT DISTINCT FROM y.amount
  AND o.treatment_plan_id IS NOT DISTINCT FROM y.treatment_plan_id AND o.payment_date IS NOT DISTINCT FROM y.payment_date AND o.id < y.id
GROUP BY ALL
"""

INSTALLMENTS_DUE_BY_MONTH_SQL = """
WITH p AS (
  SELECT *, coalesce(initial_payment, 0) AS init, (total_cost - coalesce(initial_payment, 0)) / installments_count AS inst
  FROM treatment_plans
  WHERE status = 'active' AND installments_count > 0 AND total_cost - amount_paid > 0 AND patient_id IN (SELECT id FROM patients)
), k AS (SELECT *, unnest(range(1, installments_count + 1)) AS k FROM p WHERE inst > 0)
SELECT strftime(CAST(created_at AS DATE) + CAST(30 * k AS INTEGER), '%Y-%m') AS month, count(*) AS installments,
       round(sum(inst), 2) AS due_amount, round(sum(greatest(0, least(inst, init + k * inst - amount_paid))), 2) AS open_amount
FROM k GROUP BY 1
"""
