"""Daily summaries: income and new patients per day, kept as a table that each posted batch brings up to date.

Dashboard and reports can be worked out from one row per day instead of all payments. The table starts with one pass over the ledger
and the register. After that, a posting run adds only the days its own payments fall on. The names of the runs that are in are
kept in the table itself, so a run counts once however often it is handed over, and one that was missed is caught up with later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.dates import iso_day_text, month_key, months_back, strict_day
from chairside.plans.postings import MONEY, _CLASSIFIED_ENTRIES_SQL, post_entries
from chairside.session import run_folder
from chairside.sources.tables import Tables
from chairside.streaming.runs import Runs

NO_DAY = ""
_COUNTS = ["payments", "new_patients", "new_live_patients"]


def of_payments(payments: DataFrame) -> DataFrame:
    """Number and sum of payments per day. Payments without a valid day share the day ``''``."""
    day = F.coalesce(F.when(strict_day(F.col("payment_date")).isNotNull(), F.col("payment_date")), F.lit(NO_DAY))
    return payments.groupBy(day.alias("day")).agg(F.count("*").alias("payments"), F.sum(F.col("amount").try_cast(MONEY)).cast(MONEY).alias("income"))


def of_patients(patients: DataFrame) -> DataFrame:
    """Patients registered per day, and how many of them are live."""
    return patients.groupBy(F.coalesce(iso_day_text(F.col("created_at")), F.lit(NO_DAY)).alias("day")).agg(
        F.count("*").alias("new_patients"), F.count_if(F.col("is_deleted") == 0).alias("new_live_patients"))


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "posting").agg(*(F.sum(c).alias(c) for c in _COUNTS), F.sum("income").cast(MONEY).alias("income"))


def _summaries(spark: SparkSession, folder: str) -> Runs:
    return Runs(spark, folder, _added_up)


def _add(spark: SparkSession, folder: str, parts: list[DataFrame], postings: list[str]) -> None:
    # Each posting run leaves a row without a day.
    rows = spark.createDataFrame([(p,) for p in postings], "posting string").selectExpr(
        "posting", "string(null) AS day", *(f"0L AS {c}" for c in _COUNTS), f"CAST(0 AS {MONEY}) AS income")
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    table = _summaries(spark, folder)
    table.write(rows.select("day", "posting", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _COUNTS),
                            F.coalesce("income", F.lit(0)).cast(MONEY).alias("income")), table.next_batch())


def start_summaries(spark: SparkSession, folder: str, payments: DataFrame, patients: DataFrame) -> None:
    """Summarise the ledger and the register as they stand into a new table in ``folder``. A table that was started already stays as it is."""
    if _summaries(spark, folder).next_batch() == 0:
        _add(spark, folder, [of_payments(payments), of_patients(patients)], [])


def add_postings(spark: SparkSession, folder: str, posted: DataFrame) -> None:
    """Add the payments of all posting runs that the summaries lack. ``posted`` names each payment's ``run``, by which it is partitioned."""
    known = [r["posting"] for r in _summaries(spark, folder).read().where("posting is not null").select("posting").distinct().collect()]
    new = posted.where(~F.col("run").isin(known)) if known else posted
    names = [r["run"] for r in new.select("run").distinct().collect()]  # one short name per run
    if names:
        _add(spark, folder, [of_payments(new.where(F.col("run").isin(names)))], names)


def summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day: ``payments``, ``income`` (exact), ``new_patients`` and ``new_live_patients``."""
    rows = _summaries(spark, folder).read().where("day is not null")
    return _added_up(rows).select("day", "payments", "income", "new_patients", "new_live_patients")


def income_by_month(daily: DataFrame, n: int, as_of: dt.date) -> DataFrame:
    """Income per month since ``as_of`` minus ``n`` months, from daily summaries: what the reports and dashboard charts show."""
    day = F.to_date(F.nullif("day", F.lit(NO_DAY)))
    return (daily.where((day >= months_back(as_of, n)) & (F.col("payments") > 0)).groupBy(month_key(day).alias("month"))
            .agg(F.sum("income").cast("double").alias("total")))


def new_patients_by_month(daily: DataFrame, n: int, as_of: dt.date) -> DataFrame:
    """Registrations per month since ``as_of`` minus ``n`` months, from daily summaries."""
    day = F.to_date(F.nullif("day", F.lit(NO_DAY)))
    return (daily.where((day >= months_back(as_of, n)) & (F.col("new_patients") > 0)).groupBy(month_key(day).alias("month"))
            .agg(F.sum("new_patients").alias("total")))


def headline_figures(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """All income, that of the day ``as_of``, and live patients registered in its month, from daily summaries."""
    today, month = as_of.isoformat(), as_of.isoformat()[:7]
    amount = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("income"))), F.lit(0)).cast("double")
    return daily.agg(amount(F.lit(True)).alias("total_income"), amount(F.col("day") == today).alias("today_income"),
                     F.coalesce(F.sum(F.when(F.col("day").startswith(month), F.col("new_live_patients"))), F.lit(0)).alias("new_live_patients"))


def daily_summaries(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Start the summaries, post the submitted payment forms and bring the summaries up to date from what was posted."""
    state = state_dir or run_folder(spark, "summaries")
    t = Tables(spark, data_dir)
    start_summaries(spark, f"{state}/daily", t.payments, t.patients)
    post_entries(spark, t.payment_entries, t.treatment_plans, t.patients, t.payments, f"{state}/posting")
    add_postings(spark, f"{state}/daily", spark.read.parquet(f"{state}/posting/posted"))
    return summaries(spark, f"{state}/daily").withColumn("income", F.round("income", 2).cast("double"))


DAILY_SUMMARIES_SQL = f"""
WITH p AS (
  SELECT payment_date, amount FROM payments
  UNION ALL SELECT payment_date, CAST(cleaned AS DOUBLE) FROM ({_CLASSIFIED_ENTRIES_SQL}) x WHERE reason IS NULL
), d AS (
  SELECT CASE WHEN regexp_full_match(payment_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(payment_date AS DATE) IS NOT NULL
              THEN payment_date ELSE '' END AS day, 1 AS paid, amount, 0 AS fresh, 0 AS live FROM p
  UNION ALL SELECT coalesce(strftime(created_at, '%Y-%m-%d'), ''), 0, 0, 1, CASE WHEN is_deleted = 0 THEN 1 ELSE 0 END FROM patients
)
SELECT day, CAST(sum(paid) AS BIGINT) AS payments, round(sum(amount), 2) AS income, CAST(sum(fresh) AS BIGINT) AS new_patients,
       CAST(sum(live) AS BIGINT) AS new_live_patients
FROM d GROUP BY day
"""
