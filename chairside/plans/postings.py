"""Posting of submitted payment forms to the ledger, as a batch job.

Forms are validated and each rejected entry is quarantined with the first reason that applies.
Accepted entries become payments with new ids and are added to their plan's balance; a plan is
completed once its running balance, with the entries added in submission order, reaches the
plan's cost, and it never goes back to active. Each run records the entry ids it posted, so a
rerun of the same batch posts nothing twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators.numbering import global_position
from chairside.operators.running import running_peak
from chairside.session import path_exists, run_folder
from chairside.sources.snapshots import append, publish
from chairside.sources.tables import Tables

MONEY = "decimal(38,10)"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"  # optional minus, digits, optional fraction


def amount_text_clean(raw: Column) -> Column:
    """Typed amount with white space trimmed, commas removed and Arabic-Indic digits made ASCII."""
    return F.regexp_replace(text.latin_digits(text.ustrip(raw)), ",", "")


def classify_entries(entries: DataFrame, patients: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per entry id with its parsed ``amount`` and the first rejection ``reason`` (NULL
    when the entry can be posted). Browser retries repeat whole rows and collapse to one."""
    once = entries.dropDuplicates(["entry_id"])
    pids = patients.select(F.col("id").alias("_pid")).distinct()
    plan_ids = plans.select(F.col("id").alias("_plan")).distinct()
    rows = (once.join(pids, once.patient_id == pids._pid, "left")
            .join(plan_ids, once.treatment_plan_id == plan_ids._plan, "left"))
    cleaned = amount_text_clean(F.col("amount_text"))
    reason = (F.when(F.col("patient_id").isNull(), F.lit("missing_patient"))
              .when(F.col("amount_text").isNull() | (text.ustrip(F.col("amount_text")) == ""), F.lit("missing_amount"))
              .when(~cleaned.rlike(AMOUNT_PATTERN) | cleaned.try_cast(MONEY).isNull(), F.lit("bad_amount"))
              .when(F.col("_pid").isNull(), F.lit("unknown_patient"))
              .when(F.col("treatment_plan_id").isNotNull() & F.col("_plan").isNull(), F.lit("unknown_plan")))
    return (rows.withColumn("reason", reason)
            .withColumn("amount", F.when(F.col("reason").isNull(), cleaned.try_cast(MONEY)))
            .drop("_pid", "_plan"))


def entry_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("entry_id", "reason")


def plan_updates(accepted: DataFrame, plans: DataFrame, credited: DataFrame | None = None) -> DataFrame:
    """New balance and status of every plan that received accepted entries.

    ``credited`` (plan_id, base_paid, credit) says what earlier runs added to which balance. A stored balance that
    still equals ``base_paid`` lacks that credit; any other holds it.
    """
    linked = (accepted.filter(F.col("treatment_plan_id").isNotNull())
              .withColumn("_day", F.to_date("submitted_at")))
    peaks = running_peak(linked, "treatment_plan_id", "_day", [F.col("submitted_at"), F.col("entry_id")], "amount")
    p = plans.select(F.col("id").alias("plan_id"), "total_cost", "amount_paid", "status")
    rows = peaks.join(p, peaks.treatment_plan_id == p.plan_id, "inner")
    stored = F.col("amount_paid").cast(MONEY)
    if credited is not None:
        before = credited.select(F.col("plan_id").alias("_plan"), "base_paid", "credit")
        rows = rows.join(before, rows.plan_id == before._plan, "left")
        stored = F.when(F.col("_plan").isNull() | (stored == F.col("base_paid")), stored).otherwise(stored - F.col("credit")).cast(MONEY)
    reached = (stored + F.col("peak")) >= F.col("total_cost").cast(MONEY)
    return rows.select("plan_id", stored.alias("base_paid"), F.col("total").cast(MONEY).alias("credit"),
                       (stored + F.col("total")).cast("double").alias("amount_paid"),
                       F.when(reached, F.lit("completed")).otherwise(F.col("status")).alias("status"),
                       F.col("rows").cast("bigint").alias("posted_entries"))


def new_payments(accepted: DataFrame, base_id: int, number: str = "entry_id") -> DataFrame:
    """Accepted entries as payment rows with the id ``base_id`` plus ``number``, a column without repeats."""
    return accepted.select((F.lit(base_id) + F.col(number)).cast("bigint").alias("id"), "patient_id",
                           "treatment_plan_id", F.col("amount").cast("double").alias("amount"), "payment_date",
                           F.coalesce("payment_method", F.lit("cash")).alias("payment_method"), "notes",
                           F.col("submitted_at").alias("created_at"), "entry_id")


def payment_id_base(spark: SparkSession, payments: DataFrame, state_dir: str) -> int:
    """Largest ledger payment id when postings into ``state_dir`` first ran, kept there."""
    path = f"{state_dir}/id_base"
    if not path_exists(spark, path):
        publish(payments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")), path)
    return spark.read.parquet(path).first()["base"]


@dataclass
class Posting:
    plans: DataFrame  # one row per touched plan: plan_id, amount_paid, status, posted_entries
    payments: DataFrame  # payments appended by this run (with the entry id they came from)
    rejects: DataFrame  # entry_id, reason
    plans_snapshot: str  # folder of the full updated treatment_plans table
    payments_snapshot: str  # folder of the full payments table with all posted payments


def post_entries(spark: SparkSession, entries: DataFrame, plans: DataFrame, patients: DataFrame,
                 payments: DataFrame, state_dir: str, run_id: str = "batch") -> Posting:
    """Post a batch of payment forms against the state kept in ``state_dir``.

    ``state_dir/posted`` holds every payment this job appended, with its entry id and its id in the ledger, so an entry is
    posted once and keeps its id. New ids follow the largest one in use, be it in ``payments`` or among the posted.

    ``plans`` and ``payments`` are the tables as they now stand, with or without what earlier runs published. Balances and
    statuses are worked out from all posted entries in submission order, and only what a plan's balance lacks is added.
    A run counts as finished once its tables are published; what an interrupted run posted is credited by the next.
    """
    posted_dir, finished_dir = f"{state_dir}/posted", f"{state_dir}/finished"
    run = f"{run_id}-{uuid.uuid4().hex[:12]}"
    out = f"{state_dir}/runs/{run}"
    classified = classify_entries(entries, patients, plans)
    used_ids = payments.select("id")
    if path_exists(spark, posted_dir):
        already = spark.read.parquet(posted_dir)
        used_ids = used_ids.union(already.select("id"))
        done = already.select(F.col("entry_id").alias("_done"))
        classified = classified.join(done, F.col("entry_id") == F.col("_done"), "left_anti")
    classified = publish(classified, f"{out}/classified")
    rejects = publish(entry_rejects(classified), f"{out}/rejects")
    accepted = global_position(classified.filter(F.col("reason").isNull()), [F.col("entry_id")], "_number")
    last_id = used_ids.agg(F.max("id").alias("last")).first()["last"] or 0
    append(new_payments(accepted, last_id, "_number").withColumn("run", F.lit(run)), posted_dir, ["run"])

    ledger = spark.read.parquet(posted_dir)
    finished, credited = [], None
    if path_exists(spark, finished_dir):
        runs = spark.read.parquet(finished_dir).orderBy("seq").collect()  # one short row per run
        finished, credited = [r["run"] for r in runs], spark.read.parquet(f"{state_dir}/runs/{runs[-1]['run']}/balances")
    history = ledger.filter(F.col("treatment_plan_id").isNotNull()).select(
        "treatment_plan_id", "entry_id", F.col("created_at").alias("submitted_at"), F.col("amount").cast(MONEY).alias("amount"))
    balances = publish(plan_updates(history, plans, credited), f"{out}/balances")
    fresh = ledger.filter(~F.col("run").isin(finished)) if finished else ledger
    touched = fresh.select(F.col("treatment_plan_id").alias("_t")).distinct()
    updates = balances.join(touched, balances.plan_id == touched._t, "left_semi").drop("base_paid", "credit")

    u = balances.select(F.col("plan_id").alias("_id"), F.col("amount_paid").alias("_paid"), F.col("status").alias("_st"))
    snapshot = plans.join(u, plans.id == u._id, "left").select(
        *[F.coalesce("_paid", "amount_paid").alias(c) if c == "amount_paid"
          else F.coalesce("_st", "status").alias(c) if c == "status" else F.col(c) for c in plans.columns])
    publish(snapshot, f"{out}/treatment_plans")
    missing = ledger.join(payments.select(F.col("id").alias("_have")), F.col("id") == F.col("_have"), "left_anti")
    publish(payments.unionByName(missing.select(*payments.columns)), f"{out}/payments")
    append(spark.createDataFrame([(len(finished) + 1, run)], "seq bigint, run string"), finished_dir)
    added = ledger.filter(F.col("run") == run).drop("run")
    return Posting(updates, added, rejects, f"{out}/treatment_plans", f"{out}/payments")


def post_payment_entries(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         run_id: str = "batch") -> DataFrame:
    """Post the submitted payment forms; returns the touched plans' new balance and status."""
    t = Tables(spark, data_dir)
    state = state_dir or run_folder(spark, "payment-posting")
    return post_entries(spark, t.payment_entries, t.treatment_plans, t.patients, t.payments, state, run_id).plans


def payment_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted payment form that cannot be posted, with the first reason."""
    t = Tables(spark, data_dir)
    return entry_rejects(classify_entries(t.payment_entries, t.patients, t.treatment_plans))


_CLASSIFIED_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM payment_entries ORDER BY entry_id),
c AS (
  SELECT e.*, replace(translate(trim(e.amount_text, ' \t\n\r'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), ',', '') AS cleaned
  FROM e
)
SELECT c.*, CASE
    WHEN c.patient_id IS NULL THEN 'missing_patient'
    WHEN c.amount_text IS NULL OR trim(c.amount_text, ' \t\n\r') = '' THEN 'missing_amount'
    WHEN NOT regexp_full_match(c.cleaned, '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_amount'
    WHEN c.patient_id NOT IN (SELECT id FROM patients) THEN 'unknown_patient'
    WHEN c.treatment_plan_id IS NOT NULL AND c.treatment_plan_id NOT IN (SELECT id FROM treatment_plans) THEN 'unknown_plan'
  END AS reason
FROM c
"""

PAYMENT_ENTRY_REJECTS_SQL = f"""
SELECT entry_id, reason FROM ({_CLASSIFIED_ENTRIES_SQL}) x WHERE reason IS NOT NULL
"""

POST_PAYMENT_ENTRIES_SQL = f"""
WITH a AS (
  SELECT entry_id, treatment_plan_id, submitted_at, CAST(cleaned AS DOUBLE) AS amount
  FROM ({_CLASSIFIED_ENTRIES_SQL}) x WHERE reason IS NULL AND treatment_plan_id IS NOT NULL
), r AS (
  SELECT a.*, sum(amount) OVER (PARTITION BY treatment_plan_id ORDER BY submitted_at, entry_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM a
), g AS (
  SELECT treatment_plan_id, sum(amount) AS total, max(run) AS peak, count(*) AS n FROM r GROUP BY 1
)
SELECT t.id AS plan_id, t.amount_paid + g.total AS amount_paid,
       CASE WHEN t.amount_paid + g.peak >= t.total_cost THEN 'completed' ELSE t.status END AS status,
       g.n AS posted_entries
FROM g JOIN treatment_plans t ON t.id = g.treatment_plan_id
"""
