"""Payment forms posted as a stream, with plan balances kept current.

Per micro-batch: entries are validated as in the batch posting job; accepted ones are appended
to the payments sink and rejected ones to the quarantine sink, both partitioned by submission day
and filtered against what those day partitions already hold, so a replayed batch or a repeated
entry id is posted once. Payment ids are the largest ledger id at the first start plus the entry
id, so they are unique and the same on a replay.

Plan balances are kept as per (plan, day) block summaries of the posted amounts: a batch
recomputes the blocks it touched from the sink (reading only the touched day partitions) and
adds them to the changelog. A plan's balance and completion then come from its
latest blocks combined in day order, which is exact whatever order the entries arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.operators.running import block_summaries, combine_blocks
from chairside.plans.postings import MONEY, POST_PAYMENT_ENTRIES_SQL, classify_entries, new_payments, payment_id_base
from chairside.session import path_exists, read_partitioned, run_folder
from chairside.sources.tables import Tables, stream
from chairside.streaming.common import by_day, not_yet_in
from chairside.streaming.runs import Runs


def start_payment_posting(source: DataFrame, plans: DataFrame, patients: DataFrame, base_id: int, state_dir: str,
                          available_now: bool = True):
    sink, quarantine = f"{state_dir}/payments", f"{state_dir}/rejected"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = classify_entries(batch, patients, plans).withColumn("day", F.to_date("submitted_at")).persist()
        size = rows.count()
        rejected = not_yet_in(rows.filter(F.col("reason").isNotNull()), quarantine, "entry_id", "day")
        by_day(rejected.select("entry_id", "reason", "submitted_at", "day"), "entry_id", size).write.mode("append").partitionBy("day").parquet(
            quarantine)
        accepted = not_yet_in(rows.filter(F.col("reason").isNull()), sink, "entry_id", "day")
        new = new_payments(accepted, base_id).withColumn("submitted_at", F.col("created_at")).withColumn(
            "day", F.to_date("created_at"))
        by_day(new, "entry_id", size).write.mode("append").partitionBy("day").parquet(sink)
        if not path_exists(spark, sink):
            return
        touched = rows.select(F.col("treatment_plan_id").alias("_plan"), "day").distinct()
        posted = read_partitioned(spark, sink).join(touched.select("day").distinct(), "day", "left_semi")
        posted = posted.join(touched, (posted.treatment_plan_id == touched._plan) & (posted.day == touched.day),
                             "left_semi")
        summary = block_summaries(posted.withColumn("amount", F.col("amount").cast(MONEY)), "treatment_plan_id", "day",
                                  [F.col("submitted_at"), F.col("entry_id")], "amount")
        _blocks(spark, state_dir).write(summary.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        rows.unpersist()

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", f"{state_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest(log: DataFrame) -> DataFrame:
    """Per plan and day the summary written last."""
    last = F.max("batch_id").over(Window.partitionBy("treatment_plan_id", "day"))
    return log.withColumn("_last", last).filter(F.col("batch_id") == F.col("_last")).drop("_last")


def _blocks(spark: SparkSession, state_dir: str) -> Runs:
    return Runs(spark, f"{state_dir}/blocks", _newest)


def plan_balances(spark: SparkSession, state_dir: str, plans: DataFrame) -> DataFrame:
    """Current balance and status of every plan that received posted entries."""
    peaks = combine_blocks(_newest(_blocks(spark, state_dir).read()), "treatment_plan_id", "day")
    p = plans.select(F.col("id").alias("plan_id"), "total_cost", "amount_paid", "status")
    rows = peaks.join(p, peaks.treatment_plan_id == p.plan_id, "inner")
    stored = F.col("amount_paid").cast(MONEY)
    reached = (stored + F.col("peak")) >= F.col("total_cost").cast(MONEY)
    return rows.select("plan_id", (stored + F.col("total")).cast("double").alias("amount_paid"),
                       F.when(reached, F.lit("completed")).otherwise(F.col("status")).alias("status"),
                       F.col("rows").cast("bigint").alias("posted_entries"))


def stream_post_payments(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the posting stream over everything available and return the touched plans."""
    t = Tables(spark, data_dir)
    state = state_dir or run_folder(spark, "posting-stream")
    base = payment_id_base(spark, t.payments, state)
    q = start_payment_posting(stream(spark, data_dir, "payment_entries", max_files_per_trigger), t.treatment_plans,
                              t.patients, base, state)
    q.awaitTermination()
    return plan_balances(spark, state, t.treatment_plans)


# The stream must end in the same plan balances as the batch posting over the whole table.
STREAM_POST_PAYMENTS_SQL = POST_PAYMENT_ENTRIES_SQL
