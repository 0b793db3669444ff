"""The audit feed as a stream: every activity record appended once to a table partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.plans.admin import ACTIVITY_COLUMNS
from chairside.session import run_folder
from chairside.sources.tables import stream
from chairside.streaming.runs import Runs


def _audit(spark: SparkSession, audit_dir: str) -> Runs:
    """Files of one month are rewritten into few when runs are merged; ranges of ids keep a busy month spread over tasks."""
    return Runs(spark, audit_dir, lambda rows: rows.repartitionByRange("month", "id"), ("month",))


def audit_table(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Every audit record that the stream has appended, with its ``month`` as partition column."""
    return _audit(spark, audit_dir).read()


def start_activity_append(source: DataFrame, audit_dir: str, checkpoint: str, available_now: bool = True):
    """Start the stream that appends new audit records to the table in ``audit_dir``, partitioned by month.

    Replays (same id) are dropped within a batch and against the months of the table that the batch touches;
    late records are appended like any other, nothing is dropped for lateness.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table = _audit(batch.sparkSession, audit_dir)
        new = batch.dropDuplicates(["id"]).withColumn("month", F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit("none")))
        have = table.read(before=batch_id)
        if have is not None:
            known = have.join(new.select("month").distinct(), "month", "left_semi").select("id")
            new = new.join(known, "id", "left_anti")
        table.write(new.select(*ACTIVITY_COLUMNS, "month").repartitionByRange("month", "id"), batch_id)

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_activity_append(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the audit stream over everything available and return the audit table."""
    out = out_dir or run_folder(spark, "audit-stream")
    q = start_activity_append(stream(spark, data_dir, "activity_log", max_files_per_trigger), f"{out}/activity_log",
                              f"{out}/_checkpoint")
    q.awaitTermination()
    return audit_table(spark, f"{out}/activity_log").select(*ACTIVITY_COLUMNS)


STREAM_ACTIVITY_APPEND_SQL = """
SELECT DISTINCT ON (id) id, user_id, username, action, details, ip_address, created_at FROM activity_log ORDER BY id
"""
