"""The tooth chart as a stream: chart submissions kept as the latest state per tooth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.plans.chart import LATEST_TOOTH_STATUS_SQL, TOOTH_STATES
from chairside.functions import text
from chairside.session import run_folder
from chairside.sources.snapshots import publish
from chairside.sources.tables import Tables, stream
from chairside.streaming.common import use_rocksdb_state
from chairside.streaming.runs import Runs


def valid_changes(source: DataFrame, patients: DataFrame) -> DataFrame:
    """Submissions with a tooth, a known status and an existing patient (stream-static semi join)."""
    ids = patients.select(F.col("id").alias("_pid")).distinct()
    rows = source.withColumn("tooth_key", text.ustrip(F.col("tooth_num"))).withColumn(
        "notes_key", F.coalesce(text.ustrip(F.col("notes")), F.lit("")))
    rows = rows.filter((F.col("tooth_key") != "") & F.col("status").isin(*TOOTH_STATES))
    return rows.join(ids, rows.patient_id == ids._pid, "left_semi")


def start_latest_tooth(source: DataFrame, patients: DataFrame, changelog: str, checkpoint: str,
                       available_now: bool = True):
    """Keep max(updated_at, status, notes) per (patient, tooth) in streaming state; every
    micro-batch adds the keys it changed to the changelog."""
    best = F.max(F.struct("updated_at", "status", "notes_key")).alias("best")
    state = valid_changes(source, patients).groupBy("patient_id", "tooth_key").agg(best)

    def write(batch: DataFrame, batch_id: int) -> None:
        _log(batch.sparkSession, changelog).write(batch, batch_id)

    writer = (state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(log: DataFrame) -> DataFrame:
    return log.groupBy("patient_id", "tooth_key").agg(F.max("best").alias("best"))


def _log(spark: SparkSession, changelog: str) -> Runs:
    return Runs(spark, changelog, _latest)


def current_chart(spark: SparkSession, changelog: str) -> DataFrame:
    """The chart from the changelog: per key the greatest state written by any batch."""
    return _latest(_log(spark, changelog).read()).select("patient_id", F.col("tooth_key").alias("tooth_num"), F.col("best.status").alias("status"),
        F.col("best.notes_key").alias("notes"), F.col("best.updated_at").alias("updated_at"))


def stream_latest_tooth(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the chart stream over everything available and publish the current chart."""
    use_rocksdb_state(spark)
    out = out_dir or run_folder(spark, "chart-stream")
    t = Tables(spark, data_dir)
    q = start_latest_tooth(stream(spark, data_dir, "tooth_changes", max_files_per_trigger), t.patients,
                           f"{out}/changelog", f"{out}/_checkpoint")
    q.awaitTermination()
    return publish(current_chart(spark, f"{out}/changelog"), f"{out}/chart")


# The stream must end in the same chart as the batch job over the whole table.
STREAM_LATEST_TOOTH_SQL = LATEST_TOOTH_STATUS_SQL
