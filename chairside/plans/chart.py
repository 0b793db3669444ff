"""Tooth chart jobs: apply chart submissions as upserts and lay out the 32-tooth grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.plans.registry import live
from chairside.session import run_folder
from chairside.sources.snapshots import publish
from chairside.sources.tables import Tables

# The tooth states the chart accepts.
TOOTH_STATES = ["healthy", "filling", "crown", "extracted", "root_canal", "implant", "needs_treatment"]


def fdi_layout() -> list[tuple[str, int, str]]:
    """(jaw, position, tooth) of the 32 permanent teeth in FDI numbering, as the chart draws them:
    upper jaw 18..11 then 21..28, lower jaw 48..41 then 31..38, positions 1..16 left to right."""
    upper = [18 - i for i in range(8)] + [21 + i for i in range(8)]
    lower = [48 - i for i in range(8)] + [31 + i for i in range(8)]
    return ([("upper", i + 1, str(t)) for i, t in enumerate(upper)]
            + [("lower", i + 1, str(t)) for i, t in enumerate(lower)])


def _tooth_key() -> Column:
    return text.ustrip(F.col("tooth_num"))


def classify_changes(changes: DataFrame, patients: DataFrame) -> DataFrame:
    """Chart submissions with the trimmed key and notes and the first reason they are invalid."""
    ids = patients.select(F.col("id").alias("_pid")).distinct()
    rows = changes.join(ids, changes.patient_id == ids._pid, "left")
    reason = (F.when(F.col("tooth_key").isNull() | (F.col("tooth_key") == ""), F.lit("blank_tooth"))
              .when(~F.col("status").isin(*TOOTH_STATES) | F.col("status").isNull(), F.lit("unknown_status"))
              .when(F.col("_pid").isNull(), F.lit("unknown_patient")))
    return (rows.withColumn("tooth_key", _tooth_key())
            .withColumn("notes_key", F.coalesce(text.ustrip(F.col("notes")), F.lit("")))
            .withColumn("reason", reason).drop("_pid"))


def latest_teeth(classified: DataFrame) -> DataFrame:
    """Current state per (patient, tooth): the valid change with the latest time wins, ties broken
    by the greater status, then the greater notes. Partial aggregation keeps a busy patient from
    landing in one task."""
    valid = classified.filter(F.col("reason").isNull())
    best = F.max(F.struct("updated_at", "status", "notes_key")).alias("_best")
    return (valid.groupBy("patient_id", "tooth_key").agg(best)
            .select("patient_id", F.col("tooth_key").alias("tooth_num"), F.col("_best.status").alias("status"),
                    F.col("_best.notes_key").alias("notes"), F.col("_best.updated_at").alias("updated_at")))


def latest_tooth_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all chart submissions; write the rejects and the current chart, return the chart."""
    t = Tables(spark, data_dir)
    out = out_dir or run_folder(spark, "tooth-chart")
    classified = classify_changes(t.tooth_changes, t.patients)
    publish(classified.filter(F.col("reason").isNotNull()).select(
        "patient_id", "tooth_num", "status", "notes", "updated_at", "reason"), f"{out}/rejected")
    return publish(latest_teeth(classified), f"{out}/chart")


def chart_grid(patients: DataFrame, chart: DataFrame) -> DataFrame:
    """The 32-tooth grid of every live patient with the recorded state or 'healthy'.

    A patient's recorded teeth (one row per tooth, at most 32 of the layout) are gathered before the join, so one row per patient
    is shuffled; the grid is laid out after it.
    """
    layout = F.array(*[F.struct(F.lit(j).alias("jaw"), F.lit(p).alias("position"), F.lit(n).alias("tooth_num"))
                       for j, p, n in fdi_layout()])
    teeth = (chart.where(F.col("tooth_num").isin(*(n for _, _, n in fdi_layout()))).groupBy(F.col("patient_id").alias("_pid"))
             .agg(F.map_from_entries(F.collect_list(F.struct("tooth_num", F.struct("status", "notes")))).alias("_teeth")))
    people = live(patients).select(F.col("id").alias("patient_id"))
    rows = people.join(teeth, F.col("patient_id") == F.col("_pid"), "left").select("patient_id", "_teeth", F.inline(layout))
    rows = rows.withColumn("_state", F.try_element_at("_teeth", F.col("tooth_num")))
    status = F.when(F.col("_state.status").isin(*TOOTH_STATES), F.col("_state.status")).otherwise(F.lit("healthy"))
    return rows.select("patient_id", "jaw", F.col("position").cast("int").alias("position"), "tooth_num",
                       status.alias("status"), F.coalesce("_state.notes", F.lit("")).alias("notes"))


def tooth_chart_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-tooth chart of every live patient."""
    t = Tables(spark, data_dir)
    return chart_grid(t.patients, latest_teeth(classify_changes(t.tooth_changes, t.patients)))


_VALID_TEETH_SQL = """
  SELECT c.patient_id, regexp_replace(c.tooth_num, '^\\s+|\\s+$', '', 'g') AS tooth_num, c.status,
         coalesce(regexp_replace(c.notes, '^\\s+|\\s+$', '', 'g'), '') AS notes, c.updated_at
  FROM tooth_changes c
  WHERE regexp_replace(c.tooth_num, '^\\s+|\\s+$', '', 'g') <> ''
    AND c.status IN ('healthy', 'filling', 'crown', 'extracted', 'root_canal', 'implant', 'needs_treatment')
    AND c.patient_id IN (SELECT id FROM patients)
"""

LATEST_TOOTH_STATUS_SQL = f"""
SELECT patient_id, tooth_num, status, notes, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, tooth_num
                               ORDER BY updated_at DESC, status DESC, notes DESC) AS rn
  FROM ({_VALID_TEETH_SQL}) v
) WHERE rn = 1
"""

TOOTH_CHART_GRID_SQL = f"""
WITH layout AS (
  SELECT CASE WHEN i < 16 THEN 'upper' ELSE 'lower' END AS jaw, CAST(i % 16 + 1 AS INTEGER) AS position,
         CAST(CASE WHEN i < 8 THEN 18 - i WHEN i < 16 THEN 21 + (i - 8) WHEN i < 24 THEN 48 - (i - 16)
                   ELSE 31 + (i - 24) END AS VARCHAR) AS tooth_num
  FROM range(32) r(i)
), latest AS ({LATEST_TOOTH_STATUS_SQL})
SELECT p.id AS patient_id, l.jaw, l.position, l.tooth_num, coalesce(t.status, 'healthy') AS status,
       coalesce(t.notes, '') AS notes
FROM patients p CROSS JOIN layout l
LEFT JOIN latest t ON t.patient_id = p.id AND t.tooth_num = l.tooth_num
WHERE p.is_deleted = 0
"""
