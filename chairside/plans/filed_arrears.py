"""Arrears from plans filed under the month in which they fall behind.

If nothing more is paid, the day on which a plan will be overdue is known in advance. Plans are filed by that day's month, so the nightly
list opens only the months that have come: plans that are paid ahead aren't read. Changed plans are added to a list beside the files
and replace what is filed; once that list has grown to a share of the plans, everything is filed anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.operators import arrears
from chairside.plans.arrears import OVERDUE_PLANS_SQL
from chairside.plans.defaults import CYCLE_DAYS, GRACE_DAYS, REPORT_DATE
from chairside.plans.postings import POST_PAYMENT_ENTRIES_SQL, post_entries
from chairside.session import run_folder
from chairside.sources.snapshots import complete, newest_version, next_version
from chairside.sources.tables import TABLES, Tables
from chairside.streaming.runs import Runs

_PLAN = TABLES["treatment_plans"].schema
REFILE_SHARE = 0.1  # changed plans, as a share of the filed ones, from which on all are filed anew


def _latest(rows: DataFrame) -> DataFrame:
    """The last state of every changed plan."""
    state = F.max_by(F.struct(*rows.columns), "change").alias("_last")
    return rows.groupBy(F.col("id").alias("_id")).agg(state).select("_last.*")


class FiledPlans:
    """Treatment plans filed under ``folder``. The terms of payment hold for all of them and stay the same; there is one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, cycle_days: int = CYCLE_DAYS, grace_days: int = GRACE_DAYS, min_amount: float = 0.5):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.cycle_days, self.grace_days, self.min_amount = cycle_days, grace_days, min_amount

    def started(self) -> bool:
        return newest_version(self.spark, self.folder) is not None

    def _month(self) -> Column:
        """First month in which a plan can be overdue (months counted from year 0), or NULL if it never will be."""
        init, n = F.coalesce("initial_payment", F.lit(0.0)), F.col("installments_count")
        monthly = (F.col("total_cost") - init) / F.nullif(n, F.lit(0))
        behind = (F.col("amount_paid") + self.min_amount - init) / F.when(monthly > 0, monthly)
        # Rounding must not file a plan too late: the exact check follows when the list is made.
        due = F.greatest(F.lit(1.0), F.ceil(F.least(behind, n + 1.0) - 1e-6).cast("double"))
        day = F.date_add(F.to_date("created_at"), (F.when(due <= n, due) * self.cycle_days + self.grace_days).cast("int"))
        return F.when(behind.isNotNull(), F.year(day) * 12 + F.month(day) - 1)

    def file(self, plans: DataFrame) -> None:
        """File all ``plans`` anew; what was filed before no longer counts."""
        version = next_version(newest_version(self.spark, self.folder))
        filed = arrears.collectable(plans).select(*_PLAN.fieldNames(), self._month().alias("month")).where("month IS NOT NULL")
        filed.hint("rebalance", "month").write.partitionBy("month").parquet(f"{self.folder}/filed/{version}")
        complete(self.spark, self.folder, version)

    def _filed(self) -> tuple[DataFrame, DataFrame, Runs]:
        """What is filed, the last state of the plans that changed since, and where changes are kept."""
        version = newest_version(self.spark, self.folder)
        if version is None:
            raise ValueError(f"no plans are filed in {self.folder}")
        runs = Runs(self.spark, f"{self.folder}/changed/{version}", _latest)
        rows = runs.read()
        changed = self.spark.createDataFrame([], _PLAN) if rows is None else _latest(rows).select(*_PLAN.fieldNames())
        filed = self.spark.read.schema(T.StructType([*_PLAN, T.StructField("month", T.IntegerType())])).parquet(f"{self.folder}/filed/{version}")
        return filed, changed, runs

    def change(self, plans: DataFrame) -> None:
        """Take in the new rows of plans that were paid, created, completed or deleted (as any status but 'active') since."""
        _, _, runs = self._filed()
        batch = runs.next_batch()
        runs.write(plans.select(*_PLAN.fieldNames(), F.lit(batch).cast("bigint").alias("change")), batch)
        filed, changed, _ = self._filed()
        if changed.count() > REFILE_SHARE * filed.count():
            self.file(self._now(filed, changed))

    @staticmethod
    def _now(filed: DataFrame, changed: DataFrame) -> DataFrame:
        ids = changed.select(F.col("id").alias("_changed"))
        return filed.join(ids, F.col("id") == F.col("_changed"), "left_anti").select(*_PLAN.fieldNames()).union(changed)

    def overdue(self, patients: DataFrame, as_of: dt.date) -> DataFrame:
        """The overdue list of a day, as worked out from all plans, but read from the months up to that day."""
        filed, changed, _ = self._filed()
        come = filed.where(F.col("month") <= as_of.year * 12 + as_of.month - 1)
        return arrears.overdue(self._now(come, changed), patients, as_of, self.cycle_days, self.grace_days, self.min_amount)


def overdue_after_posting(spark: SparkSession, data_dir: str, state_dir: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Post the day's payment forms and list who is still overdue, from filed plans and those just paid."""
    t = Tables(spark, data_dir)
    state = state_dir or run_folder(spark, "filed-arrears")
    filed = FiledPlans(spark, f"{state}/plans")
    if not filed.started():
        filed.file(t.treatment_plans)
    posted = post_entries(spark, t.payment_entries, t.treatment_plans, t.patients, t.payments, f"{state}/posting")
    touched = posted.plans.select(F.col("plan_id").alias("_id"))
    filed.change(spark.read.parquet(posted.plans_snapshot).join(touched, F.col("id") == F.col("_id"), "left_semi"))
    return filed.overdue(t.patients, as_of)


OVERDUE_AFTER_POSTING_SQL = f"""
WITH posted_plans AS (
  SELECT t.* REPLACE (coalesce(u.amount_paid, t.amount_paid) AS amount_paid, coalesce(u.status, t.status) AS status)
  FROM treatment_plans t LEFT JOIN ({POST_PAYMENT_ENTRIES_SQL}) u ON u.plan_id = t.id
)
SELECT * FROM ({OVERDUE_PLANS_SQL.replace("treatment_plans", "posted_plans")}) o
"""
