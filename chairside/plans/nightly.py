"""The nightly close: one scheduled job that applies the day's forms and refreshes the reports.

It posts the submitted payment forms, applies the registration forms and the tooth-chart
submissions, then computes the overdue list, the dashboard figures and the reports page from
one snapshot: the new patients and plans tables, the ledger with the new payments, and the other
tables as read at the start. Every output is written under one folder for the night.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.plans import arrears, changes, chart, dossier, postings, reports
from chairside.plans.defaults import REPORT_DATE
from chairside.session import run_folder
from chairside.sources.snapshots import publish
from chairside.sources.tables import TABLES, Snapshot, Tables


def nightly_close(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                  out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Run the close for ``as_of``; returns one row per published output with its row count.

    ``state_dir`` remembers which forms were applied. Give a scheduled job the same one every night, so that forms that
    are still in the table are not applied again; without it a close stands alone.
    """
    out = out_dir or run_folder(spark, f"close-{as_of.isoformat()}")
    state = state_dir or out
    t = Tables(spark, data_dir)
    posting = postings.post_entries(spark, t.payment_entries, t.treatment_plans, t.patients, t.payments,
                                    f"{state}/posting", "close")
    registered = changes.register_patients(spark, data_dir, f"{state}/registrations")
    teeth = chart.latest_tooth_status(spark, data_dir, f"{out}/chart")
    reg_run = spark.read.parquet(f"{state}/registrations/registered").select(
        F.col("id").alias("id"), *TABLES["patients"].schema.fieldNames()[1:])
    reg_run = reg_run.join(t.patients.select("id"), "id", "left_anti")  # the table may hold earlier nights' patients
    patients = t.patients.unionByName(reg_run.select(*TABLES["patients"].schema.fieldNames()))
    snap = Snapshot(data_dir, {"patients": patients, "payments": spark.read.parquet(posting.payments_snapshot),
                               "treatment_plans": spark.read.parquet(posting.plans_snapshot)})
    outputs = {
        "posted_plans": posting.plans,
        "rejected_payment_entries": posting.rejects,
        "registered_patients": registered,
        "tooth_chart": teeth,
        "overdue_plans": publish(arrears.overdue_plans(spark, snap, as_of), f"{out}/overdue_plans"),
        "dashboard_kpis": publish(reports.dashboard_kpis(spark, snap, as_of), f"{out}/dashboard_kpis"),
        "reports_page": publish(dossier.reports_page(spark, snap, as_of), f"{out}/reports_page"),
    }
    rows = [df.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")) for name, df in outputs.items()]
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result
