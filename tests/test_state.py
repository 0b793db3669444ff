"""Jobs that keep state between runs: interrupted postings, ids shared with new plans, nights in a row, large stream batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside.plans import changes, postings
from chairside.plans.nightly import nightly_close
from chairside.streaming import common
from tests.test_changes import T0, entries, tables


def balances(spark, posting):
    return {r.id: (r.amount_paid, r.status) for r in spark.read.parquet(posting.plans_snapshot).collect()}


@pytest.mark.parametrize("table", ["posted", "balances", "treatment_plans", "payments"])
def test_a_crash_after_any_write_loses_no_balance(spark, scratch, monkeypatch, table):
    patients, plans, payments = tables(spark)
    whole = postings.post_entries(spark, entries(spark), plans, patients, payments, f"{scratch}/whole")
    with monkeypatch.context() as broken:
        for name in ("publish", "append"):
            def write(df, path, *args, do=getattr(postings, name)):
                done = do(df, path, *args)
                if path.endswith(f"/{table}"):
                    raise RuntimeError("made-up crash")
                return done
            broken.setattr(postings, name, write)
        with pytest.raises(RuntimeError, match="made-up crash"):
            postings.post_entries(spark, entries(spark), plans, patients, payments, f"{scratch}/cut")
    again = postings.post_entries(spark, entries(spark), plans, patients, payments, f"{scratch}/cut")
    assert balances(spark, again) == balances(spark, whole)
    ids = [r.id for r in spark.read.parquet(again.payments_snapshot).collect()]
    assert len(ids) == len(set(ids)) == spark.read.parquet(whole.payments_snapshot).count()


def test_new_plans_between_postings_share_the_payment_ids(spark, scratch):
    patients, plans, payments = tables(spark)
    payments = payments.selectExpr("*", "'2026-12-01' payment_date", "'cash' payment_method", "'' notes", "timestamp_ntz'2026-12-01' created_at")
    early = entries(spark).where("entry_id < 5")
    first = postings.post_entries(spark, early, plans, patients, payments, scratch)
    ledger = spark.read.parquet(first.payments_snapshot)
    forms = spark.createDataFrame(
        [(2, "Crown", "1,000", "250", 4, T0), (2, "Check", "80", "", None, T0), (2, " ", "80", "5", 1, T0), (9, "Crown", "80", "5", 1, T0)],
        "patient_id long, description string, total_cost_text string, initial_payment_text string, installments_count int, submitted_at timestamp_ntz")
    new_plans, booked, rejects = changes.create_plans(plans, ledger, patients, forms, T0)
    made = {r.description: r for r in new_plans.collect()}
    assert {d: (r.total_cost, r.amount_paid, r.installments_count) for d, r in made.items()} == {"Crown": (1000.0, 250.0, 4), "Check": (80.0, 0.0, 1)}
    assert [(r.patient_id, r.treatment_plan_id, r.amount, r.payment_method) for r in booked.collect()] == [(2, made["Crown"].id, 250.0, "cash")]
    assert {r.reason for r in rejects.collect()} == {"missing_description", "unknown_patient"}

    plans_now = spark.read.parquet(first.plans_snapshot).unionByName(new_plans.select(*plans.columns))
    second = postings.post_entries(spark, entries(spark), plans_now, patients, ledger.unionByName(booked), scratch)
    ids = [r.id for r in spark.read.parquet(second.payments_snapshot).collect()]
    assert len(ids) == len(set(ids)) == 1 + 10 + 1
    whole = postings.post_entries(spark, entries(spark), plans, patients, payments, f"{scratch}/whole")
    assert balances(spark, second) == balances(spark, whole) | {r.id: (r.amount_paid, "active") for r in made.values()}


def test_two_nights_apply_each_form_once(spark, sf0001, scratch):
    nights = [f"{scratch}/night{i}" for i in (1, 2)]
    rows = [{r.output: r.rows for r in nightly_close(spark, sf0001, dt.date(2026, 12, 31), out, f"{scratch}/state").collect()} for out in nights]
    assert rows[0]["posted_plans"] == postings.post_payment_entries(spark, sf0001).count() > 0
    assert rows[0]["registered_patients"] > 0
    assert rows[1]["posted_plans"] == rows[1]["registered_patients"] == 0
    for name in ("overdue_plans", "dashboard_kpis", "reports_page"):
        one, two = (spark.read.parquet(f"{out}/{name}") for out in nights)
        assert one.count() == two.count() > 0
        assert one.exceptAll(two).count() == 0


def test_a_large_batch_of_one_day_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_FILE", 100)
    day = spark.range(1000).withColumn("day", F.lit(dt.date(2026, 1, 5)))
    tasks = lambda rows: common.by_day(day, "id", rows).select(F.spark_partition_id()).distinct().count()
    assert tasks(99) == 1 and tasks(1000) > 2
