"""Declared schemas on load, and the shape of the physical plans of the main jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside.operators.money import money_sum
from chairside.plans import arrears, ledger, reports
from chairside.sources.tables import SchemaMismatch, load


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_missing_optional_column_gets_its_default(spark, scratch):
    rows = [(1, 10, "x", 100.0, 5.0, 2, 0.0, dt.datetime(2024, 1, 1))]
    spark.createDataFrame(rows, "id bigint, patient_id bigint, description string, total_cost double, "
                                "initial_payment double, installments_count int, amount_paid double, "
                                "created_at timestamp_ntz").write.parquet(f"{scratch}/treatment_plans.parquet")
    df = load(spark, scratch, "treatment_plans")
    assert df.first()["status"] == "active"


def test_type_mismatch_fails_the_load(spark, scratch):
    spark.createDataFrame([("1", "a")], "id string, full_name string").write.parquet(f"{scratch}/patients.parquet")
    with pytest.raises(SchemaMismatch):
        load(spark, scratch, "patients")


def test_missing_required_column_fails_the_load(spark, scratch):
    spark.createDataFrame([(1,)], "id bigint").write.parquet(f"{scratch}/patients.parquet")
    with pytest.raises(SchemaMismatch):
        load(spark, scratch, "patients")


def test_overdue_plan_is_scan_filter_join_project(spark, sf001):
    df = arrears.overdue_plans(spark, sf001)
    text = plan_text(df)
    assert "EqualTo(status,active)" in text and "GreaterThan(installments_count,0)" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "Generate", "Window"):
        assert bad not in text
    assert text.count("Join Inner") == 1


@pytest.mark.parametrize("job", [reports.monthly_income, reports.top_payers, ledger.payment_numbers_by_patient,
                                 reports.dashboard_kpis, reports.financial_summary])
def test_report_plans_stay_in_the_jvm(spark, sf001, job):
    df = job(spark, sf001)
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = reports.monthly_income(spark, sf001)
    text = plan_text(df)
    assert "ReadSchema: struct<amount:double,payment_date:string>" in text
    assert "GreaterThanOrEqual(payment_date,2025-12-24)" in text


def test_payment_numbering_has_no_single_partition_window(spark, sf001):
    text = plan_text(ledger.payment_numbers_by_patient(spark, sf001))
    assert "SinglePartition" not in text


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_payment_numbering_reads_payments_once(spark, sf001):
    text = final_plan(ledger.payment_numbers_by_patient(spark, sf001))
    assert "ReusedExchange" in text


def test_top_k_is_a_per_partition_top_k(spark, sf001):
    text = plan_text(reports.top_payers(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_overdue_has_no_broadcast_hint(spark, sf001):
    df = arrears.overdue_plans(spark, sf001)
    assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()


def test_busiest_patient_is_numbered_in_many_tasks(spark, sf0001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = ledger.payment_numbers_by_patient(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    rows = [line for line in text.splitlines() if "Window [row_number()" in line]
    assert rows and all("payment_date" in line.split("], [")[1] for line in rows)
    assert "hashpartitioning(patient_id#" in text and ", payment_date#" in text.split("Window [row_number()")[1].split("hashpartitioning(")[1].split(")")[0]


def test_folder_of_old_and_new_files(spark, scratch):
    old = spark.sql("select id, 1L patient_id, 'a' description, 10D total_cost, timestamp_ntz'2024-01-01 00:00:00' created_at from range(40)")
    new = old.selectExpr("id + 40 as id", "patient_id", "description", "total_cost", "created_at", "if(id = 0, null, 'completed') status")
    for order, parts in enumerate(((old, new), (new, old))):
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{order}/treatment_plans.parquet")
        got = {r.status: r["count"] for r in load(spark, f"{scratch}/{order}", "treatment_plans").groupBy("status").count().collect()}
        assert got == {"active": 40, "completed": 39, None: 1}


def test_large_money_totals(spark):
    rows = spark.createDataFrame([(9.0e15,)] * 20 + [(0.005,)] * 2, "amount double")
    assert rows.agg(money_sum(F.col("amount"))).first()[0] == 1.8e17 + 0.01
