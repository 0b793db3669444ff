"""Figures from daily summaries and searches over the index equal those over whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairside.plans import reports, summaries
from chairside.plans.postings import post_entries
from chairside.plans.registry import search_patients
from chairside.plans.search import search, write_search_table
from chairside.sources.tables import Tables
from tests.test_sources_and_plans import plan_text

AS_OF = dt.date(2026, 12, 28)


def test_reports_from_summaries_equal_reports_from_all_payments(spark, sf001, scratch):
    t, state = Tables(spark, sf001), f"{scratch}/posting"
    summaries.start_summaries(spark, f"{scratch}/daily", t.payments, t.patients)
    early = t.payment_entries.where("entry_id % 2 = 0")
    for entries in (early, t.payment_entries, t.payment_entries):  # a first batch, the rest, and all of them again
        posting = post_entries(spark, entries, t.treatment_plans, t.patients, t.payments, state)
        for _ in range(2):
            summaries.add_postings(spark, f"{scratch}/daily", spark.read.parquet(f"{state}/posted"))
        summaries.start_summaries(spark, f"{scratch}/daily", t.payments, t.patients)
    ledger, daily = spark.read.parquet(posting.payments_snapshot), summaries.summaries(spark, f"{scratch}/daily")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert ledger.count() > t.payments.count()
    assert rows(summaries.income_by_month(daily, 12, AS_OF)) == rows(reports.monthly_income_of(ledger, 12, AS_OF))
    assert rows(summaries.new_patients_by_month(daily, 12, AS_OF)) == rows(reports.monthly_new_patients_of(t.patients, 12, AS_OF))
    total = ledger.agg(reports.money_sum0(F.col("amount"))).first()[0]
    today = ledger.where(F.col("payment_date") == AS_OF.isoformat()).agg(reports.money_sum0(F.col("amount"))).first()[0]
    figures = summaries.headline_figures(daily, AS_OF).first()
    assert (figures.total_income, figures.today_income) == (total, today)


@pytest.fixture(scope="module")
def search_table(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("search") / "table")
    odd = [(900_001, r"back\slash 100%", "07_1", 0), (900_002, None, None, 0), (900_003, "", "x", 0), (900_004, "ÀB c", "0", 1), (900_005, "Ab", "", 0)]
    patients = (Tables(spark, sf001).patients.select("id", "full_name", "phone", "is_deleted")
                .union(spark.createDataFrame(odd, "id long, full_name string, phone string, is_deleted int")))
    write_search_table(patients, folder, 100)
    return patients, folder


@pytest.mark.parametrize("q", ["Ka", "ka", "a", "", "%", "_", "a%b", "0770", "محمد", "م", "ali%h", "b_", " ", "\\", "k\\s", "٤٢", "42", "no such name", "ÀB", "ab"])
def test_indexed_search_equals_scanning_the_register(spark, search_table, q):
    patients, folder = search_table
    assert sorted(map(str, search(spark, folder, q, 100).collect())) == sorted(map(str, search_patients(patients, q).collect()))


def test_a_rare_name_reads_only_its_slot(spark, search_table):
    plan = plan_text(search(spark, search_table[1], "slash 100", 100))
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert any("9000" in line for line in filters)
