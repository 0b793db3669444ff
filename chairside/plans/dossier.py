"""The patient dossier and the reports page: nested one-stop records built in one job each.

The dossier is one nested record per patient and page. Each list of a patient (plans, numbered
payments, tooth map, prescriptions) is numbered per patient with the distributed numbering and
cut into pages of at most ``page_size`` entries, so no patient's list is ever gathered whole into
one row or one task, however many rows the patient holds (the insurance account holds about a
tenth of all payments). Page 1 also carries the profile, the money summary and the last visit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.drugs import drug_elements, drug_line
from chairside.operators.money import money_sum
from chairside.operators.numbering import number_within
from chairside.plans import reports, visits
from chairside.plans.chart import classify_changes, latest_teeth
from chairside.plans.defaults import REPORT_DATE
from chairside.plans.ledger import number_by_patient
from chairside.sources.tables import Snapshot, Tables

PAGE_SIZE = 500


def paged(numbered: DataFrame, num: str, item: Column, name: str, page_size: int) -> DataFrame:
    """(patient_id, page, ``name``): one row per entry numbered ``num`` per patient, with the page of ``page_size``
    entries that it falls on."""
    page = (F.floor((F.col(num) - 1) / page_size) + 1).cast("bigint").alias("page")
    return numbered.select("patient_id", page, F.struct(F.col(num).alias("n"), item.alias("item")).alias(name))


def dossier(tables: Tables, page_size: int = PAGE_SIZE) -> DataFrame:
    t = tables
    people = t.patients.select(F.col("id").alias("patient_id"), F.struct(
        "full_name", "phone", "email", "date_of_birth", "gender", "address", "notes", "is_deleted", "deleted_at",
        "created_at").alias("profile"))
    money = t.treatment_plans.groupBy("patient_id").agg(F.struct(
        money_sum(F.col("total_cost")).alias("total_cost"), money_sum(F.col("amount_paid")).alias("total_paid"),
        (money_sum(F.col("total_cost")) - money_sum(F.col("amount_paid"))).alias("remaining")).alias("money"))
    head = reduce(lambda a, b: a.join(b, "patient_id", "left"), [people, money, visits.last_visits(t.appointments)])
    head = head.withColumn("page", F.lit(1).cast("bigint"))

    plans = number_within(t.treatment_plans.withColumn("_day", F.to_date("created_at")), ["patient_id"], "_day",
                          [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "_n", split_ascending=False)
    plan_pages = paged(plans, "_n", F.struct(
        F.col("id").alias("plan_id"), "description", "total_cost", "initial_payment", "installments_count",
        "amount_paid", (F.col("total_cost") - F.col("amount_paid")).alias("remaining"), "status", "created_at"),
        "plans", page_size)
    pays = number_by_patient(t.payments, t.patients)
    pay_pages = paged(pays, "payment_num", F.struct(
        "payment_num", F.col("id").alias("payment_id"), "treatment_plan_id", "amount", "payment_date",
        "payment_method", "notes"), "payments", page_size)
    teeth = latest_teeth(classify_changes(t.tooth_changes, t.patients))
    teeth = number_within(teeth, ["patient_id"], "tooth_num", [F.col("tooth_num")], "_n")
    tooth_pages = paged(teeth, "_n", F.struct("tooth_num", "status", "notes", "updated_at"), "teeth", page_size)
    rx = number_within(t.prescriptions.withColumn("_day", F.to_date("created_at")), ["patient_id"], "_day",
                       [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "_n", split_ascending=False)
    rx_pages = paged(rx, "_n", F.struct(
        F.col("id").alias("prescription_id"), "rx_number", "patient_age", "prescription_date", "created_at",
        F.transform(drug_elements(F.col("drugs")), drug_line).alias("drug_lines")), "prescriptions", page_size)

    # All lists are gathered in one grouping; an entry has only the column of its own list.
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [plan_pages, pay_pages, tooth_pages, rx_pages])
    lists = entries.groupBy("patient_id", "page").agg(*[
        F.transform(F.sort_array(F.collect_list(name)), lambda e: e["item"]).alias(name)
        for name in ["plans", "payments", "teeth", "prescriptions"]])
    lists = lists.join(people.select("patient_id"), "patient_id", "left_semi")
    counts = entries.groupBy(F.col("patient_id").alias("_pid")).agg(
        F.max("page").alias("pages"), F.count("payments.n").alias("payment_count"))
    full = head.join(lists, ["patient_id", "page"], "full_outer").join(counts, F.col("patient_id") == F.col("_pid"), "left")
    empty = F.array()
    return full.select(
        "patient_id", "page", F.coalesce("pages", F.lit(1)).cast("bigint").alias("pages"), "profile", "money", "last_visit",
        F.coalesce("plans", empty).alias("plans"), F.coalesce("payments", empty).alias("payments"),
        F.map_from_entries(F.transform(F.coalesce("teeth", empty), lambda e: F.struct(
            e["tooth_num"], F.struct(e["status"].alias("status"), e["notes"].alias("notes"),
                                     e["updated_at"].alias("updated_at"))))).alias("tooth_map"),
        F.coalesce("prescriptions", empty).alias("prescriptions"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"))


def patient_dossier(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """One nested record per patient and page with everything the profile shows."""
    return dossier(Tables(spark, data_dir), page_size)


def _series(df: DataFrame, order: str, name: str) -> DataFrame:
    """A small report series (months, statuses, weekdays, top-k) gathered into one sorted array."""
    return df.agg(F.sort_array(F.collect_list(F.struct(order, *[c for c in df.columns if c != order])))
                  .alias(name)).withColumn("_one", F.lit(1))


def reports_page(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every figure and series of the reports page as one row.

    Each part is bounded by design: one-row figures, monthly series of the trailing year, the
    statuses and weekdays, and three top-10 lists; they are gathered into arrays and joined on a
    constant key, all from the same reads of the tables.
    """
    read_once = Snapshot(data_dir if isinstance(data_dir, str) else data_dir.data_dir, {
        name: getattr(Tables(spark, data_dir), name)
        for name in ["payments", "patients", "treatment_plans", "appointments"]})
    data_dir = read_once
    parts = [
        reports.report_header(spark, data_dir).withColumn("_one", F.lit(1)),
        reports.income_change(spark, data_dir, as_of).select(F.struct("*").alias("income_change")).withColumn(
            "_one", F.lit(1)),
        visits.completion_rate(spark, data_dir).select(F.struct("*").alias("completion")).withColumn("_one", F.lit(1)),
        _series(reports.income_chart_labels(spark, data_dir, 12, as_of), "pos", "monthly_series"),
        _series(visits.appointment_status_counts(spark, data_dir), "status", "status_counts"),
        _series(visits.busy_weekdays(spark, data_dir), "dow", "weekdays"),
        _series(reports.top_payers(spark, data_dir), "rank", "top_payers"),
        _series(reports.top_debtors(spark, data_dir), "rank", "top_debtors"),
        _series(visits.top_visitors(spark, data_dir), "rank", "top_visitors"),
    ]
    return reduce(lambda a, b: a.join(b, "_one", "inner"), parts).drop("_one")
