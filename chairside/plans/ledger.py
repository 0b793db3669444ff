"""Ledger jobs: plan and payment lists, payment numbering, invoices, receipts and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import iso_day_text, iso_minute_text
from chairside.operators.money import money_sum, only_known_patients, with_patient
from chairside.operators.numbering import global_position, number_within, rank_top
from chairside.operators.scope import active_plans_of, by_id
from chairside.session import run_folder
from chairside.sources.exports import write_delimited
from chairside.sources.snapshots import publish
from chairside.sources.tables import Tables


def _remaining():
    return (F.col("total_cost") - F.col("amount_paid")).alias("remaining")


def plans_named(plans: DataFrame, patients: DataFrame) -> DataFrame:
    """Plans with the patient's stored name; plans without a patient drop out."""
    return with_patient(plans, patients)


def plans_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All plans with patient name and remaining balance, newest first."""
    t = Tables(spark, data_dir)
    rows = plans_named(t.treatment_plans, t.patients).select(
        F.col("id").alias("plan_id"), "patient_id", "patient_name", "description", "total_cost", "amount_paid",
        _remaining(), "status", "created_at")
    rows = global_position(rows, [F.col("created_at").desc_nulls_last(), F.col("plan_id").desc()], "list_pos")
    return rows.select("list_pos", "plan_id", "patient_id", "patient_name", "description", "total_cost",
                       "amount_paid", "remaining", "status", "created_at")


def payments_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payments with the payer's name, newest payment date first."""
    t = Tables(spark, data_dir)
    rows = with_patient(t.payments, t.patients).select(
        F.col("id").alias("payment_id"), "patient_id", "treatment_plan_id", "patient_name", "amount",
        "payment_date", "payment_method", "notes")
    rows = global_position(rows, [F.col("payment_date").desc_nulls_last(), F.col("payment_id").desc()], "list_pos")
    return rows.select("list_pos", "payment_id", "patient_id", "treatment_plan_id", "patient_name", "amount",
                       "payment_date", "payment_method", "notes")


def number_by_patient(payments: DataFrame, patients: DataFrame) -> DataFrame:
    """Payments of known patients with ``payment_num``: position in the patient's history by
    payment date text, then id."""
    # Numbered before the patients are looked up: rows joined by patient would stay in one task per patient. A semi join
    # would be moved below the numbering, an inner join stays above it.
    numbered = number_within(payments.filter(F.col("patient_id").isNotNull()), ["patient_id"], "payment_date", [F.col("id")], "payment_num")
    known = patients.select(F.col("id").alias("_pid"))
    return numbered.join(known, numbered.patient_id == known._pid, "inner").drop("_pid")


def payment_numbers_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence number of each payment within its patient's payments."""
    t = Tables(spark, data_dir)
    return number_by_patient(t.payments, t.patients).select(
        F.col("id").alias("payment_id"), "patient_id", "payment_num")


def ledger_page(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """First ``k`` ledger lines by payment date and id, numbered over the whole history.

    Page and numbers follow the same order, so all earlier payments of a line's patient are on the page too.
    """
    t = Tables(spark, data_dir)
    order = [F.col("payment_date").asc_nulls_first(), F.col("id").asc()]
    top = with_patient(only_known_patients(t.payments, t.patients).orderBy(*order).limit(k), t.patients)
    top = top.withColumn("payment_num", F.row_number().over(Window.partitionBy("patient_id").orderBy(*order)).cast("bigint"))
    return top.select(F.col("id").alias("payment_id"), "patient_id", "patient_name", "amount", "payment_date",
                      "payment_method", "payment_num")


def ledger_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines as displayed: ordinal label, money text and method label."""
    t = Tables(spark, data_dir)
    numbered = number_by_patient(t.payments, t.patients)
    return numbered.select(
        F.col("id").alias("payment_id"), "patient_id", "payment_num",
        text.ordinal_label(F.col("payment_num")).alias("number_label"),
        text.money_text(F.col("amount")).alias("amount_text"),
        text.lookup(F.col("payment_method"), text.LEDGER_METHOD_AR).alias("method_label"))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice body of every plan that has a patient: its payments numbered by date, then id."""
    t = Tables(spark, data_dir)
    plans = only_known_patients(t.treatment_plans, t.patients).select(
        F.col("id").alias("plan_id"), text.invoice_no(F.col("id")).alias("invoice_no"),
        iso_day_text(F.col("created_at")).alias("issued_date"))
    pays = t.payments.filter(F.col("treatment_plan_id").isNotNull())
    numbered = number_within(pays, ["treatment_plan_id"], "payment_date", [F.col("id")], "payment_num")
    numbered = numbered.join(plans, numbered.treatment_plan_id == plans.plan_id, "inner")
    return numbered.select("plan_id", "invoice_no", "issued_date", F.col("id").alias("payment_id"), "payment_num",
                           "amount", "payment_date",
                           text.lookup(F.col("payment_method"), text.EXPORT_METHOD_AR).alias("method_label"))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt data for every payment of a known patient."""
    t = Tables(spark, data_dir)
    rows = with_patient(t.payments, t.patients, with_phone=True)
    method = (F.when(F.col("payment_method") == "cash", F.lit(text.LEDGER_METHOD_AR["cash"]))
              .when(F.col("payment_method") == "card", F.lit(text.LEDGER_METHOD_AR["card"]))
              .otherwise(F.lit(text.LEDGER_METHOD_AR["transfer"])))
    return rows.select(
        F.col("id").alias("payment_id"), F.col("id").cast("string").alias("receipt_no"),
        F.col("patient_name").alias("full_name"), F.col("patient_phone").alias("phone"), "amount",
        "payment_date", F.coalesce(iso_minute_text(F.col("created_at")), F.col("payment_date")).alias("issued_at"),
        method.alias("method_label"))


def payments_export_rows(payments: DataFrame, patients: DataFrame) -> DataFrame:
    rows = with_patient(payments, patients).select(
        F.col("id").alias("payment_id"), "patient_id", "patient_name", "amount", "payment_date",
        text.lookup(F.col("payment_method"), text.EXPORT_METHOD_AR).alias("method_label"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"))
    rows = global_position(rows, [F.col("payment_date").desc_nulls_last(), F.col("payment_id").desc()], "row_no")
    return rows.select("row_no", "payment_id", "patient_id", "patient_name", "amount", "payment_date",
                       "method_label", "notes")


def payments_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export of the payment register, newest date first, written as delimited text with a header."""
    t = Tables(spark, data_dir)
    rows = payments_export_rows(t.payments, t.patients)
    write_delimited(rows, "row_no", out_dir or run_folder(spark, "payments-export"))
    return rows


def plans_export_rows(plans: DataFrame, patients: DataFrame) -> DataFrame:
    rows = with_patient(plans, patients).select(
        F.col("id").alias("plan_id"), "patient_id", "patient_name", "description", "total_cost", "amount_paid",
        _remaining(),
        F.when(F.col("status") == "completed", F.lit(text.PLAN_COMPLETED_AR)).otherwise(
            F.lit(text.PLAN_ACTIVE_AR)).alias("status_label"),
        F.coalesce(iso_day_text(F.col("created_at")), F.lit("")).alias("created_date"),
        "created_at")
    rows = global_position(rows, [F.col("created_at").desc_nulls_last(), F.col("plan_id").desc()], "row_no")
    return rows.select("row_no", "plan_id", "patient_id", "patient_name", "description", "total_cost",
                       "amount_paid", "remaining", "status_label", "created_date")


def plans_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export of all plans, newest first, written as delimited text with a header."""
    t = Tables(spark, data_dir)
    rows = plans_export_rows(t.treatment_plans, t.patients)
    write_delimited(rows, "row_no", out_dir or run_folder(spark, "plans-export"))
    return rows


def recent_payments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recently entered payments with the payer's name."""
    t = Tables(spark, data_dir)
    rows = with_patient(t.payments, t.patients)
    top = rank_top(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], k)
    return top.select("rank", F.col("id").alias("payment_id"), "patient_id", "patient_name", "amount",
                      "payment_date", "payment_method", "created_at")


def plan_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan amounts as display text with thousands separators."""
    t = Tables(spark, data_dir)
    plans = only_known_patients(t.treatment_plans, t.patients)
    return plans.select(
        F.col("id").alias("plan_id"), text.money_text(F.col("total_cost")).alias("cost_text"),
        text.money_text(F.col("amount_paid")).alias("paid_text"),
        text.money_text(F.col("total_cost") - F.col("amount_paid")).alias("remaining_text"),
        text.money_text(F.col("initial_payment")).alias("initial_text"))


def instalment_value(with_zero_count_cost: bool = True):
    """Value of one instalment: (cost - initial) / count, or the whole cost when count is 0."""
    init = F.coalesce(F.col("initial_payment"), F.lit(0.0))
    value = (F.col("total_cost") - init) / F.col("installments_count")
    return F.when(F.col("installments_count") > 0, value).otherwise(F.col("total_cost"))


def plan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment value, instalments covered, remaining balance and percent paid of each plan."""
    t = Tables(spark, data_dir)
    plans = with_patient(t.treatment_plans, t.patients).withColumn("inst_value", instalment_value())
    paid_count = F.when(F.col("inst_value") > 0, (F.col("amount_paid") / F.col("inst_value")).cast("bigint"))
    pct = F.when(F.col("total_cost") > 0, ((F.col("amount_paid") / F.col("total_cost")) * 100).cast("bigint"))
    return plans.select(F.col("id").alias("plan_id"), "patient_id", "patient_name", "status", "inst_value",
                        F.coalesce(paid_count, F.lit(0)).cast("bigint").alias("paid_count"), _remaining(),
                        F.coalesce(pct, F.lit(0)).cast("bigint").alias("pct_paid"))


def plan_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active plans as options of the payment form, with the auto-selection flag."""
    t = Tables(spark, data_dir)
    active = t.treatment_plans.filter(F.col("status") == "active")
    per_patient = active.groupBy(F.col("patient_id").alias("_pid")).agg(F.count(F.lit(1)).alias("active_plans"))
    pct = F.when(F.col("total_cost") > 0, F.floor(100 * F.col("amount_paid") / F.col("total_cost") + 0.5))
    rows = active.join(per_patient, active.patient_id.eqNullSafe(per_patient._pid), "inner")
    return rows.select(F.col("id").alias("plan_id"), "patient_id", "description",
                       instalment_value().alias("inst_value"), _remaining(),
                       F.coalesce(pct, F.lit(0)).cast("bigint").alias("pct_paid"), "active_plans",
                       (F.col("active_plans") == 1).alias("auto_selected"))


def patient_profile_plans(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """One live patient's plans with progress, newest first, as the profile and the payment form list them."""
    t = Tables(spark, data_dir)
    plans = with_live_owner(t.treatment_plans.filter(F.col("patient_id") == patient_id), t.patients, patient_id)
    plans = global_position(plans, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "list_pos")
    selectable = F.coalesce(F.col("status") == "active", F.lit(False))
    options = active_plans_of(t.treatment_plans, patient_id).agg(F.count(F.lit(1)).alias("options"))
    plans = plans.withColumn("inst_value", instalment_value()).join(F.broadcast(options), how="inner")  # one row
    paid_count = F.when(F.col("inst_value") > 0, (F.col("amount_paid") / F.col("inst_value")).cast("bigint"))
    pct = F.when(F.col("total_cost") > 0, F.floor(100 * F.col("amount_paid") / F.col("total_cost") + 0.5))
    return plans.select(
        F.col("id").alias("plan_id"), "list_pos", "description", "total_cost", "amount_paid", _remaining(), "installments_count",
        "inst_value", F.coalesce(paid_count, F.lit(0)).cast("bigint").alias("paid_count"),
        F.coalesce(pct, F.lit(0)).cast("bigint").alias("pct_paid"),
        F.when(F.col("status") == "completed", F.lit(text.PLAN_COMPLETED_AR)).otherwise(F.lit(text.PLAN_ACTIVE_AR)).alias("status_label"),
        selectable.alias("selectable"), (selectable & (F.col("options") == 1)).alias("auto_selected"))


def patient_profile_payments(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """One live patient's payments numbered by date, as the profile lists them."""
    t = Tables(spark, data_dir)
    pays = with_live_owner(t.payments.filter(F.col("patient_id") == patient_id), t.patients, patient_id)
    pays = global_position(pays, [F.col("payment_date").asc_nulls_first(), F.col("id").asc()], "payment_num")
    return pays.select(F.col("id").alias("payment_id"), "payment_num", "treatment_plan_id", "amount", "payment_date",
                       text.lookup(F.col("payment_method"), text.LEDGER_METHOD_AR).alias("method_label"))


def with_live_owner(rows: DataFrame, patients: DataFrame, patient_id: int) -> DataFrame:
    """The rows of one patient if that patient is live, else none."""
    owner = by_id(patients, patient_id, "live").select(F.col("id").alias("_owner"))
    return rows.join(owner, F.col("patient_id") == F.col("_owner"), "left_semi")


def plan_lookup(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """One treatment plan by id with its JSON document."""
    plan = by_id(Tables(spark, data_dir).treatment_plans, plan_id).select(
        "id", "patient_id", "description", "total_cost", "initial_payment", "installments_count", "amount_paid", _remaining(),
        "status", "created_at")
    doc = F.struct(*(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "created_at" else F.col(c) for c in plan.columns))
    return plan.withColumn("doc", F.to_json(doc, {"ignoreNullFields": "false"}))


def reconcile_plan_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every plan's paid amount recomputed from the payments linked to it, and how far the stored balance has drifted.

    Plans with corrected balances are written as a new table in ``out_dir`` (by default a new folder in the shared one).
    """
    t = Tables(spark, data_dir)
    paid = (t.payments.filter(F.col("treatment_plan_id").isNotNull()).groupBy(F.col("treatment_plan_id").alias("_plan"))
            .agg(money_sum(F.col("amount")).alias("_paid"), F.count(F.lit(1)).alias("_count")))
    ledger = F.coalesce("_paid", F.lit(0.0))
    drift = F.round(F.coalesce("amount_paid", F.lit(0.0)) - ledger, 2)
    rows = t.treatment_plans.join(paid, F.col("id") == F.col("_plan"), "left").withColumns(
        {"_ledger": ledger, "_drift": drift, "_drifted": drift != 0})
    publish(rows.select(*(F.when(F.col("_drifted"), F.col("_ledger")).otherwise(F.col(c)).alias(c) if c == "amount_paid" else F.col(c)
                          for c in t.treatment_plans.columns)), f"{out_dir or run_folder(spark, 'reconciled')}/treatment_plans")
    return rows.select(F.col("id").alias("plan_id"), F.col("amount_paid").alias("stored_paid"), F.col("_ledger").alias("ledger_paid"),
                       F.coalesce("_count", F.lit(0)).cast("bigint").alias("payment_count"), F.col("_drift").alias("drift"),
                       F.col("_drifted").alias("drifted"))


# Settings printed in the header of invoices and receipts.
HEADER_KEYS = ["clinic_name", "clinic_doctor", "clinic_address", "clinic_phone", "clinic_email", "clinic_hours",
               "currency_symbol"]


def invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice header of every plan that has a patient: invoice number, issue day, patient, plan
    amounts as text, and the clinic's header settings.

    The settings are a fixed set of keys (one row per option), pivoted to one row and joined on
    a constant key, so they ride along as a broadcast of bounded size.
    """
    t = Tables(spark, data_dir)
    header = clinic_header(t.clinic_settings)
    plans = with_patient(t.treatment_plans, t.patients, with_phone=True).withColumn("_one", F.lit(1))
    rows = plans.join(F.broadcast(header), "_one", "left")
    return rows.select(
        F.col("id").alias("plan_id"), text.invoice_no(F.col("id")).alias("invoice_no"),
        iso_day_text(F.col("created_at")).alias("issued_date"), "patient_id", "patient_name", "patient_phone",
        "description", text.money_text(F.col("total_cost")).alias("cost_text"),
        text.money_text(F.col("amount_paid")).alias("paid_text"),
        text.money_text(F.col("total_cost") - F.col("amount_paid")).alias("remaining_text"),
        F.when(F.col("status") == "completed", F.lit(text.PLAN_COMPLETED_AR)).otherwise(
            F.lit(text.PLAN_ACTIVE_AR)).alias("status_label"),
        *[F.col(k) for k in HEADER_KEYS])


def clinic_header(settings: DataFrame) -> DataFrame:
    """The header settings as one row (a fixed set of option keys), with a constant join key."""
    return (settings.filter(F.col("key").isin(*HEADER_KEYS)).groupBy().pivot("key", HEADER_KEYS)
            .agg(F.first("value")).withColumn("_one", F.lit(1)))


def receipt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed receipt of every payment of a known patient: receipt number, payer, amount as text,
    dates, method label, the plan it pays (if any) and the clinic header settings."""
    t = Tables(spark, data_dir)
    pays = with_patient(t.payments, t.patients, with_phone=True)
    plans = t.treatment_plans.select(F.col("id").alias("_plan"), F.col("description").alias("plan_description"))
    rows = pays.join(plans, pays.treatment_plan_id == plans._plan, "left").withColumn("_one", F.lit(1))
    rows = rows.join(F.broadcast(clinic_header(t.clinic_settings)), "_one", "left")
    method = (F.when(F.col("payment_method") == "cash", F.lit(text.LEDGER_METHOD_AR["cash"]))
              .when(F.col("payment_method") == "card", F.lit(text.LEDGER_METHOD_AR["card"]))
              .otherwise(F.lit(text.LEDGER_METHOD_AR["transfer"])))
    return rows.select(
        F.col("id").alias("payment_id"), F.col("id").cast("string").alias("receipt_no"), "patient_id",
        F.col("patient_name").alias("full_name"), F.col("patient_phone").alias("phone"),
        text.money_text(F.col("amount")).alias("amount_text"), "payment_date",
        F.coalesce(iso_minute_text(F.col("created_at")), F.col("payment_date")).alias("issued_at"),
        method.alias("method_label"), "treatment_plan_id", "plan_description", *[F.col(k) for k in HEADER_KEYS])


PLANS_WITH_NAMES_SQL = """
SELECT row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.id DESC) AS list_pos, t.id AS plan_id,
       t.patient_id, p.full_name AS patient_name, t.description, t.total_cost, t.amount_paid,
       t.total_cost - t.amount_paid AS remaining, t.status, t.created_at
FROM treatment_plans t JOIN patients p ON p.id = t.patient_id
"""

PAYMENTS_WITH_NAMES_SQL = """
SELECT row_number() OVER (ORDER BY y.payment_date DESC NULLS LAST, y.id DESC) AS list_pos, y.id AS payment_id,
       y.patient_id, y.treatment_plan_id, p.full_name AS patient_name, y.amount, y.payment_date,
       y.payment_method, y.notes
FROM payments y JOIN patients p ON p.id = y.patient_id
"""

PAYMENT_NUMBERS_BY_PATIENT_SQL = """
SELECT y.id AS payment_id, y.patient_id,
       row_number() OVER (PARTITION BY y.patient_id ORDER BY y.payment_date NULLS FIRST, y.id) AS payment_num
FROM payments y WHERE y.patient_id IN (SELECT id FROM patients)
"""

LEDGER_PAGE_SQL = """
WITH n AS (
  SELECT y.*, p.full_name AS patient_name,
         row_number() OVER (PARTITION BY y.patient_id ORDER BY y.payment_date NULLS FIRST, y.id) AS payment_num
  FROM payments y JOIN patients p ON p.id = y.patient_id
)
SELECT id AS payment_id, patient_id, patient_name, amount, payment_date, payment_method, payment_num
FROM n ORDER BY payment_date NULLS FIRST, id LIMIT 50
"""

LEDGER_PAYMENT_ROWS_SQL = f"""
WITH n AS ({PAYMENT_NUMBERS_BY_PATIENT_SQL})
SELECT n.payment_id, n.patient_id, n.payment_num,
       'الدفعة ' || CASE WHEN n.payment_num BETWEEN 1 AND 10 THEN
         ['الأولى', 'الثانية', 'الثالثة', 'الرابعة', 'الخامسة', 'السادسة', 'السابعة', 'الثامنة', 'التاسعة', 'العاشرة'][n.payment_num]
         ELSE 'رقم ' || CAST(n.payment_num AS VARCHAR) END AS number_label,
       CASE WHEN y.amount = floor(y.amount) THEN format('{{:,}}', CAST(y.amount AS BIGINT))
            ELSE format('{{:,.2f}}', y.amount) END AS amount_text,
       CASE y.payment_method WHEN 'cash' THEN 'نقدي' WHEN 'card' THEN 'بطاقة' WHEN 'transfer' THEN 'تحويل بنكي'
            ELSE y.payment_method END AS method_label
FROM n JOIN payments y ON y.id = n.payment_id
"""

INVOICE_LINES_SQL = """
SELECT t.id AS plan_id, CASE WHEN length(CAST(t.id AS VARCHAR)) >= 4 THEN CAST(t.id AS VARCHAR)
                             ELSE lpad(CAST(t.id AS VARCHAR), 4, '0') END AS invoice_no,
       strftime(t.created_at, '%Y-%m-%d') AS issued_date, y.id AS payment_id,
       row_number() OVER (PARTITION BY t.id ORDER BY y.payment_date NULLS FIRST, y.id) AS payment_num,
       y.amount, y.payment_date,
       CASE y.payment_method WHEN 'cash' THEN 'نقداً' WHEN 'card' THEN 'بطاقة' WHEN 'transfer' THEN 'حوالة'
            ELSE y.payment_method END AS method_label
FROM treatment_plans t JOIN payments y ON y.treatment_plan_id = t.id
WHERE t.patient_id IN (SELECT id FROM patients)
"""

RECEIPTS_SQL = """
SELECT y.id AS payment_id, CAST(y.id AS VARCHAR) AS receipt_no, p.full_name, p.phone, y.amount, y.payment_date,
       coalesce(strftime(y.created_at, '%Y-%m-%d %H:%M'), y.payment_date) AS issued_at,
       CASE WHEN y.payment_method = 'cash' THEN 'نقدي' WHEN y.payment_method = 'card' THEN 'بطاقة'
            ELSE 'تحويل بنكي' END AS method_label
FROM payments y JOIN patients p ON p.id = y.patient_id
"""

PAYMENTS_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY y.payment_date DESC NULLS LAST, y.id DESC) AS row_no, y.id AS payment_id,
       y.patient_id, p.full_name AS patient_name, y.amount, y.payment_date,
       CASE y.payment_method WHEN 'cash' THEN 'نقداً' WHEN 'card' THEN 'بطاقة' WHEN 'transfer' THEN 'حوالة'
            ELSE y.payment_method END AS method_label,
       coalesce(y.notes, '') AS notes
FROM payments y JOIN patients p ON p.id = y.patient_id
"""

PLANS_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.id DESC) AS row_no, t.id AS plan_id,
       t.patient_id, p.full_name AS patient_name, t.description, t.total_cost, t.amount_paid,
       t.total_cost - t.amount_paid AS remaining,
       CASE WHEN t.status = 'completed' THEN 'مكتملة' ELSE 'نشطة' END AS status_label,
       coalesce(strftime(t.created_at, '%Y-%m-%d'), '') AS created_date
FROM treatment_plans t JOIN patients p ON p.id = t.patient_id
"""

RECENT_PAYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY y.created_at DESC NULLS LAST, y.id DESC) AS INTEGER) AS rank,
       y.id AS payment_id, y.patient_id, p.full_name AS patient_name, y.amount, y.payment_date,
       y.payment_method, y.created_at
FROM payments y JOIN patients p ON p.id = y.patient_id
ORDER BY y.created_at DESC NULLS LAST, y.id DESC LIMIT 5
"""

PLAN_MONEY_TEXT_SQL = """
SELECT t.id AS plan_id,
       CASE WHEN t.total_cost = floor(t.total_cost) THEN format('{:,}', CAST(t.total_cost AS BIGINT))
            ELSE format('{:,.2f}', t.total_cost) END AS cost_text,
       CASE WHEN t.amount_paid = floor(t.amount_paid) THEN format('{:,}', CAST(t.amount_paid AS BIGINT))
            ELSE format('{:,.2f}', t.amount_paid) END AS paid_text,
       CASE WHEN t.total_cost - t.amount_paid = floor(t.total_cost - t.amount_paid)
            THEN format('{:,}', CAST(t.total_cost - t.amount_paid AS BIGINT))
            ELSE format('{:,.2f}', t.total_cost - t.amount_paid) END AS remaining_text,
       CASE WHEN t.initial_payment IS NULL THEN NULL
            WHEN t.initial_payment = floor(t.initial_payment) THEN format('{:,}', CAST(t.initial_payment AS BIGINT))
            ELSE format('{:,.2f}', t.initial_payment) END AS initial_text
FROM treatment_plans t WHERE t.patient_id IN (SELECT id FROM patients)
"""

PLAN_PROGRESS_SQL = """
WITH v AS (
  SELECT t.*, p.full_name AS patient_name,
         CASE WHEN t.installments_count > 0
              THEN (t.total_cost - coalesce(t.initial_payment, 0)) / t.installments_count
              ELSE t.total_cost END AS inst_value
  FROM treatment_plans t JOIN patients p ON p.id = t.patient_id
)
SELECT id AS plan_id, patient_id, patient_name, status, inst_value,
       CASE WHEN inst_value > 0 THEN CAST(trunc(amount_paid / inst_value) AS BIGINT) ELSE 0 END AS paid_count,
       total_cost - amount_paid AS remaining,
       CASE WHEN total_cost > 0 THEN CAST(trunc((amount_paid / total_cost) * 100) AS BIGINT) ELSE 0 END AS pct_paid
FROM v
"""

PLAN_OPTIONS_SQL = """
SELECT t.id AS plan_id, t.patient_id, t.description,
       CASE WHEN t.installments_count > 0
            THEN (t.total_cost - coalesce(t.initial_payment, 0)) / t.installments_count
            ELSE t.total_cost END AS inst_value,
       t.total_cost - t.amount_paid AS remaining,
       CASE WHEN t.total_cost > 0 THEN CAST(floor(100 * t.amount_paid / t.total_cost + 0.5) AS BIGINT) ELSE 0 END AS pct_paid,
       count(*) OVER (PARTITION BY t.patient_id) AS active_plans,
       count(*) OVER (PARTITION BY t.patient_id) = 1 AS auto_selected
FROM treatment_plans t WHERE t.status = 'active'
"""

INVOICE_DOCUMENTS_SQL = """
WITH h AS (
  SELECT max(value) FILTER (WHERE key = 'clinic_name') AS clinic_name,
         max(value) FILTER (WHERE key = 'clinic_doctor') AS clinic_doctor,
         max(value) FILTER (WHERE key = 'clinic_address') AS clinic_address,
         max(value) FILTER (WHERE key = 'clinic_phone') AS clinic_phone,
         max(value) FILTER (WHERE key = 'clinic_email') AS clinic_email,         max(value) FILTER (WHERE key = 'clinic_hours') AS clinic_hours,
         max(value) FILTER (WHERE key = 'currency_symbol') AS currency_symbol
  FROM clinic_settings
)
SELECT t.id AS plan_id, CASE WHEN length(CAST(t.id AS VARCHAR)) >= 4 THEN CAST(t.id AS VARCHAR)
                             ELSE lpad(CAST(t.id AS VARCHAR), 4, '0') END AS invoice_no,
       strftime(t.created_at, '%Y-%m-%d') AS issued_date, t.patient_id, p.full_name AS patient_name,
       p.phone AS patient_phone, t.description,
       CASE WHEN t.total_cost = floor(t.total_cost) THEN format('{:,}', CAST(t.total_cost AS BIGINT))
            ELSE format('{:,.2f}', t.total_cost) END AS cost_text,
       CASE WHEN t.amount_paid = floor(t.amount_paid) THEN format('{:,}', CAST(t.amount_paid AS BIGINT))
            ELSE format('{:,.2f}', t.amount_paid) END AS paid_text,
       CASE WHEN t.total_cost - t.amount_paid = floor(t.total_cost - t.amount_paid)
            THEN format('{:,}', CAST(t.total_cost - t.amount_paid AS BIGINT))
            ELSE format('{:,.2f}', t.total_cost - t.amount_paid) END AS remaining_text,
       CASE WHEN t.status = 'completed' THEN 'مكتملة' ELSE 'نشطة' END AS status_label,
       h.clinic_name, h.clinic_doctor, h.clinic_address, h.clinic_phone, h.clinic_email, h.clinic_hours, h.currency_symbol
FROM treatment_plans t JOIN patients p ON p.id = t.patient_id CROSS JOIN h
"""

RECEIPT_DOCUMENTS_SQL = """
WITH h AS (
  SELECT max(value) FILTER (WHERE key = 'clinic_name') AS clinic_name,
         max(value) FILTER (WHERE key = 'clinic_doctor') AS clinic_doctor,
         max(value) FILTER (WHERE key = 'clinic_address') AS clinic_address,
         max(value) FILTER (WHERE key = 'clinic_phone') AS clinic_phone,
         max(value) FILTER (WHERE key = 'clinic_email') AS clinic_email,         max(value) FILTER (WHERE key = 'clinic_hours') AS clinic_hours,
         max(value) FILTER (WHERE key = 'currency_symbol') AS currency_symbol
  FROM clinic_settings
)
SELECT y.id AS payment_id, CAST(y.id AS VARCHAR) AS receipt_no, y.patient_id, p.full_name, p.phone,
       CASE WHEN y.amount = floor(y.amount) THEN format('{:,}', CAST(y.amount AS BIGINT))
            ELSE format('{:,.2f}', y.amount) END AS amount_text,
       y.payment_date, coalesce(strftime(y.created_at, '%Y-%m-%d %H:%M'), y.payment_date) AS issued_at,
       CASE WHEN y.payment_method = 'cash' THEN 'نقدي' WHEN y.payment_method = 'card' THEN 'بطاقة'
            ELSE 'تحويل بنكي' END AS method_label,
       y.treatment_plan_id, t.description AS plan_description,
       h.clinic_name, h.clinic_doctor, h.clinic_address, h.clinic_phone, h.clinic_email, h.clinic_hours, h.currency_symbol
FROM payments y JOIN patients p ON p.id = y.patient_id
LEFT JOIN treatment_plans t ON t.id = y.treatment_plan_id
CROSS JOIN h
"""

PATIENT_PROFILE_PLANS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN installments_count > 0 THEN (total_cost - coalesce(initial_payment, 0)) / installments_count ELSE total_cost END AS v
  FROM treatment_plans WHERE patient_id = 1 AND EXISTS (SELECT 1 FROM patients WHERE id = 1 AND is_deleted = 0)
)
SELECT id AS plan_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS list_pos, description, total_cost, amount_paid,
       total_cost - amount_paid AS remaining, installments_count, v AS inst_value,
       CASE WHEN v > 0 THEN coalesce(CAST(trunc(amount_paid / v) AS BIGINT), 0) ELSE 0 END AS paid_count,
       CASE WHEN total_cost > 0 THEN coalesce(CAST(floor(100 * amount_paid / total_cost + 0.5) AS BIGINT), 0) ELSE 0 END AS pct_paid,
       CASE WHEN status = 'completed' THEN 'مكتملة' ELSE 'نشطة' END AS status_label,
       coalesce(status = 'active', false) AS selectable,
       coalesce(status = 'active', false) AND count(*) FILTER (WHERE status = 'active') OVER () = 1 AS auto_selected
FROM p
"""

PATIENT_PROFILE_PAYMENTS_SQL = """
SELECT id AS payment_id, row_number() OVER (ORDER BY payment_date NULLS FIRST, id) AS payment_num, treatment_plan_id, amount, payment_date,
       CASE payment_method WHEN 'cash' THEN 'نقدي' WHEN 'card' THEN 'بطاقة' WHEN 'transfer' THEN 'تحويل بنكي' ELSE payment_method END AS method_label
FROM payments WHERE patient_id = 1 AND EXISTS (SELECT 1 FROM patients WHERE id = 1 AND is_deleted = 0)
"""

RECONCILE_PLAN_BALANCES_SQL = """
WITH l AS (SELECT treatment_plan_id AS plan, sum(CAST(amount AS DECIMAL(38, 10))) AS paid, count(*) AS n FROM payments GROUP BY 1)
SELECT id AS plan_id, amount_paid AS stored_paid, coalesce(CAST(paid AS DOUBLE), 0) AS ledger_paid, coalesce(n, 0) AS payment_count,
       round(coalesce(amount_paid, 0) - coalesce(CAST(paid AS DOUBLE), 0), 2) AS drift,
       round(coalesce(amount_paid, 0) - coalesce(CAST(paid AS DOUBLE), 0), 2) <> 0 AS drifted
FROM treatment_plans LEFT JOIN l ON plan = id
"""
