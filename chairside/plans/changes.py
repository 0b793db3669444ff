"""Batch change-sets: registrations, edits, soft and hard deletes with their cascades, restores,
plan and prescription batches, appointment changes and settings forms.

Every change is a pure table-to-table job: it reads the current tables and a batch, and writes
the changed tables as new snapshots in a folder of its own; nothing is rewritten in place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import ntz
from chairside.functions.drugs import drugs_json
from chairside.operators.gaps import first_free_ids
from chairside.operators.numbering import global_position
from chairside.plans.admin import ACTIVITY_COLUMNS
from chairside.plans.postings import AMOUNT_PATTERN, MONEY, amount_text_clean
from chairside.plans.prescriptions import with_live_patient
from chairside.session import path_exists, run_folder
from chairside.sources.snapshots import append, publish
from chairside.sources.tables import TABLES, Tables

PROFILE_FIELDS = ["full_name", "phone", "email", "date_of_birth", "address", "notes"]
REGISTRATION_REJECT = "name and phone required"


def _columns(table: str) -> list[str]:
    return TABLES[table].schema.fieldNames()


def _ids(df: DataFrame, col: str = "id", alias: str = "_rid") -> DataFrame:
    return df.select(F.col(col).alias(alias)).distinct()


# ----------------------------------------------------------------------------- registrations

def clean_registrations(entries: DataFrame) -> DataFrame:
    """Registration forms, one per entry id, text trimmed (Unicode white space), NULL as ''."""
    once = entries.dropDuplicates(["entry_id"])
    cleaned = once.select("entry_id", "submitted_at", "gender",
                          *[F.coalesce(text.ustrip(F.col(c)), F.lit("")).alias(c) for c in PROFILE_FIELDS])
    reason = (F.when(F.col("full_name") == "", F.lit("missing_name"))
              .when(F.col("phone") == "", F.lit("missing_phone")))
    return cleaned.withColumn("reason", reason)


def registration_rejects(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("reason").isNotNull()).select("entry_id", "reason")


def register(patients: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Accepted registrations with new ids: the i-th in arrival order gets the i-th free id."""
    accepted = cleaned.filter(F.col("reason").isNull())
    m = accepted.count()
    numbered = global_position(accepted, [F.col("submitted_at").asc(), F.col("entry_id").asc()], "_seq")
    free = first_free_ids(patients, "id", m)
    rows = numbered.join(free, numbered._seq == free["rank"], "inner")
    return rows.select("entry_id", F.col("free_id").alias("patient_id"), "full_name", "phone", "email",
                       "date_of_birth", F.coalesce("gender", F.lit("male")).alias("gender"), "address", "notes",
                       F.lit(0).alias("is_deleted"), F.col("submitted_at").alias("created_at"))


def register_patients(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the registration forms: reject those without name or phone, give the others the
    smallest free ids in arrival order and publish the new patients snapshot.

    ``state_dir/registered`` remembers the entries already applied, so a rerun adds nobody twice.
    """
    t = Tables(spark, data_dir)
    state = state_dir or run_folder(spark, "registrations")
    done_dir = f"{state}/registered"
    cleaned = clean_registrations(t.patient_entries)
    patients = t.patients
    if path_exists(spark, done_dir):
        done = spark.read.parquet(done_dir)
        cleaned = cleaned.join(_ids(done, "entry_id", "_e"), F.col("entry_id") == F.col("_e"), "left_anti")
        patients = patients.unionByName(done.select(*_columns("patients")))
    run = f"{state}/runs/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    publish(cleaned.filter(F.col("reason").isNotNull()).select("entry_id", F.lit(REGISTRATION_REJECT).alias("reason")),
            f"{run}/rejected")
    added = publish(register(patients, cleaned), f"{run}/registered")
    new_rows = (added.withColumnRenamed("patient_id", "id")
                .withColumn("deleted_at", F.lit(None).cast("timestamp_ntz"))
                .select(*_columns("patients")))
    publish(patients.unionByName(new_rows), f"{run}/patients")
    append(new_rows.join(added.select(F.col("patient_id").alias("id"), "entry_id"), "id"), done_dir)
    return added


def patient_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration forms missing a name or a phone."""
    return registration_rejects(clean_registrations(Tables(spark, data_dir).patient_entries))


# ----------------------------------------------------------------------------- patient edits

def update_patients(patients: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the profile fields of patients by id; returns (new patients, rejected changes).

    Text is trimmed; a change without name or phone is rejected. Several changes of one id in a
    batch apply in ``changed_at`` order, so the last one wins; ids absent from the table change
    nothing.
    """
    cleaned = changes.select("id", "changed_at", "gender",
                             *[F.coalesce(text.ustrip(F.col(c)), F.lit("")).alias(c) for c in PROFILE_FIELDS])
    bad = (F.col("full_name") == "") | (F.col("phone") == "")
    rejected = cleaned.filter(bad).withColumn("reason", F.lit(REGISTRATION_REJECT))
    good = cleaned.filter(~bad)
    last = good.groupBy(F.col("id").alias("_cid")).agg(
        F.max_by(F.struct(*PROFILE_FIELDS, "gender"), F.struct("changed_at")).alias("_new"))
    rows = patients.join(last, patients.id == last._cid, "left")
    out = [F.when(F.col("_cid").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
           if c in PROFILE_FIELDS + ["gender"] else F.col(c) for c in _columns("patients")]
    return rows.select(*out), rejected


# ----------------------------------------------------------------------------- soft delete, restore, purge

def soft_delete_patients(patients: DataFrame, appointments: DataFrame, ids: DataFrame,
                         now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flag requested live patients deleted at ``now`` and keep their name and phone on their
    appointments as guest details. Returns (patients, appointments, changed appointments)."""
    req = live_ids(patients, ids)
    flagged = patients.join(req, patients.id == req._rid, "left").select(
        *[F.when(F.col("_rid").isNotNull(), F.lit(1)).otherwise(F.col(c)).alias(c) if c == "is_deleted"
          else F.when(F.col("_rid").isNotNull(), ntz(now)).otherwise(F.col(c)).cast("timestamp_ntz").alias(c)
          if c == "deleted_at" else F.col(c) for c in _columns("patients")])
    people = patients.join(req, patients.id == req._rid, "left_semi").select(
        F.col("id").alias("_pid"), F.col("full_name").alias("_name"), F.col("phone").alias("_phone"))
    new_appts, changed = keep_guest_details(appointments, people, detach=False)
    return flagged, new_appts, changed


def live_ids(patients: DataFrame, ids: DataFrame) -> DataFrame:
    live = patients.filter(F.col("is_deleted") == 0).select(F.col("id").alias("_rid"))
    return live.join(_ids(ids, "id", "_q"), F.col("_rid") == F.col("_q"), "left_semi")


def keep_guest_details(appointments: DataFrame, people: DataFrame, detach: bool) -> tuple[DataFrame, DataFrame]:
    """``with_guest_details`` as (all appointments, the changed ones)."""
    marked = with_guest_details(appointments, people, detach)
    return marked.drop("_changed"), marked.filter("_changed").drop("_changed")


def with_guest_details(appointments: DataFrame, people: DataFrame, detach: bool) -> DataFrame:
    """Fill blank guest name and phone of the appointments of ``people`` (_pid, _name, _phone)
    from the patient; with ``detach`` the appointment also loses its patient id. ``_changed`` marks their rows."""
    rows = appointments.join(people, appointments.patient_id == people._pid, "left")
    hit = F.col("_pid").isNotNull()
    name = F.when(F.trim(F.coalesce("guest_name", F.lit(""))) != "", F.col("guest_name")).otherwise(F.col("_name"))
    phone = F.when(F.trim(F.coalesce("guest_phone", F.lit(""))) != "", F.col("guest_phone")).otherwise(F.col("_phone"))
    cols = []
    for c in appointments.columns:
        if c == "guest_name":
            cols.append(F.when(hit, name).otherwise(F.col(c)).alias(c))
        elif c == "guest_phone":
            cols.append(F.when(hit, phone).otherwise(F.col(c)).alias(c))
        elif c == "patient_id" and detach:
            cols.append(F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols, hit.alias("_changed"))


def restore(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Clear the deletion mark and time of the requested rows; other rows stay as stored."""
    req = _ids(ids, "id", "_rid")
    rows = df.join(req, df.id == req._rid, "left")
    hit = F.col("_rid").isNotNull()
    return rows.select(*[F.when(hit, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "is_deleted"
                         else F.when(hit, F.lit(None)).otherwise(F.col(c)).cast("timestamp_ntz").alias(c)
                         if c == "deleted_at" else F.col(c) for c in df.columns])


def purge_patients(tables: dict[str, DataFrame], ids: DataFrame | None = None) -> dict[str, tuple[DataFrame, Column | None]]:
    """Hard-delete patients and cascade: those named in ``ids``, or else every soft-deleted one.

    Plans, payments, tooth records and prescriptions of purged patients go; kept payments that
    pointed to a removed plan lose the link; appointments keep the patient's name and phone as
    guest details and are detached. Rows that already pointed to missing patients stay as they
    are. Returns, per table, the new table and the flag of changed kept rows.
    """
    patients = tables["patients"]
    if ids is None:
        purged, kept = patients.filter(F.col("is_deleted") == 1), patients.filter(~(F.col("is_deleted") == 1) | F.col("is_deleted").isNull())
    else:
        named = _ids(ids)
        purged, kept = (patients.join(named, patients.id == named._rid, how) for how in ("left_semi", "left_anti"))
    gone = purged.select(F.col("id").alias("_gid"))

    def drop_purged(df: DataFrame) -> DataFrame:
        return df.join(gone, df.patient_id == gone._gid, "left_anti")

    out: dict[str, tuple[DataFrame, Column | None]] = {"patients": (kept, None)}
    plans = tables["treatment_plans"]
    removed_plans = plans.join(gone, plans.patient_id == gone._gid, "left_semi").select(F.col("id").alias("_plan"))
    out["treatment_plans"] = (drop_purged(plans), None)
    pays = drop_purged(tables["payments"])
    pays = pays.join(removed_plans, pays.treatment_plan_id == removed_plans._plan, "left")
    unlinked = F.col("_plan").isNotNull()
    pays = pays.select(*[F.when(unlinked, F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c)
                         if c == "treatment_plan_id" else F.col(c) for c in tables["payments"].columns],
                       unlinked.alias("_changed"))
    out["payments"] = (pays, F.col("_changed"))
    people = purged.select(F.col("id").alias("_pid"), F.col("full_name").alias("_name"), F.col("phone").alias("_phone"))
    out["appointments"] = (with_guest_details(tables["appointments"], people, detach=True), F.col("_changed"))
    out["tooth_changes"] = (drop_purged(tables["tooth_changes"]), None)
    out["prescriptions"] = (drop_purged(tables["prescriptions"]), None)
    return out


PURGE_TABLES = ["patients", "treatment_plans", "payments", "appointments", "tooth_changes", "prescriptions"]


def purge_patients_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Empty the patient trash with its cascade; write new snapshots and report per table."""
    t = Tables(spark, data_dir)
    out = out_dir or run_folder(spark, "purge")
    tables = {name: getattr(t, name) for name in PURGE_TABLES}
    result = purge_patients(tables)
    reports = []
    for name in PURGE_TABLES:
        df, changed = result[name]
        seen = Observation()  # counted while the table is written
        counts = [F.count(F.lit(1)).alias("rows"), (F.count_if(changed) if changed is not None else F.sum(F.lit(0))).alias("changed")]
        publish(df.observe(seen, *counts).select(*_columns(name)), f"{out}/{name}")
        rows = seen.get["rows"]
        reports.append((name, rows, tables[name].count() - rows, seen.get["changed"] or 0))
    return spark.createDataFrame(reports, "table_name string, rows_after bigint, rows_removed bigint, rows_changed bigint")


def delete_patients(tables: dict[str, DataFrame], ids: DataFrame, out_dir: str) -> DataFrame:
    """Delete the named patients, live or in the trash, with the cascade of ``purge_patients``; write the six tables anew.

    Returns, per deleted patient, how many rows of each table went, how many kept payments lost their plan and how many
    appointments became guest visits. Ids without a patient are passed over.
    """
    for name, (df, _) in purge_patients(tables, ids).items():
        publish(df.select(*_columns(name)), f"{out_dir}/{name}")
    named = _ids(ids)
    gone = tables["patients"].join(named, F.col("id") == F.col("_rid"), "left_semi").select(F.col("id").alias("patient_id"))
    plans = tables["treatment_plans"].select(F.col("id").alias("_plan"), F.col("patient_id").alias("_owner"))
    unlinked = (tables["payments"].select(F.col("patient_id").alias("_payer"), "treatment_plan_id")
                .join(plans, F.col("treatment_plan_id") == F.col("_plan"))
                .join(gone.select(F.col("patient_id").alias("_gone")), F.col("_payer") == F.col("_gone"), "left_anti"))
    owned = {"plans": tables["treatment_plans"].select("patient_id"), "payments": tables["payments"].select("patient_id"),
             "tooth_changes": tables["tooth_changes"].select("patient_id"), "prescriptions": tables["prescriptions"].select("patient_id"),
             "payments_unlinked": unlinked.select(F.col("_owner").alias("patient_id")),
             "appointments_detached": tables["appointments"].select("patient_id")}
    each = reduce(DataFrame.union, [df.select("patient_id", F.lit(name).alias("kind")) for name, df in owned.items()])
    counts = each.groupBy("patient_id").agg(*(F.count_if(F.col("kind") == name).alias(name) for name in owned))
    return gone.join(counts, "patient_id", "left").select("patient_id", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in owned))


MERGED_TABLES = ["treatment_plans", "payments", "payment_entries", "appointments", "tooth_changes", "prescriptions"]


def merge_patients(tables: dict[str, DataFrame], pairs: DataFrame, out_dir: str) -> DataFrame:
    """Move everything recorded under a duplicate patient to the one kept, and take the duplicate off the register.

    ``pairs`` names each duplicate once (``patient_id``) with the patient kept (``kept_id``), who isn't a duplicate. ``tables`` holds the register and the
    tables of ``MERGED_TABLES``; all are written anew. Returns, per duplicate, how many rows moved in each table.
    """
    pairs = pairs.select(F.col("patient_id").alias("_from"), F.col("kept_id").alias("_to"))
    publish(tables["patients"].join(pairs, F.col("id") == F.col("_from"), "left_anti"), f"{out_dir}/patients")
    moved = []
    for name in MERGED_TABLES:
        df = tables[name]
        publish(df.join(pairs, df.patient_id == pairs._from, "left").select(
            *(F.coalesce("_to", c).alias(c) if c == "patient_id" else F.col(c) for c in df.columns)), f"{out_dir}/{name}")
        moved.append(df.groupBy("patient_id").agg(F.count("*").alias("n")).withColumn("kind", F.lit(name)))
    counts = reduce(DataFrame.union, moved).join(pairs, F.col("patient_id") == F.col("_from"), "left_semi")
    counts = counts.groupBy("patient_id").agg(*(F.sum(F.when(F.col("kind") == name, F.col("n"))).alias(name) for name in MERGED_TABLES))
    return pairs.join(counts, F.col("_from") == F.col("patient_id"), "left").select(
        F.col("_from").alias("patient_id"), F.col("_to").alias("kept_id"), *(F.coalesce(n, F.lit(0)).alias(n) for n in MERGED_TABLES))


# ----------------------------------------------------------------------------- plans

def delete_plans(plans: DataFrame, payments: DataFrame, plan_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the requested plans and every payment linked to them."""
    req = _ids(plan_ids, "id", "_rid")
    kept_plans = plans.join(req, plans.id == req._rid, "left_anti")
    kept_pays = payments.join(req, payments.treatment_plan_id == req._rid, "left_anti")
    return kept_plans, kept_pays


def deletion_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in after.items():
        a = df.agg(F.count(F.lit(1)).alias("rows_after"))
        b = before[name].agg(F.count(F.lit(1)).alias("_before"))
        rows.append(a.join(b, how="inner").select(F.lit(name).alias("table_name"), "rows_after",
                                                  (F.col("_before") - F.col("rows_after")).alias("rows_removed")))
    return reduce(DataFrame.unionByName, rows)


def create_plans(plans: DataFrame, payments: DataFrame, patients: DataFrame, batch: DataFrame,
                 now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create plans from a batch of forms and book each positive initial payment in cash.

    The batch has patient_id, description, total_cost_text, initial_payment_text,
    installments_count and submitted_at. Cost and initial payment are parsed as typed (commas
    and Arabic-Indic digits allowed; blank or junk is 0); a plan needs an existing patient and a
    description. Returns (new plans rows, new payments rows, rejects).
    """
    def parse(c: str) -> Column:
        cleaned = amount_text_clean(F.col(c))
        return F.when(cleaned.rlike(AMOUNT_PATTERN), cleaned.try_cast(MONEY).cast("double")).otherwise(F.lit(0.0))

    pids = _ids(patients, "id", "_pid")
    rows = batch.join(pids, batch.patient_id == pids._pid, "left")
    reason = (F.when(F.col("_pid").isNull(), F.lit("unknown_patient"))
              .when(F.trim(F.coalesce("description", F.lit(""))) == "", F.lit("missing_description")))
    rows = rows.withColumn("reason", reason)
    rejects = rows.filter(F.col("reason").isNotNull()).select("patient_id", "description", "submitted_at", "reason")
    ok = rows.filter(F.col("reason").isNull()).withColumn("total_cost", parse("total_cost_text")).withColumn(
        "initial_payment", parse("initial_payment_text"))
    first_plan = plans.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    numbered = global_position(ok, [F.col("submitted_at").asc(), F.col("patient_id").asc(),
                                    F.col("description").asc()], "_seq").join(first_plan, how="inner")
    new_plans = numbered.select(
        (F.col("_m") + F.col("_seq")).alias("id"), "patient_id", F.trim("description").alias("description"),
        "total_cost", "initial_payment", F.coalesce("installments_count", F.lit(1)).cast("int").alias("installments_count"),
        F.col("initial_payment").alias("amount_paid"), F.lit("active").alias("status"),
        ntz(now).cast("timestamp_ntz").alias("created_at"))
    first_pay = payments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_p"))
    paid = new_plans.filter(F.col("initial_payment") > 0)
    paid = global_position(paid, [F.col("id").asc()], "_seq").join(first_pay, how="inner")
    new_pays = paid.select(
        (F.col("_p") + F.col("_seq")).alias("id"), "patient_id", F.col("id").alias("treatment_plan_id"),
        F.col("initial_payment").alias("amount"), F.lit(now.date().isoformat()).alias("payment_date"),
        F.lit("cash").alias("payment_method"), F.lit("initial payment").alias("notes"),
        ntz(now).cast("timestamp_ntz").alias("created_at"))
    return new_plans, new_pays, rejects


# ----------------------------------------------------------------------------- appointments

APPOINTMENT_OPS = ["insert", "update", "status", "soft_delete", "restore", "delete"]
_VISIT_FIELDS = ["patient_id", "appointment_date", "appointment_time", "duration_minutes", "notes", "guest_name",
                 "guest_phone"]


def _last(ops: list[str], value):
    """Value carried by the latest change whose op is one of ``ops`` (per id, by changed_at)."""
    hit = F.col("op").isin(*ops)
    return F.max_by(F.when(hit, value), F.when(hit, F.col("changed_at")))


def apply_appointment_changes(appointments: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply inserts, edits, status changes, soft deletes, restores and hard deletes in order.

    ``changes`` has op, id, changed_at and the appointment fields. Applying the changes of an id
    one after another is the same as taking, for each group of fields, the value of the last
    change that sets it: profile fields (insert, update), status (insert, update, status), the
    deletion mark (insert, soft_delete, restore). A hard delete discards the row and every
    earlier change; a later insert starts it again, and changes to a row that does not exist do
    nothing. Per id this is a partial aggregation, so many changes to one id are not collected.
    """
    deleted = changes.filter(F.col("op") == "delete").groupBy(F.col("id").alias("_did")).agg(
        F.max("changed_at").alias("_del_at"))
    after = changes.join(deleted, changes.id == deleted._did, "left").filter(
        F.col("_del_at").isNull() | (F.col("changed_at") > F.col("_del_at")))
    per_id = after.groupBy(F.col("id").alias("_cid")).agg(
        F.max("_del_at").alias("_del_at"),
        F.max(F.when(F.col("op") == "insert", F.col("changed_at"))).alias("_ins_at"),
        _last(["insert", "update"], F.struct(*_VISIT_FIELDS)).alias("_profile"),
        _last(["insert", "update", "status"], F.col("status")).alias("_status"),
        _last(["insert", "soft_delete", "restore"], F.struct(
            F.when(F.col("op") == "soft_delete", F.lit(1)).otherwise(F.lit(0)).alias("is_deleted"),
            F.when(F.col("op") == "soft_delete", ntz(now)).cast("timestamp_ntz").alias("deleted_at"))).alias("_mark"))
    # Ids deleted in the batch without a later change still need their row removed.
    per_id = per_id.unionByName(
        deleted.join(per_id.select(F.col("_cid").alias("_k")), F.col("_did") == F.col("_k"), "left_anti").select(
            F.col("_did").alias("_cid"), "_del_at"), allowMissingColumns=True)
    rows = appointments.join(per_id, appointments.id == per_id._cid, "full_outer")
    kept_before = F.col("id").isNotNull() & F.col("_del_at").isNull()
    exists = kept_before | F.col("_ins_at").isNotNull()
    base_ok = kept_before & F.col("_ins_at").isNull()
    out = []
    for c in _columns("appointments"):
        if c == "id":
            v = F.coalesce(F.col("id"), F.col("_cid"))
        elif c in _VISIT_FIELDS:
            v = F.when(F.col("_profile").isNotNull(), F.col(f"_profile.{c}")).otherwise(
                F.when(base_ok, F.col(c)))
        elif c == "status":
            v = F.when(F.col("_status").isNotNull() | ~base_ok, F.col("_status")).otherwise(F.col(c))
        elif c in ("is_deleted", "deleted_at"):
            v = F.when(F.col("_mark").isNotNull(), F.col(f"_mark.{c}")).otherwise(F.when(base_ok, F.col(c)))
        else:
            v = F.when(base_ok, F.col(c))
        out.append(v.alias(c))
    return rows.filter(exists).select(*out)


# ----------------------------------------------------------------------------- prescriptions

def add_prescriptions(rx: DataFrame, batch: DataFrame, patients: DataFrame, now: dt.datetime) -> DataFrame:
    """New prescription rows for the batch entries whose patient is live (and non-zero).

    ``batch`` has patient_id, rx_number, patient_age, prescription_date, drug_names, dosages,
    frequencies and submitted_at; the drug list is stored as JSON text. Ids continue after the
    largest existing id, in submission order.
    """
    ok = with_live_patient(batch, patients)
    first = rx.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    numbered = global_position(ok, [F.col("submitted_at").asc(), F.col("patient_id").asc(), F.col("rx_number").asc()],
                               "_seq").join(first, how="inner")
    return numbered.select(
        (F.col("_m") + F.col("_seq")).alias("id"), "patient_id", F.col("rx_number").cast("int").alias("rx_number"),
        "patient_age", "prescription_date",
        drugs_json(F.col("drug_names"), F.col("dosages"), F.col("frequencies")).alias("drugs"),
        ntz(now).cast("timestamp_ntz").alias("created_at"))


# ----------------------------------------------------------------------------- settings and audit feed

def upsert_settings(settings: DataFrame, form: DataFrame) -> DataFrame:
    """Replace or add the form's keys. ``form`` has key, value and kind ('text' or 'flag');
    text is trimmed and a flag becomes '1' when ticked (true) and '0' otherwise."""
    new = form.select(F.col("key").alias("_k"),
                      F.when(F.col("kind") == "flag",
                             F.when(F.lower(F.trim(F.coalesce("value", F.lit("")))).isin("1", "on", "true"),
                                    F.lit("1")).otherwise(F.lit("0")))
                      .otherwise(text.ustrip(F.col("value"))).alias("_v"))
    kept = settings.join(new, settings.key == new._k, "left_anti")
    return kept.unionByName(new.select(F.col("_k").alias("key"), F.col("_v").alias("value")))


def seed_settings(existing: DataFrame, defaults: DataFrame) -> DataFrame:
    """Add default settings whose key is missing; existing keys keep their stored value."""
    missing = defaults.join(existing.select(F.col("key").alias("_k")), F.col("key") == F.col("_k"), "left_anti")
    return existing.select("key", "value").unionByName(missing.select("key", "value"))


def activity_rows(spark: SparkSession, rows: list[tuple], first_id: Column | None = None) -> DataFrame:
    """Audit records to append: (user_id, username, action, details, ip_address, created_at)."""
    df = spark.createDataFrame(rows, "user_id bigint, username string, action string, details string, "
                                     "ip_address string, created_at timestamp_ntz")
    return df.withColumn("id", F.lit(None).cast("bigint") if first_id is None else first_id).select(*ACTIVITY_COLUMNS)


def append_new_activity(spark: SparkSession, batch: DataFrame, audit_dir: str,
                        partition_by: list[str] | None = None) -> int:
    """Append the batch records whose id the audit table does not hold yet, each id once.

    Only new files are added to ``audit_dir``; the existing ones are never rewritten. Returns the
    number of records appended.
    """
    once = batch.dropDuplicates(["id"])
    if path_exists(spark, audit_dir):
        have = spark.read.parquet(audit_dir).select(F.col("id").alias("_id"))
        once = once.join(have, once.id == have._id, "left_anti")
    new = once.select(*ACTIVITY_COLUMNS)
    if partition_by:
        new = new.withColumn("day", F.to_date("created_at"))
    staged = publish(new, f"{audit_dir}-staging-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}")
    n = staged.count()
    append(staged, audit_dir, partition_by)
    return n


_CLEAN_REGISTRATIONS_SQL = """
  SELECT entry_id, submitted_at, gender,
         coalesce(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'), '') AS full_name,
         coalesce(regexp_replace(phone, '^\\s+|\\s+$', '', 'g'), '') AS phone,
         coalesce(regexp_replace(email, '^\\s+|\\s+$', '', 'g'), '') AS email,
         coalesce(regexp_replace(date_of_birth, '^\\s+|\\s+$', '', 'g'), '') AS date_of_birth,
         coalesce(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), '') AS address,
         coalesce(regexp_replace(notes, '^\\s+|\\s+$', '', 'g'), '') AS notes
  FROM (SELECT DISTINCT ON (entry_id) * FROM patient_entries ORDER BY entry_id) e
"""

PATIENT_ENTRY_REJECTS_SQL = f"""
SELECT entry_id, CASE WHEN full_name = '' THEN 'missing_name' ELSE 'missing_phone' END AS reason
FROM ({_CLEAN_REGISTRATIONS_SQL}) c WHERE full_name = '' OR phone = ''
"""

REGISTER_PATIENTS_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (ORDER BY submitted_at, entry_id) AS seq
  FROM ({_CLEAN_REGISTRATIONS_SQL}) c WHERE full_name <> '' AND phone <> ''
), free AS (
  SELECT n, row_number() OVER (ORDER BY n) AS seq
  FROM range(1, (SELECT coalesce(max(id), 0) FROM patients) + (SELECT count(*) FROM a) + 2) r(n)
  WHERE n NOT IN (SELECT id FROM patients)
)
SELECT a.entry_id, f.n AS patient_id, a.full_name, a.phone, a.email, a.date_of_birth,
       coalesce(a.gender, 'male') AS gender, a.address, a.notes, 0 AS is_deleted, a.submitted_at AS created_at
FROM a JOIN free f ON f.seq = a.seq
"""

PURGE_PATIENTS_CASCADE_SQL = """
WITH gone AS (SELECT id, full_name, phone FROM patients WHERE is_deleted = 1),
gone_plans AS (SELECT id FROM treatment_plans WHERE patient_id IN (SELECT id FROM gone))
SELECT 'patients' AS table_name, count(*) FILTER (WHERE is_deleted IS DISTINCT FROM 1) AS rows_after,
       count(*) FILTER (WHERE is_deleted = 1) AS rows_removed, 0 AS rows_changed FROM patients
UNION ALL
SELECT 'treatment_plans', count(*) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE patient_id IN (SELECT id FROM gone)), 0 FROM treatment_plans
UNION ALL
SELECT 'payments', count(*) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE patient_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone)
                          AND treatment_plan_id IN (SELECT id FROM gone_plans)) FROM payments
UNION ALL
SELECT 'appointments', count(*), 0, count(*) FILTER (WHERE patient_id IN (SELECT id FROM gone)) FROM appointments
UNION ALL
SELECT 'tooth_changes', count(*) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE patient_id IN (SELECT id FROM gone)), 0 FROM tooth_changes
UNION ALL
SELECT 'prescriptions', count(*) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE patient_id IN (SELECT id FROM gone)), 0 FROM prescriptions
"""
