"""Change-set jobs on small batches built here, against one-by-one application."""

import datetime as dt
import json

from pyspark.sql import functions as F

from chairside.plans import changes, postings
from chairside.plans.chart import classify_changes, latest_teeth

T0 = dt.datetime(2026, 12, 1, 9, 0)


def tables(spark):
    patients = spark.createDataFrame(
        [(1, "Insurer", "0700", 0), (2, "Sara", "0701", 0), (3, "Gone", "0702", 1)],
        "id bigint, full_name string, phone string, is_deleted int")
    plans = spark.createDataFrame(
        [(10, 1, 1000.0, 0.0, "active"), (11, 2, 500.0, 400.0, "active"), (12, 2, 300.0, 300.0, "completed"),
         (13, 3, 200.0, 0.0, "active"), (14, 1, 100.0, 0.0, "active")],
        "id bigint, patient_id bigint, total_cost double, amount_paid double, status string")
    payments = spark.createDataFrame([(500, 1, 10, 0.0)], "id bigint, patient_id bigint, treatment_plan_id bigint, amount double")
    return patients, plans, payments


ENTRY_SCHEMA = ("entry_id bigint, patient_id bigint, treatment_plan_id bigint, amount_text string, "
                "payment_date string, payment_method string, notes string, submitted_at timestamp_ntz")


def entries(spark):
    # Typed amounts as a browser would send them; made up for the test.
    rows = [
        (1, 1, 10, "600", "2026-12-01", "cash", None, T0),
        (2, 1, 10, "600", "2026-12-01", "cash", None, T0 + dt.timedelta(minutes=1)),  # completes plan 10
        (3, 1, 10, "-300", "2026-12-01", "cash", "refund", T0 + dt.timedelta(days=1)),  # never reverts it
        (3, 1, 10, "-300", "2026-12-01", "cash", "refund", T0 + dt.timedelta(days=1)),  # browser retry
        (4, 2, 11, "100", "2026-12-02", "card", None, T0),  # exact completion
        (5, 2, 12, "50", "2026-12-02", "card", None, T0),  # already completed plan
        (6, 2, None, "1,000", "2026-12-02", "cash", None, T0),  # unlinked, accepted
        (7, 2, 99, "10", "2026-12-02", "cash", None, T0),  # unknown plan
        (8, None, 10, "10", "2026-12-02", "cash", None, T0),  # missing patient
        (9, 2, 11, "  ", "2026-12-02", "cash", None, T0),  # missing amount
        (10, 2, 11, "12abc", "2026-12-02", "cash", None, T0),  # bad amount
        (11, 77, 11, "10", "2026-12-02", "cash", None, T0),  # unknown patient
        (12, 3, 13, "٢٠٠", "2026-12-02", "cash", None, T0),  # Arabic-Indic digits, deleted patient exists
        (13, 1, 14, "-50", "2026-12-03", "cash", None, T0),  # a negative first
        (14, 1, 14, "150", "2026-12-04", "cash", None, T0 + dt.timedelta(days=3)),
        (15, 2, 11, "0", "2026-12-05", "cash", None, T0 + dt.timedelta(days=9)),
    ]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def one_by_one(plan_rows, accepted):
    state = {p[0]: [p[3], p[4], 0] for p in plan_rows}
    for e in sorted(accepted, key=lambda e: (e[7], e[0])):
        if e[2] is None:
            continue
        s = state[e[2]]
        s[0] += float(e[3].replace(",", "").translate(str.maketrans("٠١٢٣٤٥٦٧٨٩", "0123456789")))
        s[2] += 1
        if s[0] >= next(p[2] for p in plan_rows if p[0] == e[2]):
            s[1] = "completed"
    return {k: tuple(v) for k, v in state.items() if v[2] > 0}


def test_posting_rejects_and_balances(spark, scratch):
    patients, plans, payments = tables(spark)
    result = postings.post_entries(spark, entries(spark), plans, patients, payments, scratch, "r1")
    rejects = {r.entry_id: r.reason for r in result.rejects.collect()}
    assert rejects == {7: "unknown_plan", 8: "missing_patient", 9: "missing_amount", 10: "bad_amount",
                       11: "unknown_patient"}
    accepted = {r[0]: r for r in entries(spark).collect() if r[0] not in rejects}.values()
    got = {r.plan_id: (r.amount_paid, r.status, r.posted_entries) for r in result.plans.collect()}
    assert got == one_by_one([tuple(r) for r in plans.collect()], accepted)
    assert got[10][1] == "completed" and got[11] == (500.0, "completed", 2) and got[14][1] == "completed"
    ids = [r.id for r in result.payments.collect()]
    assert len(ids) == len(set(ids)) == 10 and min(ids) > 500


def test_posting_rerun_posts_nothing_twice(spark, scratch):
    patients, plans, payments = tables(spark)
    postings.post_entries(spark, entries(spark), plans, patients, payments, scratch, "r1")
    again = postings.post_entries(spark, entries(spark), plans, patients, payments, scratch, "r2")
    assert again.payments.count() == 0 and again.plans.count() == 0
    assert spark.read.parquet(f"{scratch}/posted").count() == 10


REG_SCHEMA = ("entry_id bigint, full_name string, phone string, email string, date_of_birth string, gender string, "
              "address string, notes string, submitted_at timestamp_ntz")


def test_registration_gets_smallest_free_ids_in_arrival_order(spark):
    patients = spark.createDataFrame([(2, 0), (3, 1), (5, 0)], "id bigint, is_deleted int")
    # Registration forms made up for the test.
    rows = [(1, " Ali ", "0700", None, "30", None, None, None, T0 + dt.timedelta(minutes=2)),
            (2, "  ", "0701", None, None, "female", None, None, T0),
            (3, "Mona", " 0702 ", "m@x", None, "female", None, None, T0),
            (3, "Mona", " 0702 ", "m@x", None, "female", None, None, T0),
            (4, "Omar", None, None, None, None, None, None, T0),
            (5, "Huda", "0703", None, None, None, None, None, T0 + dt.timedelta(minutes=1)),
            (6, "Zaid", "0704", None, None, None, None, None, T0 + dt.timedelta(minutes=3))]
    cleaned = changes.clean_registrations(spark.createDataFrame(rows, REG_SCHEMA))
    got = {r.entry_id: (r.patient_id, r.full_name, r.phone, r.gender) for r in changes.register(patients, cleaned).collect()}
    assert got == {3: (1, "Mona", "0702", "female"), 5: (4, "Huda", "0703", "male"), 1: (6, "Ali", "0700", "male"),
                   6: (7, "Zaid", "0704", "male")}
    assert {r.entry_id: r.reason for r in changes.registration_rejects(cleaned).collect()} == {
        2: "missing_name", 4: "missing_phone"}


def test_purge_cascade(spark):
    patients = spark.createDataFrame([(1, "Live", "01", 0), (2, "Gone", "02", 1)],
                                     "id bigint, full_name string, phone string, is_deleted int")
    plans = spark.createDataFrame([(10, 1), (20, 2)], "id bigint, patient_id bigint")
    pays = spark.createDataFrame([(100, 1, 20), (101, 2, 20), (102, 1, 10), (103, 9, None)],
                                 "id bigint, patient_id bigint, treatment_plan_id bigint")
    appts = spark.createDataFrame(
        [(1000, 2, " ", None), (1001, 2, "Guest", "05"), (1002, 9, None, None), (1003, None, "", "")],
        "id bigint, patient_id bigint, guest_name string, guest_phone string")
    for c, v in [("appointment_date", None), ("appointment_time", None), ("duration_minutes", None),
                 ("status", None), ("notes", None), ("is_deleted", 0), ("deleted_at", None)]:
        appts = appts.withColumn(c, F.lit(v))
    teeth = spark.createDataFrame([(1, "11"), (2, "12")], "patient_id bigint, tooth_num string")
    rx = spark.createDataFrame([(1, 2), (2, 1)], "id bigint, patient_id bigint")
    out = changes.purge_patients({"patients": patients, "treatment_plans": plans, "payments": pays,
                                  "appointments": appts.select(*changes._columns("appointments")),
                                  "tooth_changes": teeth, "prescriptions": rx})
    assert [r.id for r in out["patients"][0].collect()] == [1]
    assert sorted(r.id for r in out["treatment_plans"][0].collect()) == [10]
    assert sorted((r.id, r.treatment_plan_id) for r in out["payments"][0].collect()) == [
        (100, None), (102, 10), (103, None)]
    a = {r.id: (r.patient_id, r.guest_name, r.guest_phone) for r in out["appointments"][0].collect()}
    assert a == {1000: (None, "Gone", "02"), 1001: (None, "Guest", "05"), 1002: (9, None, None), 1003: (None, "", "")}
    assert [r.patient_id for r in out["tooth_changes"][0].collect()] == [1]


def test_tooth_upserts(spark):
    patients = spark.createDataFrame([(1,), (2,)], "id bigint")
    rows = [(1, "11", "filling", " a ", T0), (1, " 11", "crown", None, T0 + dt.timedelta(hours=1)),
            (1, "11", "Crown", "x", T0 + dt.timedelta(hours=2)),  # unknown status never overwrites
            (1, "", "crown", None, T0), (1, "12", "implant", "b", T0), (1, "12", "extracted", "c", T0),
            (2, "١١", "healthy", None, T0), (3, "11", "crown", None, T0), (1, "12", "implant", "b", T0)]
    changes_df = spark.createDataFrame(rows, "patient_id bigint, tooth_num string, status string, notes string, "
                                             "updated_at timestamp_ntz")
    classified = classify_changes(changes_df, patients)
    got = {(r.patient_id, r.tooth_num): (r.status, r.notes) for r in latest_teeth(classified).collect()}
    assert got == {(1, "11"): ("crown", ""), (1, "12"): ("implant", "b"), (2, "١١"): ("healthy", "")}
    reasons = sorted(r.reason for r in classified.filter("reason is not null").collect())
    assert reasons == ["blank_tooth", "unknown_patient", "unknown_status"]


def test_settings_upsert_and_seed(spark):
    settings = spark.createDataFrame([("a", "1"), ("notify_x", "on"), ("b", None)], "key string, value string")
    form = spark.createDataFrame([("a", " 2 ", "text"), ("notify_x", None, "flag"), ("c", "v", "text"),
                                  ("notify_y", "1", "flag")], "key string, value string, kind string")
    got = dict(changes.upsert_settings(settings, form).collect())
    assert got == {"a": "2", "notify_x": "0", "b": None, "c": "v", "notify_y": "1"}
    seeded = dict(changes.seed_settings(settings, spark.createDataFrame([("b", "x"), ("d", "")], "key string, value string")).collect())
    assert seeded == {"a": "1", "notify_x": "on", "b": None, "d": ""}


def test_audit_append_skips_ids_already_present(spark, scratch):
    cols = "id bigint, user_id bigint, username string, action string, details string, ip_address string, created_at timestamp_ntz"
    first = spark.createDataFrame([(1, 1, "a", "login", None, None, T0)], cols)
    first.write.parquet(f"{scratch}/audit")
    batch = spark.createDataFrame([(1, 1, "a", "login", None, None, T0), (2, 1, "a", "x", None, None, T0),
                                   (2, 1, "a", "x", None, None, T0)], cols)
    assert changes.append_new_activity(spark, batch, f"{scratch}/audit") == 1
    assert changes.append_new_activity(spark, batch, f"{scratch}/audit") == 0
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/audit").collect()) == [1, 2]


def test_appointment_changes_apply_in_order(spark):
    cols = ("id bigint, patient_id bigint, appointment_date string, appointment_time string, duration_minutes int, "
            "status string, notes string, guest_name string, guest_phone string, is_deleted int, "
            "deleted_at timestamp_ntz")
    appts = spark.createDataFrame([
        (1, 5, "2027-01-02", "09:00", 30, "scheduled", None, None, None, 0, None),
        (2, 5, "2027-01-03", "10:00", 30, "scheduled", None, None, None, 0, None),
        (3, 6, "2027-01-04", "11:00", 30, "scheduled", None, None, None, 1, T0),
        (4, 6, "2027-01-05", "12:00", 30, "scheduled", "keep", None, None, 0, None)], cols)
    t = [T0 + dt.timedelta(minutes=i) for i in range(10)]
    ch = [("status", 1, t[0], None, None, None, None, "cancelled", None, None, None),
          ("soft_delete", 1, t[1], None, None, None, None, None, None, None, None),
          ("delete", 2, t[0], None, None, None, None, None, None, None, None),
          ("insert", 2, t[1], 7, "2027-02-01", "08:00", 15, "scheduled", "again", None, None),
          ("restore", 3, t[0], None, None, None, None, None, None, None, None),
          ("update", 9, t[0], 7, "2027-02-01", "08:00", 15, "scheduled", None, None, None),
          ("insert", 10, t[0], None, "2027-02-02", "13:00", 20, "scheduled", None, "Walk-in", "07"),
          ("status", 10, t[1], None, None, None, None, "completed", None, None, None),
          ("delete", 4, t[2], None, None, None, None, None, None, None, None)]
    changes_df = spark.createDataFrame(ch, "op string, id bigint, changed_at timestamp_ntz, patient_id bigint, "
                                           "appointment_date string, appointment_time string, duration_minutes int, "
                                           "status string, notes string, guest_name string, guest_phone string")
    now = dt.datetime(2026, 12, 31, 12)
    got = {r.id: r for r in changes.apply_appointment_changes(appts, changes_df, now).collect()}
    assert sorted(got) == [1, 2, 3, 10]
    assert (got[1].status, got[1].is_deleted, got[1].deleted_at) == ("cancelled", 1, now)
    assert (got[2].patient_id, got[2].notes, got[2].is_deleted) == (7, "again", 0)
    assert (got[3].is_deleted, got[3].deleted_at, got[3].appointment_time) == (0, None, "11:00")
    assert (got[10].status, got[10].guest_name, got[10].is_deleted) == ("completed", "Walk-in", 0)


def test_registration_rerun_adds_nobody_twice(spark, sf0001, scratch):
    first = changes.register_patients(spark, sf0001, f"{scratch}/state")
    n = first.count()
    assert n > 0 and first.select("patient_id").distinct().count() == n
    again = changes.register_patients(spark, sf0001, f"{scratch}/state")
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch}/state/registered").count() == n


def test_posting_in_two_runs_equals_one_run(spark, scratch):
    patients, plans, payments = tables(spark)
    all_entries = entries(spark)
    late = all_entries.filter(F.col("entry_id").isin(2, 4, 14))  # arrive in the second run
    first = all_entries.join(late.select("entry_id"), "entry_id", "left_anti")
    postings.post_entries(spark, first, plans, patients, payments, f"{scratch}/two", "r1")
    second = postings.post_entries(spark, all_entries, plans, patients, payments, f"{scratch}/two", "r2")
    once = postings.post_entries(spark, all_entries, plans, patients, payments, f"{scratch}/one", "r1")
    final_two = {r.id: (r.amount_paid, r.status) for r in spark.read.parquet(second.plans_snapshot).collect()}
    final_one = {r.id: (r.amount_paid, r.status) for r in spark.read.parquet(once.plans_snapshot).collect()}
    assert final_two == final_one
    assert {r.plan_id for r in second.plans.collect()} == {10, 11, 14}


def test_posting_random_batches_equal_one_by_one(spark, scratch):
    import random
    rnd = random.Random(2027)
    patients, plans, payments = tables(spark)
    plan_rows = [tuple(r) for r in plans.collect()]
    owner = {p[0]: p[1] for p in plan_rows}
    for trial in range(3):
        rows = []
        for i in range(1, 41):
            plan = rnd.choice([10, 11, 12, 14, None])
            pid = owner.get(plan, 2) if plan is not None else 2
            amount = str(rnd.choice([-150, -20, 0, 15, 40, 75, 200, 330]))
            at = T0 + dt.timedelta(days=rnd.randint(0, 3), minutes=rnd.randint(0, 5))
            rows.append((i, pid, plan, amount, "2026-12-01", "cash", None, at))
        batch = spark.createDataFrame(rows, ENTRY_SCHEMA)
        got = postings.post_entries(spark, batch, plans, patients, payments, f"{scratch}/t{trial}", "r")
        result = {r.plan_id: (r.amount_paid, r.status, r.posted_entries) for r in got.plans.collect()}
        assert result == one_by_one(plan_rows, rows), trial


def test_appointment_changes_random_equal_sequential(spark):
    import random
    rnd = random.Random(7)
    cols = ("id bigint, patient_id bigint, appointment_date string, appointment_time string, duration_minutes int, "
            "status string, notes string, guest_name string, guest_phone string, is_deleted int, "
            "deleted_at timestamp_ntz")
    fields = ["patient_id", "appointment_date", "appointment_time", "duration_minutes", "status", "notes",
              "guest_name", "guest_phone"]
    now = dt.datetime(2026, 12, 31, 12)
    for trial in range(3):
        base = {i: dict(zip(["id"] + fields + ["is_deleted", "deleted_at"],
                            [i, i, "2027-01-0%d" % i, "09:00", 30, "scheduled", None, None, None, i % 2,
                             T0 if i % 2 else None])) for i in range(1, 5)}
        changes_rows = []
        for n in range(25):
            op = rnd.choice(["insert", "update", "status", "soft_delete", "restore", "delete"])
            vals = [rnd.randint(1, 9), "2027-02-%02d" % rnd.randint(1, 28), "10:%02d" % rnd.randint(0, 59),
                    rnd.choice([15, 30]), rnd.choice(["scheduled", "completed", "cancelled"]), f"n{n}", None, None]
            changes_rows.append((op, rnd.randint(1, 7), T0 + dt.timedelta(minutes=n), *vals))
        state = {k: dict(v) for k, v in base.items()}
        for op, i, _, *vals in changes_rows:
            new = dict(zip(fields, vals))
            if op == "insert":
                state[i] = {"id": i, **new, "is_deleted": 0, "deleted_at": None} if i not in state else {
                    **state[i], **new, "is_deleted": 0, "deleted_at": None}
            elif i not in state:
                continue
            elif op == "update":
                state[i].update(new)
            elif op == "status":
                state[i]["status"] = new["status"]
            elif op == "soft_delete":
                state[i].update(is_deleted=1, deleted_at=now)
            elif op == "restore":
                state[i].update(is_deleted=0, deleted_at=None)
            elif op == "delete":
                del state[i]
        appts = spark.createDataFrame([tuple(v[c] for c in ["id"] + fields + ["is_deleted", "deleted_at"])
                                       for v in base.values()], cols)
        ch = spark.createDataFrame(changes_rows, "op string, id bigint, changed_at timestamp_ntz, patient_id bigint, "
                                                 "appointment_date string, appointment_time string, "
                                                 "duration_minutes int, status string, notes string, "
                                                 "guest_name string, guest_phone string")
        got = {r.id: r.asDict() for r in changes.apply_appointment_changes(appts, ch, now).collect()}
        assert got == state, trial


def test_prescriptions_store_their_drugs_as_json(spark):
    rx = spark.createDataFrame([(7,)], "id bigint")
    batch = spark.createDataFrame(
        [(2, 1, "35", "2026-12-01", ["Amoxicillin \"500\"", "باراسيتامول"], ["1", ""], ["3x", "2x"], T0),
         (1, 2, "", "", [], [], [], T0 + dt.timedelta(hours=1)), (3, 1, "", "", ["Ibuprofen"], ["1"], ["1x"], T0)],
        "patient_id bigint, rx_number int, patient_age string, prescription_date string, drug_names array<string>, "
        "dosages array<string>, frequencies array<string>, submitted_at timestamp_ntz")
    added = changes.add_prescriptions(rx, batch, tables(spark)[0], T0).orderBy("id").collect()
    assert [(r.id, r.patient_id, json.loads(r.drugs)) for r in added] == [
        (8, 2, [{"name": "Amoxicillin \"500\"", "dosage": "1", "frequency": "3x"},
                {"name": "باراسيتامول", "dosage": "", "frequency": "2x"}]), (9, 1, [])]
