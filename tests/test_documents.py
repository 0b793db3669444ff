"""Jobs without a SQL statement of their result: exact round trips and brute-force counts."""

import json
import math
import os

import duckdb

from chairside.plans import dossier, registry, reports, visits
from chairside.plans.admin import settings_map


def table(data_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')").df()


def test_patient_documents_round_trip(spark, sf001):
    docs = {r.patient_id: json.loads(r.doc) for r in registry.patient_json_documents(spark, sf001).collect()}
    p = table(sf001, "patients")
    live = p[p.is_deleted == 0]
    assert set(docs) == set(int(i) for i in live.id)
    keys = ["id", "full_name", "phone", "email", "date_of_birth", "gender", "address", "notes", "is_deleted",
            "deleted_at", "created_at"]
    for row in live.itertuples(index=False):
        doc = docs[int(row.id)]
        assert list(doc) == keys
        for k in keys:
            v = getattr(row, k)
            if k in ("deleted_at", "created_at"):
                v = None if v is None or (isinstance(v, float) and math.isnan(v)) or str(v) == "NaT" \
                    else v.strftime("%Y-%m-%d %H:%M:%S")
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif hasattr(v, "item"):
                v = v.item()
            assert doc[k] == v, (row.id, k)


def test_settings_map_holds_every_key(spark, sf001):
    got = settings_map(spark, sf001).first()["settings"]
    s = table(sf001, "clinic_settings")
    assert got == {k: (None if v is None else v) for k, v in zip(s.key, s.value)}


def test_dossier_pages_hold_every_payment_once(spark, sf001):
    rows = dossier.patient_dossier(spark, sf001, page_size=50).collect()
    pays = duckdb.connect().execute(
        f"SELECT patient_id, count(*) AS n FROM read_parquet('{sf001}/payments.parquet') "
        f"WHERE patient_id IN (SELECT id FROM read_parquet('{sf001}/patients.parquet')) GROUP BY 1").fetchall()
    expect = dict(pays)
    seen = {}
    for r in rows:
        nums = [p.payment_num for p in r.payments]
        assert len(nums) <= 50
        assert nums == sorted(nums)
        seen.setdefault(r.patient_id, []).extend(nums)
        assert r.pages == max(1, math.ceil(r.payment_count / 50))
        if r.page == 1:
            assert r.profile is not None
    for pid, n in expect.items():
        assert sorted(seen[pid]) == list(range(1, n + 1)), pid
    assert max(len(v) for v in seen.values()) > 50  # the busiest patient spans several pages


def test_reports_page_equals_its_parts(spark, sf001):
    page = dossier.reports_page(spark, sf001).first()
    header = reports.report_header(spark, sf001).first()
    assert page.total_income == header.total_income and page.total_patients == header.total_patients
    assert [r.patient_id for r in page.top_payers] == [r.patient_id for r in reports.top_payers(spark, sf001).collect()]
    assert [(w.dow, w.cnt) for w in page.weekdays] == sorted(
        (r.dow, r.cnt) for r in visits.busy_weekdays(spark, sf001).collect())
    assert page.completion.pct == visits.completion_rate(spark, sf001).first().pct


def test_dossier_pages_every_list(spark, sf001):
    rows = dossier.patient_dossier(spark, sf001, page_size=2).collect()
    plans, rx = {}, {}
    for r in rows:
        assert len(r.plans) <= 2 and len(r.prescriptions) <= 2 and len(r.payments) <= 2 and len(r.tooth_map) <= 2
        plans.setdefault(r.patient_id, []).extend(p.plan_id for p in r.plans)
        rx.setdefault(r.patient_id, []).extend(p.prescription_id for p in r.prescriptions)
    con = duckdb.connect()
    expect_plans = con.execute(
        f"SELECT patient_id, list(id ORDER BY created_at DESC, id DESC) FROM read_parquet('{sf001}/treatment_plans.parquet') "
        f"WHERE patient_id IN (SELECT id FROM read_parquet('{sf001}/patients.parquet')) GROUP BY 1").fetchall()
    for pid, ids in expect_plans:
        assert plans[pid] == list(ids), pid
    assert max(len(v) for v in plans.values()) > 2
    expect_rx = con.execute(
        f"SELECT patient_id, count(*) FROM read_parquet('{sf001}/prescriptions.parquet') "
        f"WHERE patient_id IN (SELECT id FROM read_parquet('{sf001}/patients.parquet')) GROUP BY 1").fetchall()
    for pid, n in expect_rx:
        assert len(rx[pid]) == len(set(rx[pid])) == n


def test_top_payers_edge_rows(spark, scratch):
    import datetime as dt
    # Made-up patients and payments covering ties, refunds, zero totals and a missing patient.
    patients = spark.createDataFrame(
        [(i, f"P{i}", "07", 1 if i == 5 else 0, dt.datetime(2024, 1, 1)) for i in range(1, 7)],
        "id bigint, full_name string, phone string, is_deleted int, created_at timestamp_ntz")
    payments = spark.createDataFrame(
        [(i, p, a, dt.datetime(2024, 1, 1)) for i, p, a in
         [(1, 2, 100.0), (2, 1, 60.0), (3, 1, 40.0), (4, 3, -50.0), (5, 9, 1000.0), (6, 4, 0.0), (7, 5, 0.25)]],
        "id bigint, patient_id bigint, amount double, created_at timestamp_ntz")
    patients.write.parquet(f"{scratch}/patients.parquet")
    payments.write.parquet(f"{scratch}/payments.parquet")
    got = [(r["rank"], r.patient_id, r.total_paid) for r in reports.top_payers(spark, scratch).orderBy("rank").collect()]
    assert got == [(1, 1, 100.0), (2, 2, 100.0), (3, 5, 0.25)]
    assert [r.patient_id for r in reports.top_payers(spark, scratch, k=1).collect()] == [1]
