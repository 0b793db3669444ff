"""Operators against brute-force versions on small tables built here."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chairside.operators.arrears import overdue
from chairside.operators.gaps import first_free_ids
from chairside.operators.numbering import global_position, number_within
from chairside.operators.running import running_peak

PLAN_SCHEMA = ("id bigint, patient_id bigint, description string, total_cost double, initial_payment double, "
               "installments_count int, amount_paid double, status string, created_at timestamp_ntz")


def brute_overdue(total, init, n, paid, created, as_of, cycle=30, grace=20):
    """The instalment walk: one loop over instalments per plan."""
    if n is None or n <= 0 or total - paid <= 0:
        return None
    i0 = init or 0.0
    monthly = (total - i0) / n
    if monthly <= 0:
        return None
    due = sum(1 for k in range(1, n + 1) if created + dt.timedelta(days=cycle * k + grace) <= as_of)
    if due == 0:
        return None
    over = i0 + due * monthly - paid
    if over < 0.5:
        return None
    nxt = None
    for k in range(due + 1, n + 2):
        if created + dt.timedelta(days=cycle * k) >= as_of:
            nxt = created + dt.timedelta(days=cycle * k)
            break
    d = (as_of - created).days
    return due, round(over, 6), d - cycle * due, nxt


def test_overdue_edge_rows(spark):
    as_of = dt.date(2026, 12, 24)
    c = dt.datetime(2026, 1, 1)
    rows = [
        (1, 1, "count 0", 1000.0, 0.0, 0, 0.0, "active", c),
        (2, 1, "negative count", 1000.0, 0.0, -2, 0.0, "active", c),
        (3, 1, "fully paid", 1000.0, 100.0, 10, 1000.0, "active", c),
        (4, 1, "overpaid", 1000.0, 100.0, 10, 1200.0, "active", c),
        (5, 1, "null initial", 1000.0, None, 10, 0.0, "active", c),
        (6, 1, "initial = cost", 1000.0, 1000.0, 10, 500.0, "active", c),
        (7, 1, "day 49", 300.0, 0.0, 3, 0.0, "active", dt.datetime.combine(as_of - dt.timedelta(days=49), dt.time())),
        (8, 1, "day 50", 300.0, 0.0, 3, 0.0, "active", dt.datetime.combine(as_of - dt.timedelta(days=50), dt.time(9))),
        (9, 1, "day 51", 300.0, 0.0, 3, 0.0, "active", dt.datetime.combine(as_of - dt.timedelta(days=51), dt.time())),
        (10, 1, "short 0.49", 300.0, 0.0, 3, 99.51, "active", dt.datetime(2026, 11, 4)),
        (11, 1, "short 0.50", 300.0, 0.0, 3, 99.5, "active", dt.datetime(2026, 11, 4)),
        (12, 1, "past last", 300.0, 0.0, 3, 0.0, "active", dt.datetime(2025, 1, 1)),
        (13, 1, "Active capital", 300.0, 0.0, 3, 0.0, "Active", dt.datetime(2025, 1, 1)),
        (14, 2, "no patient", 300.0, 0.0, 3, 0.0, "active", dt.datetime(2025, 1, 1)),
    ] + [(100 + late, 1, f"late {late}", 300.0, 0.0, 12 if late < 50 else 1, 0.0, "active",
          dt.datetime.combine(as_of - dt.timedelta(days=30 + late), dt.time())) for late in (29, 30, 59, 60)]
    # Lateness of 50 days or more only occurs once the last instalment is due, hence one instalment.
    plans = spark.createDataFrame(rows, PLAN_SCHEMA)
    patients = spark.createDataFrame([(1, "A", "07")], "id bigint, full_name string, phone string")
    got = {r.plan_id: (r.overdue_months, round(r.overdue_amount, 6), r.days_late, r.next_due, r.severity)
           for r in overdue(plans, patients, as_of).collect()}
    expect = {}
    for r in rows:
        if r[1] != 1 or r[7] != "active":
            continue
        b = brute_overdue(r[3], r[4], r[5], r[6], r[8].date(), as_of)
        if b:
            sev = "high" if b[2] >= 60 else "mid" if b[2] >= 30 else "low"
            expect[r[0]] = (*b, sev)
    assert got == expect
    assert 7 not in got and 8 in got and 10 not in got and 11 in got and 13 not in got and 14 not in got
    assert got[129][2] == 29 and got[130][4] == "mid" and got[159][4] == "mid" and got[160][4] == "high"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 24), st.integers(-40, 800), st.integers(0, 100)), min_size=1, max_size=40))
def test_overdue_closed_form_equals_instalment_walk(spark, cases):
    as_of = dt.date(2026, 12, 24)
    rows = []
    for i, (n, d, paid_pct) in enumerate(cases):
        created = dt.datetime.combine(as_of - dt.timedelta(days=d), dt.time(10))
        rows.append((i, 1, "p", 1000.0, 100.0, n, 1000.0 * paid_pct / 100, "active", created))
    plans = spark.createDataFrame(rows, PLAN_SCHEMA)
    patients = spark.createDataFrame([(1, "A", "07")], "id bigint, full_name string, phone string")
    got = {r.plan_id: (r.overdue_months, round(r.overdue_amount, 6), r.days_late, r.next_due)
           for r in overdue(plans, patients, as_of).collect()}
    expect = {r[0]: b for r in rows if (b := brute_overdue(r[3], r[4], r[5], r[6], r[8].date(), as_of))}
    assert got == expect


def free_ids_brute(ids, m):
    used = set(i for i in ids if i > 0)
    out, k = [], 1
    while len(out) < m:
        if k not in used:
            out.append(k)
        k += 1
    return out


@pytest.mark.parametrize("ids,m", [([], 5), ([1, 2, 3], 4), ([2, 3, 4], 3), ([1, 2, 4, 7, 8, 10], 5),
                                   ([1, 3, 5], 10), ([5, 5, 1, -3, 0], 4), (list(range(1, 10001)), 3),
                                   ([2, 3, 200_000], 4), ([*range(1, 65_537), 65_538, 300_000], 3)])
def test_first_free_ids_edges(spark, ids, m):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r.free_id for r in first_free_ids(df, "id", m).orderBy("rank").collect()]
    assert got == free_ids_brute(ids, m)


@settings(max_examples=10, deadline=None)
@given(st.sets(st.integers(1, 300), max_size=120), st.integers(1, 9000))
def test_first_free_ids_random(spark, ids, m):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = first_free_ids(df, "id", m).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, m + 1))
    assert [r.free_id for r in got] == free_ids_brute(ids, m)


def test_number_within_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [(i, 1 if i % 3 else rnd.randint(2, 40), rnd.choice(["2024-01-0" + str(d) for d in range(1, 10)] + ["", "x"]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, patient_id bigint, payment_date string")
    got = {r.id: r.n for r in number_within(df, ["patient_id"], "payment_date", [F.col("id")], "n").collect()}
    expect = {}
    for p in set(r[1] for r in rows):
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: (r[2], r[0]))
        expect.update({r[0]: i + 1 for i, r in enumerate(mine)})
    assert got == expect


def test_global_position_is_a_total_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", "c", ""]), rnd.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, k string, v int").repartition(7)
    got = {r.id: r.pos for r in global_position(df, [F.col("k").desc(), F.col("v").asc(), F.col("id").desc()],
                                                "pos").collect()}
    ordered = sorted(rows, key=lambda r: (-ord(r[1][0]) if r[1] else 0, r[2], -r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(-50, 100)), min_size=1, max_size=60))
def test_running_peak_equals_prefix_max(spark, rows):
    data = [(p, day, i, float(v)) for i, (p, day, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, day int, seq int, v double")
    got = {r.k: (r.total, r.peak, r.rows) for r in running_peak(df, "k", "day", [F.col("seq")], "v").collect()}
    expect = {}
    for k in set(d[0] for d in data):
        run, peak, total = 0.0, None, 0.0
        for d in sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2])):
            run += d[3]
            peak = run if peak is None else max(peak, run)
            total += d[3]
        expect[k] = (total, peak, sum(1 for d in data if d[0] == k))
    assert got == expect
