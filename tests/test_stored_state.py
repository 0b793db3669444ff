"""The stored register and filed arrears: what they keep equals working everything out anew, after any series of changes."""

import datetime as dt
import re

from pyspark.sql import functions as F

from chairside.operators import arrears
from chairside.operators.gaps import first_free_ids
from chairside.plans.filed_arrears import FiledPlans
from chairside.plans.stored_register import StoredRegister
from chairside.sources.tables import TABLES

WHEN = dt.datetime(2026, 1, 5, 9, 0)


def people(spark, ids):
    rows = [{"id": i, "full_name": f"Name {i}", "phone": "1", "is_deleted": 0, "created_at": WHEN} for i in ids]
    return spark.createDataFrame([tuple(r.get(c) for c in TABLES["patients"].schema.fieldNames()) for r in rows], TABLES["patients"].schema)


def forms(spark, ids):
    rows = [{"entry_id": i, "submitted_at": WHEN + dt.timedelta(minutes=i), "full_name": f"New {i}", "phone": "2"} for i in ids]
    schema = TABLES["patient_entries"].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_new_patients_get_the_smallest_free_numbers_also_after_a_purge(spark, scratch):
    register = StoredRegister(spark, scratch)
    register.start(people(spark, [1, 2, 4, 7, 9]), parts=4)

    def added(entries):
        expected = [r.free_id for r in first_free_ids(register.patients(), "id", 3).orderBy("rank").collect()]
        got = {r.entry_id: r.id for r in register.register(forms(spark, entries)).collect()}
        assert [got[k] for k in sorted(got)] == expected[:len(got)]
        return got

    assert added([10, 11]) == {10: 3, 11: 5}
    assert added([10, 11]) == {}  # the same forms again
    register.purge(spark.createDataFrame([(2,), (11,), (9,)], "id int"))  # 11 isn't a patient
    assert added([10, 12, 13]) == {12: 2, 13: 6}
    assert added([14, 15, 16]) == {14: 8, 15: 9, 16: 10}
    assert register.patient(9).first()["full_name"] == "New 15"

    edit = people(spark, [4]).withColumn("full_name", F.lit(" Other ")).withColumn("changed_at", F.col("created_at"))
    assert register.edit(edit) == 1
    assert register.patient(4).first()["full_name"] == "Other"
    assert sorted(r.id for r in register.patients().collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert added([15]) == {}


def test_filed_plans_give_the_same_list_on_any_day(spark, scratch):
    def plan(i, paid, total=1000.0, n=5, status="active", init=None):
        row = {"id": i, "patient_id": 1 + i % 3, "description": "", "total_cost": total, "initial_payment": init, "installments_count": n,
               "amount_paid": paid, "status": status, "created_at": WHEN + dt.timedelta(days=i)}
        return tuple(row.get(c) for c in schema.fieldNames())

    schema, patients = TABLES["treatment_plans"].schema, people(spark, [1, 2, 3])
    state = {i: plan(i, paid=(i % 11) * 99.9, init=[None, 100.0, 1000.0][i % 3], n=i % 6) for i in range(60)}
    state |= {60: plan(60, 199.5), 61: plan(61, 199.6), 62: plan(62, -5000.0), 63: plan(63, 0.0, total=0.3), 64: plan(64, 3e9, total=4e9, n=3, init=3.9e9)}
    filed = FiledPlans(spark, scratch)
    filed.file(spark.createDataFrame(list(state.values()), schema))

    def check():
        now = spark.createDataFrame(list(state.values()), schema)
        for day in (dt.date(2026, 1, 6), dt.date(2026, 2, 26), dt.date(2026, 4, 30), dt.date(2027, 3, 1)):
            assert sorted(map(tuple, filed.overdue(patients, day).collect())) == sorted(map(tuple, arrears.overdue(now, patients, day).collect()))

    check()
    plan_text = filed.overdue(patients, dt.date(2026, 2, 26))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ <= 24313", plan_text)  # later months stay closed
    for changes in ({5: plan(5, 999.0), 6: plan(6, 0.0)}, {5: plan(5, 0.0), 70: plan(70, 0.0)}, {i: plan(i, 500.0, status="completed" if i % 2 else "active") for i in range(30)}):
        state |= changes
        filed.change(spark.createDataFrame(list(changes.values()), schema))
        check()
