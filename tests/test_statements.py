"""Statements of account over a few rows without dates, amounts, patients or plans."""

import datetime as dt
import re

from chairside.plans.statements import account_statements
from chairside.sources.tables import Snapshot

DAY = dt.datetime(2026, 1, 5, 9)


def test_statement_lines_with_odd_rows_come_from_one_shuffle_of_entries(spark):
    tables = {
        "patients": spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint"),
        "treatment_plans": spark.createDataFrame([(10, 1, DAY, 100.0), (11, 1, None, None), (12, 9, DAY, 5.0), (13, None, DAY, 5.0), (20, 2, DAY, 0.1)],
                                                 "id bigint, patient_id bigint, created_at timestamp_ntz, total_cost double"),
        "payments": spark.createDataFrame(
            [(1, 10, "2026-01-05", DAY, 30.0), (2, 10, "2026-02-30", DAY - dt.timedelta(1), 20.0), (3, 10, None, None, None), (4, None, "2026-01-01", DAY, 1.0),
             (5, 12, "2026-01-01", DAY, 1.0), (6, 20, "1969-12-31", None, -0.25), (6, 20, "1969-12-31", None, -0.25)],
            "id bigint, treatment_plan_id bigint, payment_date string, created_at timestamp_ntz, amount double")}
    lines = account_statements(spark, Snapshot("", tables))
    day, before, old = DAY.date(), DAY.date() - dt.timedelta(1), dt.date(1969, 12, 31)
    assert sorted(map(tuple, lines.collect())) == [
        (1, 1, "charge", 11, None, None, 0.0), (1, 2, "payment", 3, None, None, 0.0), (1, 3, "payment", 2, before, 20.0, -20.0),
        (1, 4, "charge", 10, day, 100.0, 80.0), (1, 5, "payment", 1, day, 30.0, 50.0),
        (2, 1, "payment", 6, old, -0.25, 0.25), (2, 2, "payment", 6, old, -0.25, 0.5), (2, 3, "charge", 20, day, 0.1, 0.6)]
    plan = lines._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(patient_id#\w+, _day#", plan)) == 1
