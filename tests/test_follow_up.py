"""Statements, repeated payments and reminders on small made-up tables."""

import datetime as dt

from chairside.plans.reminders import daily_reminders, wanted_kinds
from chairside.plans.statements import account_statements, duplicate_payments
from chairside.sources.tables import TABLES, Snapshot


def table(spark, name, rows):
    """Rows given as dicts of the columns that matter; the others are null."""
    schema = TABLES[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


NOON = dt.datetime(2026, 1, 5, 12)


def test_repeated_payments_equal_in_null_plans_and_signed_zeros(spark):
    pay = lambda i, plan, amount, day="2026-01-05": {"id": i, "patient_id": 1, "treatment_plan_id": plan, "amount": amount, "payment_date": day}
    rows = [pay(1, None, 0.0), pay(2, None, -0.0), pay(3, None, 0.0, " 2026-01-05"), pay(4, 7, 5.0), pay(5, 7, 5.0), pay(6, 7, 5.0), pay(7, None, 5.0)]
    got = duplicate_payments(spark, Snapshot("", {"payments": table(spark, "payments", rows)})).collect()
    assert sorted((r.payment_id, r.original_id) for r in got) == [(2, 1), (5, 4), (6, 4)]


def test_statement_credits_the_plans_patient_and_carries_over_days(spark):
    plan = {"id": 1, "patient_id": 1, "total_cost": 10.0, "created_at": NOON}
    pays = [{"id": i, "patient_id": 2, "treatment_plan_id": p, "amount": a, "payment_date": d, "created_at": NOON}
            for i, p, a, d in [(1, 1, 0.1, "2026-01-05"), (2, 1, 0.2, "2026-02-31"), (3, 1, 12.0, "2026-03-01"), (4, 9, 1.0, "2026-01-05"), (5, None, 1.0, "")]]
    tables = {"patients": table(spark, "patients", [{"id": 1}, {"id": 2}]), "payments": table(spark, "payments", pays),
              "treatment_plans": table(spark, "treatment_plans", [plan, {**plan, "id": 2, "patient_id": 3}])}
    got = account_statements(spark, Snapshot("", tables)).orderBy("line_no").collect()
    assert [(r.patient_id, r.line_no, r.kind, r.ref_id, r.balance) for r in got] == [
        (1, 1, "charge", 1, 10.0), (1, 2, "payment", 1, 9.9), (1, 3, "payment", 2, 9.7), (1, 4, "payment", 3, -2.3)]


def test_settings_switch_messages_on_and_set_the_lateness(spark):
    kinds = lambda **s: {r.kind: r.least_days for r in wanted_kinds(table(spark, "clinic_settings", [{"key": k, "value": v} for k, v in s.items()])).collect()}
    assert kinds() == {}
    assert kinds(notify_appointments=" on ", notify_installments="1", notify_followup="yes", overdue_alert_days="soon") == {"appointment": None, "installment": 7}
    assert kinds(notify_installments="on", overdue_alert_days=" 12 ", notify_followup=None) == {"installment": 12}


def test_check_ups_are_reminded_of_when_switched_on(spark):
    visit = {"patient_id": 1, "appointment_date": "2026-06-27", "status": "completed", "is_deleted": 0}
    tables = {"patients": table(spark, "patients", [{"id": i, "full_name": "A", "phone": "", "is_deleted": 0} for i in (1, 2, 3)]),
              "appointments": table(spark, "appointments", [
                  {**visit, "id": 1}, {**visit, "id": 2, "patient_id": 2}, {**visit, "id": 3, "patient_id": 3, "appointment_date": "2026-06-28"},
                  {**visit, "id": 4, "patient_id": 2, "appointment_date": "2026-12-24", "status": "scheduled"}]),
              "treatment_plans": table(spark, "treatment_plans", []),
              "clinic_settings": table(spark, "clinic_settings", [{"key": "notify_followup", "value": "1"}])}
    assert [tuple(r) for r in daily_reminders(spark, Snapshot("", tables)).collect()] == [("followup", 1, "A", "")]
