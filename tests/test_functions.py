"""Column functions on small rows built here, including odd ones, against plain Python."""

import datetime as dt
import sqlite3

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import months_back, strict_day
from chairside.functions.drugs import drug_elements, drug_line
from chairside.plans.registry import is_number_query, search_patients
from chairside.plans.reports import round_half_even


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_months_back_matches_sqlite_date_arithmetic():
    con = sqlite3.connect(":memory:")
    day = dt.date(2019, 1, 1)
    while day < dt.date(2021, 3, 1):
        for n in (1, 6, 12):
            expect = con.execute(f"SELECT date('{day.isoformat()}', '-{n} months')").fetchone()[0]
            assert months_back(day, n).isoformat() == expect, (day, n)
        day += dt.timedelta(days=1)


def test_month_overflow_examples():
    assert months_back(dt.date(2001, 8, 31), 6) == dt.date(2001, 3, 3)
    assert months_back(dt.date(2001, 3, 31), 1) == dt.date(2001, 3, 3)
    assert months_back(dt.date(2024, 2, 29), 12) == dt.date(2023, 3, 1)
    assert months_back(dt.date(2026, 12, 31), 1) == dt.date(2026, 12, 1)


def test_strict_day_keeps_only_real_iso_days(spark):
    values = ["2024-02-29", "2024-02-31", "2026-02-31", " 2024-06-01", "2023/05/14", "14-05-2023", "", None,
              "2024-13-01", "٢٠٢٤-٠١-٠١"]
    got = [r[0] for r in one_col(spark, values).select(strict_day(F.col("v"))).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 9


def test_money_text(spark):
    values = [300000.0, 1234.5, -5000.0, 0.0, 0.125, 2.675, 1234567.891, None, -0.5, -0.0]
    got = [r[0] for r in one_col(spark, values, "double").select(text.money_text(F.col("v"))).collect()]
    assert got == ["300,000", "1,234.50", "-5,000", "0", "0.12", "2.67", "1,234,567.89", None, "-0.50", "0"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round_half_even_matches_python_round(spark, xs):
    got = [r[0] for r in one_col(spark, xs, "double").select(round_half_even(F.col("v"), 1)).collect()]
    assert got == [round(x, 1) + 0.0 for x in xs]


def test_round_half_even_exact_ties():
    # 0.25 and 0.75 are exact binary ties; 0.15 and 0.35 are not.
    assert [round(x, 1) for x in (0.25, 0.75, 0.15, 0.35)] == [0.2, 0.8, 0.1, 0.3]


def test_round_half_even_on_ties(spark):
    xs = [0.25, 0.75, 0.15, 0.35, 2.5, -2.5, 12.45]
    got = [r[0] for r in one_col(spark, xs, "double").select(round_half_even(F.col("v"), 1)).collect()]
    assert got == [round(x, 1) for x in xs]


def test_time12(spark):
    values = ["09:00", "9:30", "9.30", "25:00", "", None, " 9:15", "12:05", "00:10", "-3:00", "13:45:10", "ab:10"]
    got = [r[0] for r in one_col(spark, values).select(text.time12(F.col("v"))).collect()]
    assert got == ["9:00 ص", "9:30 ص", "9.30", "1:00 م", "", None, "9:15 ص", "12:05 م", "12:10 ص", "9:00 ص",
                   "1:45 م", "ab:10"]


def test_age_text(spark):
    values = ["35", "1979", "١٩", " 59 ", "1979-05-14", "", None, "35.0", "۱۹۸۰"]
    got = [r[0] for r in one_col(spark, values).select(text.age_text(F.col("v"), 2026)).collect()]
    assert got == ["35 سنة", "47 سنة", "19 سنة", "59 سنة", "—", "—", "—", "—", "46 سنة"]


def test_lenient_int(spark):
    values = ["35", " 1979 ", "35.9", "-2.5", "abc", "١٩", "1979-05-14", ".5"]
    got = [r[0] for r in one_col(spark, values).select(text.lenient_int(F.col("v"))).collect()]
    assert got == [35, 1979, 35, -2, 0, 19, 0, 0]


def test_invoice_number_is_padded_not_cut(spark):
    got = [r[0] for r in one_col(spark, [7, 42, 1234, 12345], "bigint").select(text.invoice_no(F.col("v"))).collect()]
    assert got == ["0007", "0042", "1234", "12345"]


def test_ordinal_labels(spark):
    got = [r[0] for r in one_col(spark, [1, 2, 10, 11, 250], "bigint").select(text.ordinal_label(F.col("v"))).collect()]
    assert got == ["الدفعة الأولى", "الدفعة الثانية", "الدفعة العاشرة", "الدفعة رقم 11", "الدفعة رقم 250"]


def test_arabic_digits(spark):
    got = one_col(spark, ["1234567890"]).select(text.arabic_digits(F.col("v"))).first()[0]
    assert got == "١٢٣٤٥٦٧٨٩٠"


def test_unicode_strip(spark):
    # Padded with a no-break space, an em space and a tab.
    got = one_col(spark, ["  x y \t", None]).select(text.ustrip(F.col("v"))).collect()
    assert [r[0] for r in got] == ["x y", None]


# Names and phones below are made up for the test.
PEOPLE = [(1, "Karim Ali", "07701234567", 0), (2, "kAREEM", "0790", 0), (3, "Élise", "+964 770", 0),
          (4, "élise", "0771", 0), (5, "a%b", "0772", 0), (6, "a_b", "0773", 0), (7, "axb", "0774", 0),
          (8, "back\\slash", "0775", 0), (42, "Deleted Ka", "0776", 1), (9, "سارة", "0777", 0),
          (10, "Noor", "07701234567", 0)]


def people(spark):
    return spark.createDataFrame(PEOPLE, "id bigint, full_name string, phone string, is_deleted int")


@pytest.mark.parametrize("q,ids", [
    ("ka", [1, 2]), ("KA", [1, 2]), ("é", [4]), ("É", [3]), ("a%b", [5, 6, 7]), ("a_b", [5, 6, 7]),
    ("\\", [8]), ("k\\s", [8]), ("سارة", [9]), ("1", [1]), ("١٠", [10]), ("0770", []), ("964 7", [3]), ("42", []),
    ("+964", [3]), ("9", [9]),
])
def test_search_patients(spark, q, ids):
    got = sorted(r["patient_id"] for r in search_patients(people(spark), q).collect())
    assert got == ids


def test_number_query_detection():
    assert is_number_query("123") and is_number_query("٤٢") and not is_number_query("12a")
    assert not is_number_query("") and not is_number_query("+964")


DRUGS = [
    (1, '[{"name": "A", "dosage": "5 ml", "frequency": "x"}, {"name": "B", "frequency": "once"}]'),
    (2, '{"name": "C", "dosage": "1 g"}'),
    (3, '"typed as text"'),
    (4, ""), (5, None), (6, "[]"), (7, '[{"name": "Dev'), (8, "null"), (9, "7"),
    (10, '["loose", {"dosage": "2"}, {"name": null, "dosage": ""}]'),
]


def test_drug_lines_of_every_stored_shape(spark):
    df = spark.createDataFrame(DRUGS, "id bigint, drugs string")
    rows = df.select("id", F.posexplode(drug_elements(F.col("drugs"))).alias("i", "e")).select(
        "id", "i", drug_line(F.col("e")).alias("line")).orderBy("id", "i").collect()
    assert [(r.id, r.i, r.line) for r in rows] == [
        (1, 0, "A – 5 ml – x"), (1, 1, "B – once"), (2, 0, "C – 1 g"), (3, 0, "typed as text"),
        (10, 0, ""), (10, 1, " – 2"), (10, 2, "")]


def test_role_labels(spark):
    got = [r[0] for r in one_col(spark, ["admin", "doctor", "Staff ", None]).select(text.role_label(F.col("v"))).collect()]
    assert got == ["مدير النظام", "طبيب", "موظف", "موظف"]


def test_json_rows_keep_nulls(spark):
    import json

    from chairside.sources.exports import to_json_rows
    df = spark.createDataFrame([(1, None, "نص")], "id bigint, a string, b string")
    assert json.loads(to_json_rows(df).first()["value"]) == {"id": 1, "a": None, "b": "نص"}
