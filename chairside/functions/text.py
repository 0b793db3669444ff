"""Display texts of the practice's pages as native column expressions.

Labels, money and number formatting, ages, 12-hour times, Arabic-Indic digits and month names
are all built from Spark SQL functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic-Indic digits ٠..٩ and Extended Arabic-Indic (Persian) digits ۰..۹, then ASCII 0..9.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"

# White space as Python's str.strip() sees it (ASCII controls, separators and Unicode spaces).
UNICODE_SPACE_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Arabic ordinals for the first ten payments: first .. tenth.
ORDINALS_AR = ["الأولى", "الثانية", "الثالثة", "الرابعة", "الخامسة",
               "السادسة", "السابعة", "الثامنة", "التاسعة", "العاشرة"]

# Arabic month names, January .. December.
MONTHS_AR = ["يناير", "فبراير", "مارس", "أبريل", "مايو", "يونيو",
             "يوليو", "أغسطس", "سبتمبر", "أكتوبر", "نوفمبر", "ديسمبر"]

# Appointment status labels: scheduled, completed, cancelled, no-show.
VISIT_STATUS_AR = {"scheduled": "مجدول", "completed": "مكتمل", "cancelled": "ملغي", "no_show": "لم يحضر"}

# Payment method labels of the ledger and profile pages: cash, card, bank transfer.
LEDGER_METHOD_AR = {"cash": "نقدي", "card": "بطاقة", "transfer": "تحويل بنكي"}

# Payment method labels of exports and invoices: cash, card, transfer.
EXPORT_METHOD_AR = {"cash": "نقداً", "card": "بطاقة", "transfer": "حوالة"}

# Plan status labels: completed, otherwise active.
PLAN_COMPLETED_AR = "مكتملة"
PLAN_ACTIVE_AR = "نشطة"

# Staff role labels: system administrator, reception, accountant, doctor, staff member.
ROLE_AR = {"admin": "مدير النظام", "reception": "استقبال", "accountant": "محاسب", "doctor": "طبيب", "staff": "موظف"}

# Gender labels: male, otherwise female.
MALE_AR = "ذكر"
FEMALE_AR = "أنثى"

YEARS_AR = " سنة"  # " years" after an age
NUMBER_AR = "رقم "  # "number " before an ordinal above ten
PAYMENT_AR = "الدفعة "  # "payment " before its ordinal
MORNING_AR = "ص"
EVENING_AR = "م"
DASH = "—"


def ustrip(c: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def latin_digits(c: Column) -> Column:
    """Replace Arabic-Indic and Persian digits with ASCII digits."""
    return F.translate(F.translate(c, ARABIC_INDIC_DIGITS, ASCII_DIGITS), PERSIAN_DIGITS, ASCII_DIGITS)


def arabic_digits(c: Column) -> Column:
    """Replace ASCII digits with Arabic-Indic digits."""
    return F.translate(c, ASCII_DIGITS, ARABIC_INDIC_DIGITS)


def whole_number(text: Column) -> Column:
    """A text read as a whole number the way Python's ``int(str)`` reads it, else NULL."""
    t = latin_digits(ustrip(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def lookup(c: Column, mapping: dict[str, str], otherwise: Column | None = None) -> Column:
    """Exact, case-sensitive label lookup; unknown values give ``otherwise`` (default: unchanged)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(m[c], c if otherwise is None else otherwise)


def money_text(v: Column) -> Column:
    """Thousands-separated number: whole values without decimals ('300,000', '-5,000', '0' for minus zero too), others
    rounded to two decimals, ties to even on the exact double ('1,234.50')."""
    v = v + F.lit(0.0)
    return F.when(v.isNull(), F.lit(None)).when(v == F.floor(v), F.format_number(v, 0)).otherwise(F.format_number(v, 2))


def ordinal_label(n: Column) -> Column:
    """'الدفعة' + Arabic ordinal for 1..10, else 'رقم n'."""
    words = F.array(*[F.lit(w) for w in ORDINALS_AR])
    ordinal = F.when((n >= 1) & (n <= 10), F.element_at(words, n.cast("int"))).otherwise(
        F.concat(F.lit(NUMBER_AR), n.cast("string")))
    return F.concat(F.lit(PAYMENT_AR), ordinal)


def role_label(role: Column) -> Column:
    """Role label of a staff account; an unknown role shows as a staff member."""
    return lookup(role, ROLE_AR, otherwise=F.lit(ROLE_AR["staff"]))


def gender_label(g: Column) -> Column:
    return F.when(g == "male", F.lit(MALE_AR)).otherwise(F.lit(FEMALE_AR))


def age_text(dob: Column, year: int) -> Column:
    """Age shown on the register: a number above 1000 is a birth year, otherwise an age."""
    v = whole_number(dob)
    return (F.when(dob.isNull() | (dob == ""), F.lit(DASH))
            .when(v.isNull(), F.lit(DASH))
            .when(v > 1000, F.concat((F.lit(year) - v).cast("string"), F.lit(YEARS_AR)))
            .otherwise(F.concat(v.cast("string"), F.lit(YEARS_AR))))


def lenient_int(text: Column) -> Column:
    """A text read as an integer, decimals truncated toward zero, anything else 0."""
    t = latin_digits(ustrip(text))
    as_int = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    as_dec = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double").try_cast("bigint"))
    return F.coalesce(as_int, as_dec, F.lit(0).cast("bigint"))


def time12(t: Column) -> Column:
    """'HH:MM' as a 12-hour label with ص/م; text that does not parse is returned unchanged."""
    parts = F.split(t, ":", -1)
    h = whole_number(parts.getItem(0))
    has_minutes = F.size(parts) >= 2
    h12 = F.pmod(h, F.lit(12))
    h12 = F.when(h12 == 0, F.lit(12)).otherwise(h12)
    label = F.concat(h12.cast("string"), F.lit(":"), parts.getItem(1), F.lit(" "),
                     F.when(h < 12, F.lit(MORNING_AR)).otherwise(F.lit(EVENING_AR)))
    return F.when(t.isNotNull() & h.isNotNull() & has_minutes, label).otherwise(t)


def month_name(month_text: Column, with_year: bool) -> Column:
    """Arabic month name of a 'yyyy-MM' text, optionally followed by the year."""
    names = F.array(*[F.lit(m) for m in MONTHS_AR])
    name = F.element_at(names, F.substring(month_text, 6, 2).cast("int"))
    return F.concat(name, F.lit(" "), F.substring(month_text, 1, 4)) if with_year else name


def invoice_no(plan_id: Column) -> Column:
    """Plan id left-padded with zeros to four digits, never cut."""
    s = plan_id.cast("string")
    return F.when(F.length(s) >= 4, s).otherwise(F.lpad(s, 4, "0"))


def blank_to(c: Column, default: str) -> Column:
    """``default`` when the value is NULL or the empty string."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def first_filled(*cols: Column, default: str) -> Column:
    """First value that is not blank after trimming spaces, trimmed; else ``default``."""
    return F.coalesce(*[F.nullif(F.trim(c), F.lit("")) for c in cols], F.lit(default))
