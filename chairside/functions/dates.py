"""Date helpers for dates typed into forms and stored as text, and for reporting windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored day counts only when it is exactly four digits, dash, two digits, dash, two digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_day(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text that is a real calendar day, else NULL.

    No trimming: padded, blank and other layouts are NULL, and so is an impossible day such as
    2024-02-31.
    """
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def months_back(as_of: dt.date, n: int) -> dt.date:
    """``as_of`` minus ``n`` calendar months, rolling an overflowing day forward.

    The month is stepped back keeping the day number; if that day does not exist in the target
    month the surplus days carry into the next one, so 31 Aug minus 6 months is 3 Mar and
    31 Mar minus 1 month is 3 Mar.
    """
    months = as_of.year * 12 + (as_of.month - 1) - n
    first = dt.date(months // 12, months % 12 + 1, 1)
    return first + dt.timedelta(days=as_of.day - 1)


def month_key(day: Column) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(day, "yyyy-MM")


def weekday0(day: Column) -> Column:
    """Day of week with 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(day) - 1).cast("int")


def iso_day_text(ts: Column) -> Column:
    """'yyyy-MM-dd' text of a timestamp (its first ten characters)."""
    return F.date_format(ts, "yyyy-MM-dd")


def iso_minute_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' text of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, to compare with the tables' zone-less timestamps whatever
    the session time zone is (a Python datetime literal would carry the session zone)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
