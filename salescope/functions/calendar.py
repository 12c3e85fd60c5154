"""Calendar derivations over a date column, all built-in and time-zone independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import as_column

SECONDS_PER_DAY = 86400


def month_label(d) -> Column:
    """Zero-padded ``yyyy|MM`` label of a date, such as ``2024|03``."""
    d = as_column(d)
    return F.format_string("%04d|%02d", F.year(d), F.month(d))


def month_label_of(year, month) -> Column:
    """The ``yyyy|MM`` label built from integer year and month columns."""
    return F.format_string("%04d|%02d", as_column(year), as_column(month))


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(as_column(d), "month")


def days_in_month(d) -> Column:
    """Calendar length of the date's month, leap years included."""
    return F.dayofmonth(F.last_day(as_column(d)))


def months_between_labels(start, end) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = as_column(start), as_column(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_column(ts)) / SECONDS_PER_DAY).cast("int"))


def days_between(start_date, end_date) -> Column:
    """Days from ``start_date`` to ``end_date`` as an int."""
    return F.datediff(as_column(end_date), as_column(start_date)).cast("int")


def month_close_seconds(d, grace_days: int) -> Column:
    """Unix seconds of 00:00 UTC on the day ``grace_days`` days after the last day of the
    date's month: the instant at which that month is taken as closed."""
    last = F.unix_date(F.last_day(as_column(d)))
    return ((last + F.lit(grace_days)).cast("long") * F.lit(SECONDS_PER_DAY)).cast("long")
