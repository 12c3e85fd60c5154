"""Period helpers: calendar parts, distinct periods, first-month rows and month spines.

These are the general forms of steps the reports perform inside their own plans; they
take any table with a date column and return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import days_in_month, month_label, month_start


def calendar_parts(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add year, quarter, month and day of month of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d), "day": F.dayofmonth(d)})


def distinct_periods(df: DataFrame, keys: list[str] | None = None, date_col: str = "sale_date") -> DataFrame:
    """Distinct (keys, year, month) present in the table; keys may be empty."""
    d = F.col(date_col)
    return df.select(*(keys or []), F.year(d).alias("year"), F.month(d).alias("month")).distinct()


def first_month_rows(df: DataFrame, keys: list[str], date_col: str = "sale_date") -> DataFrame:
    """Rows in the same calendar month as their group's earliest date.

    The window shuffles every row by ``keys``; when only the first month itself is
    needed, ``customers.first_seen`` (a grouped ``min``) is the cheaper plan."""
    first = F.min(date_col).over(Window.partitionBy(*keys))
    return (
        df.withColumn("_first", first)
        .where(month_start(date_col) == month_start(F.col("_first")))
        .drop("_first")
    )


def month_spine(df: DataFrame, keys: list[str], date_col: str = "sale_date") -> DataFrame:
    """One row per (keys, month) present, with the month's label and calendar length."""
    months = df.select(*keys, month_start(date_col).alias("month")).distinct()
    return months.select(*keys, "month", month_label("month").alias("year_month"), days_in_month("month").alias("total_days"))


def attach_counts(spine: DataFrame, counts: DataFrame, keys: list[str], count_col: str, null_safe: bool = False) -> DataFrame:
    """Left-join ``counts`` onto ``spine`` on ``keys``; no match gives 0. NULL keys match
    only when ``null_safe`` is set."""
    if null_safe:
        cond = None
        for k in keys:
            c = spine[k].eqNullSafe(counts[k])
            cond = c if cond is None else cond & c
        joined = spine.join(counts, cond, "left").select(spine["*"], counts[count_col])
    else:
        joined = spine.join(counts, keys, "left")
    return joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)))
