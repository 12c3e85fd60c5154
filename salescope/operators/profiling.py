"""Quick profile of the clean tables: date range, months covered and previews."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_range(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """One row with the earliest and latest date; NULLs for an empty table."""
    return sales.agg(F.min(date_col).alias("first_sale_date"), F.max(date_col).alias("last_sale_date"))


def months_covered(sales: DataFrame) -> DataFrame:
    """Rows per distinct (year, month) of sale_date; months without sales are absent."""
    return sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_rows")
    )


def earliest_months(sales: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct (year, month) pairs of sale_date in ascending order.

    The limit is the feature: a top-n over a distinct aggregate, planned as a
    take-ordered step that keeps only ``n`` rows per task."""
    pairs = sales.select(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).distinct()
    return pairs.orderBy("year", "month").limit(n)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of a table, in no set order."""
    return df.limit(n)


class Profile(NamedTuple):
    """The profile's main result and its side outputs."""

    date_range: DataFrame
    sales_preview: DataFrame
    distributors_preview: DataFrame
    earliest_months: DataFrame


def data_profile(sales: DataFrame, distributors: DataFrame, n: int = 20) -> Profile:
    """Date range of the sales, with previews of both tables and the earliest months."""
    return Profile(
        date_range(sales),
        preview_rows(sales, n),
        preview_rows(distributors, n),
        earliest_months(sales, n),
    )
