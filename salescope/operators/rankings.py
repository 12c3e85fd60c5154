"""Period totals and top-N rankings of (distributor, seller) pairs.

Totals are exact decimal sums rounded half away from zero before ranking, so totals equal
to the cent tie and the tie-breakers decide. The top-N filter sits directly on
``row_number``, which Spark plans as a window group limit: every task keeps only its own
top N per period before the shuffle, so the ranking never moves more than N rows per
period and task, however many pairs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import rounded_sum, rounded_total, sum_parts

# Period columns of each grain. Month and quarter of year pool all years.
GRAIN_PERIODS = {
    "month": [("month", F.month)],
    "quarter": [("quarter", F.quarter)],
    "year": [("year", F.year)],
    "year_month": [("year", F.year), ("month", F.month)],
    "year_quarter": [("year", F.year), ("quarter", F.quarter)],
}


def period_columns(grain: str) -> list[Column]:
    return [fn("sale_date").alias(name) for name, fn in GRAIN_PERIODS[grain]]


def period_names(grain: str) -> list[str]:
    return [name for name, _ in GRAIN_PERIODS[grain]]


def period_totals(named_sales: DataFrame, grain: str, keys: list[str] = ["distributor_name", "seller_name"]) -> DataFrame:
    """Rounded exact amount per (period, keys); NULL names and sellers form groups. Amounts are
    values or sums in parts."""
    return named_sales.groupBy(*period_columns(grain), *keys).agg(rounded_total(named_sales, "amount").alias("total_amount"))


def seller_order(extra: list[str] = ["seller_name", "distributor_name"]) -> list[Column]:
    """Total descending with NULL last, then each tie-breaker ascending with NULL first."""
    return [F.col("total_amount").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in extra]


def top_n_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int | None = 10, rank_col: str = "rank") -> DataFrame:
    """Number rows from 1 within each partition in ``order_by`` order (no ties) and keep
    ranks 1 to ``n``; ``n=None`` ranks every row."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def top_sellers(named_sales: DataFrame, grain: str, n: int = 10, per_distributor: bool = False) -> DataFrame:
    """Top ``n`` (distributor, seller) pairs by amount per period of ``grain``.

    Ranks span all distributors unless ``per_distributor`` is set, in which case each
    distributor name is ranked on its own.
    """
    periods = period_names(grain)
    totals = period_totals(named_sales, grain)
    if per_distributor:
        ranked = top_n_per_group(totals, ["distributor_name", *periods], seller_order(["seller_name"]), n)
    else:
        ranked = top_n_per_group(totals, periods, seller_order(), n)
    return ranked.select("distributor_name", *periods, "seller_name", "total_amount", F.col("rank").cast("int"))


def seller_month_amounts(named_sales: DataFrame) -> DataFrame:
    """One row per (name, seller, month) with the exact amount in parts, dated the first of the
    month. It stands in for the sales in every ranking by month or longer, which then all
    start from one sum over the sales."""
    return named_sales.groupBy("distributor_name", "seller_name", F.trunc("sale_date", "month").alias("sale_date")).agg(
        sum_parts("amount").alias("amount")
    )


def seller_period_totals(named_sales: DataFrame) -> DataFrame:
    """Every pair's rounded total per month of year, quarter and calendar year in one
    long table with a ``grain`` column, before any ranking cut."""
    parts = []
    for grain in ("month", "quarter", "year"):
        (period,) = period_names(grain)
        parts.append(
            period_totals(named_sales, grain).select(
                F.lit(grain).alias("grain"),
                F.col(period).cast("int").alias("period"),
                "distributor_name",
                "seller_name",
                "total_amount",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def seller_period_totals_by_year(named_sales: DataFrame) -> DataFrame:
    """Every pair's rounded total per month and per quarter of each year, before any cut."""

    def part(grain: str, period: str) -> DataFrame:
        return period_totals(named_sales, grain).select(
            F.lit(period).alias("grain"),
            F.col("year").cast("int").alias("year"),
            F.col(period).cast("int").alias("period"),
            "distributor_name",
            "seller_name",
            "total_amount",
        )

    return part("year_month", "month").unionByName(part("year_quarter", "quarter"))


def rankings_long(monthly: DataFrame, quarterly: DataFrame, annual: DataFrame) -> DataFrame:
    """The three top-seller rankings in one table keyed by (grain, period, rank)."""

    def part(df: DataFrame, grain: str, period: str) -> DataFrame:
        return df.select(
            F.lit(grain).alias("grain"),
            F.col(period).cast("int").alias("period"),
            F.col("rank").cast("int").alias("rank"),
            "distributor_name",
            "seller_name",
            "total_amount",
        )

    return part(monthly, "month", "month").unionByName(part(quarterly, "quarter", "quarter")).unionByName(
        part(annual, "year", "year")
    )


def distributor_annual_ranking(named_sales: DataFrame) -> DataFrame:
    """Every distributor name ranked by rounded exact amount within each year, no cut."""
    totals = named_sales.groupBy(F.year("sale_date").alias("year"), "distributor_name").agg(
        rounded_sum("amount").alias("total_amount")
    )
    ranked = top_n_per_group(totals, ["year"], seller_order(["distributor_name"]), None)
    return ranked.select("year", "distributor_name", "total_amount", F.col("rank").cast("int"))
