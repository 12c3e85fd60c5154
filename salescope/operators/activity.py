"""Selling activity: daily net totals, selling days and the per-month selling-days report.

A day sells when its net quantity or net amount is positive, so a sale fully returned on
the same day does not count. The report runs as two small aggregates over one scan: net
totals per (group, day), then a count of selling days per (group, month). Each aggregate
combines partially on every task before its shuffle, so a distributor holding a large
share of the rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import days_in_month, month_label, month_start
from salescope.functions.money import exact_sum, merge_parts, parts_total, sum_parts


def sells(net_quantity: Column, net_amount: Column) -> Column:
    """Whether a day with these net totals sells. A NULL comparison is not true."""
    return F.coalesce((net_quantity > 0) | (net_amount > 0), F.lit(False))


def daily_totals(sales: DataFrame, keys: list[str] = ["distributor_name"]) -> DataFrame:
    """Exact net quantity and amount per (keys, sale_date), as doubles, not rounded."""
    return sales.groupBy(*keys, "sale_date").agg(exact_sum("quantity").alias("net_quantity"), exact_sum("amount").alias("net_amount"))


def daily_parts(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Net quantity and amount per ``keys`` in parts, for jobs that go on adding to them."""
    return sales.groupBy(*keys).agg(sum_parts("quantity").alias("net_quantity"), sum_parts("amount").alias("net_amount"))


def merged_daily_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` from any number of ``daily_parts`` of different sales."""
    return parts.groupBy(*keys).agg(*(merge_parts(name).alias(name) for name in ("net_quantity", "net_amount")))


def merged_daily_totals(parts: DataFrame, keys: list[str] = ["distributor_name"]) -> DataFrame:
    """``daily_totals`` from any number of ``daily_parts`` of different sales."""
    totals = [parts_total(merge_parts(name)).alias(name) for name in ("net_quantity", "net_amount")]
    return parts.groupBy(*keys, "sale_date").agg(*totals)


def active_days(sales: DataFrame, keys: list[str] = ["distributor_name"]) -> DataFrame:
    """The (keys, sale_date) rows whose net quantity or net amount is positive."""
    daily = daily_totals(sales, keys)
    return daily.where(sells(F.col("net_quantity"), F.col("net_amount"))).select(*keys, "sale_date")


def selling_days(
    sales: DataFrame,
    keys: list[str] = ["distributor_name"],
    count_unmatched: bool = False,
) -> DataFrame:
    """Calendar, selling and idle days per (keys, month) with at least one sales row.

    ``total_days`` is the whole calendar month. When ``count_unmatched`` is false, a group
    whose first key is NULL (sales of unknown distributors) reports 0 selling days, which
    is how the name-based report has always shown them.
    """
    return selling_days_from_daily(daily_totals(sales, keys), keys, count_unmatched)


def selling_days_from_daily(
    daily: DataFrame,
    keys: list[str] = ["distributor_name"],
    count_unmatched: bool = False,
) -> DataFrame:
    """The selling-days report from exact daily net totals (``net_quantity`` and
    ``net_amount`` per keys and sale_date), as kept by incremental and streaming jobs."""
    daily = daily.select(
        *keys,
        month_start("sale_date").alias("month"),
        sells(F.col("net_quantity"), F.col("net_amount")).alias("sells"),
    )
    monthly = daily.groupBy(*keys, "month").agg(F.count_if("sells").alias("selling_days"))
    counted = F.col("selling_days")
    if not count_unmatched:
        counted = F.when(F.col(keys[0]).isNull(), F.lit(0).cast("bigint")).otherwise(counted)
    total = days_in_month("month")
    return monthly.select(
        *keys,
        month_label("month").alias("year_month"),
        total.alias("total_days"),
        counted.alias("selling_days"),
        (total - counted).cast("bigint").alias("idle_days"),
    )


def monthly_totals(sales: DataFrame, keys: list[str] = ["distributor_name"]) -> DataFrame:
    """Exact net quantity and amount, row count and distinct customers per (keys, month)."""
    per_customer = sales.groupBy(*keys, month_start("sale_date").alias("month"), "customer_id").agg(
        sum_parts("quantity").alias("q"),
        sum_parts("amount").alias("a"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_customer.groupBy(*keys, "month").agg(
        parts_total(merge_parts("q")).alias("net_quantity"),
        parts_total(merge_parts("a")).alias("net_amount"),
        F.sum("n").alias("sales_rows"),
        F.count("customer_id").alias("customers"),
    ).select(*keys, month_label("month").alias("year_month"), "net_quantity", "net_amount", "sales_rows", "customers")
