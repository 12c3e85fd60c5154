"""Clean sales and the selling-days report with the time at which they were valid.

A sale becomes valid when its first row lands and stays so. With that instant beside each
sale, the table can be read as it stood after any delivery, and reports can be followed from
delivery to delivery without computing them again for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import days_in_month, month_label, month_start
from salescope.functions.money import merge_parts, parts_total
from salescope.operators.activity import daily_parts, sells
from salescope.operators.cleaning import kept_sales_rows
from salescope.schemas import SALES_FIELDS

VALID_FROM = "valid_from"


def dated_sales(feed: DataFrame) -> DataFrame:
    """The clean sales of delivered rows, each with the arrival of its first row."""
    return kept_sales_rows(feed).groupBy(*SALES_FIELDS).agg(F.min("received_at").alias(VALID_FROM))


def newly_dated_sales(feed: DataFrame, known: DataFrame) -> DataFrame:
    """``dated_sales`` of delivered rows without the sales in ``known``, which are dated too.

    Both are grouped together, so duplicates and known sales go in one shuffle without sorting."""
    rows = kept_sales_rows(feed).select(*SALES_FIELDS, F.col("received_at").alias(VALID_FROM), F.lit(False).alias("known"))
    both = rows.unionByName(known.select(*SALES_FIELDS, VALID_FROM, F.lit(True).alias("known")))
    sales = both.groupBy(*SALES_FIELDS).agg(F.min(VALID_FROM).alias(VALID_FROM), F.max("known").alias("known"))
    return sales.where("not known").drop("known")


def as_of(dated: DataFrame, instant: Column) -> DataFrame:
    """The clean sales as they stood at ``instant``."""
    return dated.where(F.col(VALID_FROM) <= instant).select(*SALES_FIELDS)


def selling_days_history(named_sales: DataFrame) -> DataFrame:
    """Every version of the selling-days report, from valid_from until before valid_to, which
    is NULL for those that hold now. ``named_sales`` has the sales' valid_from.

    A day's net totals change only when sales of that day land, so they are added up along the
    deliveries that have some; a month's selling days follow from the days that started or
    stopped selling."""
    arrivals = daily_parts(named_sales, ["distributor_name", "sale_date", VALID_FROM])
    by_day = Window.partitionBy("distributor_name", "sale_date").orderBy(VALID_FROM)
    quantity, amount = (parts_total(merge_parts(name, by_day)) for name in ("net_quantity", "net_amount"))
    days = arrivals.withColumn("sells", F.when(F.col("distributor_name").isNull(), 0).otherwise(sells(quantity, amount).cast("int")))
    change = F.col("sells") - F.coalesce(F.lag("sells").over(by_day), F.lit(0))
    days = days.select("distributor_name", month_start("sale_date").alias("month"), VALID_FROM, change.alias("change"))

    by_month = Window.partitionBy("distributor_name", "month").orderBy(VALID_FROM)
    months = days.groupBy("distributor_name", "month", VALID_FROM).agg(F.sum("change").alias("change"))
    months = months.withColumns({"selling_days": F.sum("change").over(by_month), "version": F.row_number().over(by_month)})
    versions = months.where("version = 1 or change <> 0").withColumn("valid_to", F.lead(VALID_FROM).over(by_month))
    total = days_in_month("month")
    return versions.select(
        "distributor_name",
        month_label("month").alias("year_month"),
        total.alias("total_days"),
        "selling_days",
        (total - F.col("selling_days")).cast("bigint").alias("idle_days"),
        VALID_FROM,
        "valid_to",
    )
