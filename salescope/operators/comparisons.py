"""Reports that set sales against the calendar: pauses, silent customers and the year before.

``first_day`` and ``last_day`` are the earliest and latest sale date of all clean sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import days_between, month_label, month_start
from salescope.functions.money import exact_sum, merge_parts, parts_total, sum_parts
from salescope.operators.activity import active_days


def idle_streaks(named_sales: DataFrame, last_day: Column) -> DataFrame:
    """Every longest run of days without a selling day, from a name's first selling day to
    ``last_day``. A run that reaches ``last_day`` is ongoing."""
    following = F.lead("sale_date").over(Window.partitionBy("distributor_name").orderBy("sale_date"))
    runs = active_days(named_sales).select(
        "distributor_name",
        F.date_add("sale_date", 1).alias("idle_from"),
        following.alias("following"),
        last_day.alias("last_day"),
    )
    return (
        runs.withColumn("idle_to", F.coalesce(F.date_sub("following", 1), "last_day"))
        .withColumn("idle_days", days_between("idle_from", "idle_to") + 1)
        .where("idle_days > 0")
        .select("distributor_name", "idle_from", "idle_to", "idle_days", F.col("following").isNull().alias("ongoing"))
    )


def lapsed_customers(named_sales: DataFrame, last_day: Column) -> DataFrame:
    """Customers of at least two sale days at a name who have now been silent there for longer
    than between any two of them."""
    keys = ["distributor_name", "customer_id"]
    days = named_sales.groupBy(*keys, "sale_date").agg(sum_parts("amount").alias("amount"))
    previous = F.lag("sale_date").over(Window.partitionBy(*keys).orderBy("sale_date"))
    return (
        days.withColumn("gap", days_between(previous, "sale_date"))
        .groupBy(*keys)
        .agg(
            F.max("sale_date").alias("last_sale_date"),
            F.max("gap").alias("longest_gap_days"),
            F.count("*").alias("sale_days"),
            parts_total(merge_parts("amount")).alias("net_amount"),
        )
        .withColumn("silent_days", days_between("last_sale_date", last_day))
        .where("silent_days > longest_gap_days")
        .select(*keys, "last_sale_date", "silent_days", "longest_gap_days", "sale_days", "net_amount")
    )


def year_over_year(named_sales: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Each name's net amount per month beside that of the same month a year earlier, for
    months with sales in either. The earlier amount is NULL before the first month of all
    sales, and the change is NULL unless the earlier amount is positive."""
    months = named_sales.groupBy("distributor_name", month_start("sale_date").alias("month")).agg(
        F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount")
    )
    # a month's amount counts for itself and as the earlier amount of the next year's month
    none = F.lit(None).cast("double")
    uses = F.array(
        F.struct("month", F.col("amount").alias("net"), none.alias("prior")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("net"), F.col("amount").alias("prior")),
    )
    both = months.select("distributor_name", F.inline(uses)).groupBy("distributor_name", "month").agg(
        F.coalesce(F.max("net"), F.lit(0.0)).alias("net_amount"), F.coalesce(F.max("prior"), F.lit(0.0)).alias("prior")
    )
    known = F.add_months("month", -12) >= month_start(first_day)
    change = 100 * (F.col("net_amount") - F.col("prior_amount")) / F.col("prior_amount")
    return (
        both.where(F.col("month") <= last_day)
        .withColumn("prior_amount", F.when(known, F.col("prior")))
        .select(
            "distributor_name",
            month_label("month").alias("year_month"),
            "net_amount",
            "prior_amount",
            F.when(F.col("prior_amount") > 0, change).alias("change_percent"),
        )
    )
