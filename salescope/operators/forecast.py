"""Next-month forecast of each distributor's net sales amount.

Each distributor name's monthly net amounts are fitted with an ordinary least-squares
line over the month index, and the line is read at the month after the last one with any
sales. Months without sales count as zero: they add nothing to the sums that the line
needs, so one aggregate per name is enough and no months have to be filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_label, month_start
from salescope.functions.money import exact_sum


def _month_index(month) -> F.Column:
    return (F.year(month) * 12 + F.month(month) - 1).cast("int")


def monthly_amount_forecast(named_sales: DataFrame, min_months: int = 2) -> DataFrame:
    """One row per distributor name: history length, last month's amount, the fitted
    trend and the forecast for the month after the latest sale of any name. Sales of
    unknown distributors (NULL name) are forecast together."""
    monthly = named_sales.groupBy("distributor_name", month_start("sale_date").alias("month")).agg(
        F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount")
    )
    monthly = monthly.withColumn("idx", _month_index("month"))
    sums = monthly.groupBy("distributor_name").agg(
        F.min("idx").alias("first"),
        F.max("idx").alias("latest"),
        F.max_by("amount", "idx").alias("latest_amount"),
        exact_sum("amount").alias("sy"),
        F.sum(F.col("amount") * F.col("idx")).alias("sxy"),
    )
    # one row a name: the common last month, then the line through months 0 to n - 1
    sums = sums.withColumn("last", F.max("latest").over(Window.partitionBy()))
    n, sx = F.col("last") - F.col("first") + 1, F.col("n") * (F.col("n") - 1) / 2
    spread = F.col("n") * (F.col("n") - 1) * (2 * F.col("n") - 1) / 6 * F.col("n") - sx * sx
    slope = (F.col("n") * (F.col("sxy") - F.col("first") * F.col("sy")) - sx * F.col("sy")) / F.nullif(spread, F.lit(0))
    fit = sums.withColumn("n", n).withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    mean, next_idx = F.col("sy") / F.col("n"), F.col("last") + 1
    trend = mean + F.col("slope") * (F.col("n") + 1) / 2
    next_month = F.make_date((next_idx / 12).cast("int"), (next_idx % 12 + 1).cast("int"), F.lit(1))
    return fit.select(
        "distributor_name",
        month_label(next_month).alias("forecast_month"),
        F.col("n").cast("int").alias("history_months"),
        F.when(F.col("latest") == F.col("last"), F.col("latest_amount")).otherwise(0.0).alias("last_amount"),
        F.col("slope").alias("monthly_trend"),
        F.round(F.when(F.col("n") >= min_months, trend).otherwise(mean), 2).alias("forecast_amount"),
    )
