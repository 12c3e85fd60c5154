"""Approximate aggregates for dashboards over very large sales tables.

Both run as ordinary grouped aggregates with mergeable sketches (an HLL sketch for
distinct counts, a quantile summary for percentiles), so each task combines its own rows
before the shuffle and no group is ever gathered whole. The HLL sketch keeps exact hash
coupons while a group is small, so small groups are counted exactly and only large ones
carry the sketch's relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import month_label, month_start

# Log2 of the HLL sketch's register count: 2**14 registers, about 0.8% relative error.
HLL_LG_K = 14
# Accuracy of the quantile summary: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_active_customers(named_sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per (distributor name, month)."""
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return named_sales.groupBy("distributor_name", month_start("sale_date").alias("month")).agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("long").alias("approx_customers")
    ).select("distributor_name", month_label("month").alias("year_month"), "approx_customers")


def approx_amount_quantiles(named_sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of non-NULL amounts per
    (distributor name, year); each percentile is one of the amounts."""
    amounts = named_sales.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        amounts.groupBy("distributor_name", F.year("sale_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
        .select(
            "distributor_name",
            "year",
            "amounts",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )
