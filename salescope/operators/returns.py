"""Matching returned units to the purchases that they came from, oldest purchase first.

Bought units of a customer at a distributor are numbered in order of purchase, and so are the
returned units that find one. Both numberings are running totals, so each purchase and each
return is an interval of unit numbers, and a return comes from the purchases whose intervals
overlap its own. The intervals are cut at each other's ends by one sort a customer; no return
is compared with every purchase. Sales are added up by day and seller before that, so even a
customer with most of the sales has no more rows than days and sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS = ["distributor_id", "customer_id"]
#: Units are added with 10 decimals.
UNITS = T.DecimalType(28, 10)


def match_returns(sales: DataFrame) -> DataFrame:
    """Returned units per (distributor, customer, return day, purchase day, seller).

    A row with a positive quantity buys units, one with a negative quantity returns them.
    A return takes the oldest units bought up to its own day and not yet returned. Units for
    which none is left have no purchase day and seller, and are never matched later."""
    quantity = F.col("quantity").try_cast(UNITS)
    moved = sales.where(quantity != 0).groupBy(*KEYS, "sale_date", "seller_name").agg(
        F.sum(F.greatest(quantity, F.lit(0))).alias("bought"), F.sum(F.greatest(-quantity, F.lit(0))).alias("returned")
    )

    # A purchase ends at the number of units bought until then.
    in_order = Window.partitionBy(*KEYS).orderBy("sale_date", F.col("seller_name").asc_nulls_first())
    purchases = moved.where("bought > 0").select(
        *KEYS,
        F.sum("bought").over(in_order).alias("end"),
        F.struct(F.col("sale_date").alias("purchase_date"), "seller_name").alias("purchase"),
        F.lit(None).cast("date").alias("return_date"),
    )

    # Units returned beyond those bought so far are lost for good, so the number lost until a
    # day is the largest excess of any day until then.
    days = moved.groupBy(*KEYS, "sale_date").agg(F.sum("bought").alias("bought"), F.sum("returned").alias("returned"))
    by_day = Window.partitionBy(*KEYS).orderBy("sale_date")
    days = days.withColumns({"all_bought": F.sum("bought").over(by_day), "all_returned": F.sum("returned").over(by_day)})
    days = days.withColumn("lost", F.greatest(F.max(F.col("all_returned") - F.col("all_bought")).over(by_day), F.lit(0)))
    days = days.withColumn("lost_now", F.col("lost") - F.lag("lost", 1).over(by_day))
    days = days.withColumn("lost_now", F.coalesce("lost_now", "lost")).where("returned > 0")
    returns = days.where("returned > lost_now").select(
        *KEYS, (F.col("all_returned") - F.col("lost")).alias("end"), F.lit(None).cast(purchases.schema["purchase"].dataType).alias("purchase"), F.col("sale_date").alias("return_date")
    )

    # From the last unit to the first, each stretch between two ends belongs to the purchase
    # and the return that end soonest after it.
    backwards = Window.partitionBy(*KEYS).orderBy(F.col("end").desc())
    stretches = purchases.unionByName(returns).select(
        *KEYS,
        F.last("purchase", ignorenulls=True).over(backwards).alias("purchase"),
        F.last("return_date", ignorenulls=True).over(backwards).alias("return_date"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("units"),
    )
    matched = stretches.where("units > 0 and return_date is not null").select(*KEYS, "return_date", "purchase.purchase_date", "purchase.seller_name", "units")
    unmatched = days.where("lost_now > 0").select(
        *KEYS, F.col("sale_date").alias("return_date"), F.lit(None).cast("date").alias("purchase_date"), F.lit(None).cast("string").alias("seller_name"), F.col("lost_now").alias("units")
    )
    return matched.unionByName(unmatched).withColumn("returned_quantity", F.col("units").cast("double")).drop("units")
