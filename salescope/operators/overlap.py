"""Customers and selling days that distributors have in common.

A distributor's selling days are kept as bit masks, one for each block of 64 days. The days on
which any of a set of distributors sold are the masks' bitwise or, so they can be counted for
any set, from the stored masks alone.

Customers are grouped by the set of distributors that they buy from before any pair is formed,
so customers with the same distributors count as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_masks(active: DataFrame) -> DataFrame:
    """One row per distributor name and block of 64 days with selling days: the block's number
    and its mask, with a bit for each selling day."""
    day = F.unix_date("sale_date")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day, F.lit(64)).cast("int"))
    return active.groupBy("distributor_name", F.floor(day / 64).alias("block")).agg(F.bit_or(bit).alias("days"))


def days_of_any(masks: DataFrame, groups: DataFrame) -> DataFrame:
    """How many days at least one member of each group sold on. ``groups`` has a group and a
    distributor_name for each member; groups that never sold are left out."""
    together = groups.join(masks, "distributor_name").groupBy("group", "block").agg(F.bit_or("days").alias("days"))
    return together.groupBy("group").agg(F.sum(F.bit_count("days")).cast("bigint").alias("days"))


def distributor_overlap(named_sales: DataFrame, masks: DataFrame) -> DataFrame:
    """Every pair of distributor names with a customer in common: the customers of each and of
    both, and the days on which both or either sold. ``masks`` has their ``day_masks``."""
    customers = named_sales.where("distributor_name is not null").groupBy("customer_id").agg(F.array_sort(F.collect_set("distributor_name")).alias("names"))
    sets = customers.groupBy("names").agg(F.count("*").alias("customers"))
    own = sets.select(F.explode("names").alias("name"), "customers").groupBy("name").agg(F.sum("customers").alias("customers"))
    firsts = sets.select("customers", "names", F.posexplode("names").alias("at", "distributor_a"))
    pairs = firsts.select("customers", "distributor_a", F.explode(F.expr("slice(names, at + 2, size(names))")).alias("distributor_b"))
    pairs = pairs.groupBy("distributor_a", "distributor_b").agg(F.sum("customers").alias("shared_customers"))

    pair = F.struct("distributor_a", "distributor_b")
    members = pairs.select(pair.alias("group"), F.explode(F.array("distributor_a", "distributor_b")).alias("distributor_name"))
    either = days_of_any(masks, members).select("group.*", F.col("days").alias("days_either"))
    sold = masks.groupBy("distributor_name").agg(F.sum(F.bit_count("days")).cast("bigint").alias("days"))
    for side in ("a", "b"):
        name = f"distributor_{side}"
        pairs = pairs.join(own.select(F.col("name").alias(name), F.col("customers").alias(f"customers_{side}")), name)
        pairs = pairs.join(sold.select(F.col("distributor_name").alias(name), F.col("days").alias(f"days_{side}")), name, "left")
    days = {name: F.coalesce(name, F.lit(0).cast("bigint")) for name in ("days_a", "days_b", "days_either")}
    return pairs.join(either, ["distributor_a", "distributor_b"], "left").select(
        "distributor_a",
        "distributor_b",
        "customers_a",
        "customers_b",
        "shared_customers",
        (days["days_a"] + days["days_b"] - days["days_either"]).alias("days_both"),
        days["days_either"].alias("days_either"),
    )
