"""One real distributor for every distributor code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.text import name_match_key
from salescope.operators.components import connected_components


def resolve_distributors(distributors: DataFrame) -> DataFrame:
    """The group of each distributor id: ids whose names share a match key belong together,
    and so do ids that are linked through others.

    A group is known by its smallest id and that id's first name. A missing or blank name
    links nothing. Sales named through this table count once each."""
    names = distributors.select("distributor_name").distinct().withColumn("match_key", name_match_key("distributor_name"))
    keyed = distributors.join(names.where("match_key <> ''"), "distributor_name").select("distributor_id", "match_key")
    least = keyed.groupBy("match_key").agg(F.min("distributor_id").alias("b"))
    groups = connected_components(keyed.join(least, "match_key").select(F.col("distributor_id").alias("a"), "b"))
    ids = distributors.groupBy("distributor_id").agg(F.min("distributor_name").alias("name"))
    grouped = ids.join(groups, ids.distributor_id == groups.node, "left").select(
        "distributor_id", F.coalesce("component", "distributor_id").alias("group_id"), "name"
    )
    described = grouped.groupBy("group_id").agg(
        F.max(F.when(F.col("distributor_id") == F.col("group_id"), F.col("name"))).alias("group_name"),
        F.count(F.lit(1)).alias("ids_in_group"),
    )
    return grouped.join(described, "group_id").select("distributor_id", "group_id", "group_name", "ids_in_group")
