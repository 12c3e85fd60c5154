"""Pairs of names within a few edits of each other, without comparing all pairs.

A name is cut into one piece more than there may be edits. At least one piece is then intact in
any name that is close enough, moved by no more places than there are edits. Names are therefore
joined on their lengths, the piece's number and its text, and only the pairs found are measured.
The number of pieces doesn't depend on a name's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.text import name_match_key


def close_pairs(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Every unordered pair of different values of ``name`` at most ``max_edits`` inserted,
    deleted or replaced characters apart: name_a, the first of the two by code point, name_b
    and edits."""
    near = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    numbered = names.select("name").distinct().withColumns({"size": F.length("name"), "piece": F.explode(F.sequence(F.lit(0), F.lit(max_edits)))})
    start = F.expr(f"piece * size div {max_edits + 1}").cast("int")
    width = (F.expr(f"(piece + 1) * size div {max_edits + 1}").cast("int") - start)
    whole = numbered.select(F.col("name").alias("other"), "size", "piece", F.substring("name", start + 1, width).alias("text"))

    # the longer name of a pair is searched for the pieces of names up to its own length
    searched = numbered.withColumnRenamed("size", "own").withColumn("size", F.explode(F.sequence(F.greatest(F.col("own") - max_edits, F.lit(0)), "own")))
    searched = searched.withColumn("shift", F.explode(near)).withColumn("at", start + F.col("shift")).where((F.col("at") >= 0) & (F.col("at") + width <= F.col("own")))
    found = searched.select("name", "size", "piece", F.substring("name", F.col("at") + 1, width).alias("text")).join(whole, ["size", "piece", "text"])
    pairs = found.where("name <> other").select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b")).distinct()
    return pairs.withColumn("edits", F.levenshtein("name_a", "name_b", max_edits)).where("edits >= 0")


def misspelt_seller_names(sales: DataFrame, max_edits: int = 2) -> DataFrame:
    """Close pairs of seller names, with case, Unicode form and white space folded, with their
    numbers of sales rows and the distributors that have sales under both."""
    sellers = sales.where("seller_name is not null").groupBy("seller_name", "distributor_id").agg(F.count("*").alias("rows"))
    keys = sellers.select("seller_name").distinct().withColumn("name", name_match_key("seller_name")).where("name <> ''")
    keyed = sellers.join(keys, "seller_name").groupBy("name", "distributor_id").agg(F.sum("rows").alias("rows"))
    pairs = close_pairs(keyed, max_edits)
    counts = keyed.groupBy("name").agg(F.sum("rows").alias("rows"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}")), f"name_{side}")
    at = [keyed.select(F.col("name").alias(f"name_{side}"), F.col("distributor_id").alias("at")) for side in ("a", "b")]
    shared = pairs.select("name_a", "name_b").join(at[0], "name_a").join(at[1], ["name_b", "at"])
    shared = shared.groupBy("name_a", "name_b").agg(F.count("*").alias("shared"))
    return pairs.join(shared, ["name_a", "name_b"], "left").select(
        "name_a", "name_b", "edits", "rows_a", "rows_b", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_distributors")
    )
