"""Rankings over any date ranges from totals of nested blocks of days.

Days are grouped into blocks of 1, 2, 4, 8 ... days, each made of two of the level below. Any
range of n days is a union of at most two blocks a level, about 2 log2(n) in all, so many
overlapping ranges share the sums of their blocks, and a range of a year reads as few rows as
one of some days. Blocks that no range needs are never added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.money import merge_parts, rounded_total, sum_parts
from salescope.operators.rankings import seller_order, top_n_per_group

#: Days before day 0 of the block numbers, so that no date has a negative one.
OFFSET = 719_528


def range_blocks(ranges: DataFrame, levels: int) -> DataFrame:
    """The blocks that make up each (from_date, to_date), both days included: level and block.
    No range has two to the power of ``levels`` days or more.
    A range that ends before it starts has none, and one listed twice counts once."""
    start, end = F.unix_date("from_date") + OFFSET, F.unix_date("to_date") + OFFSET + 1
    width = F.expr("shiftleft(1L, level)")
    each = ranges.distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    # the blocks of a level that lie in the range, without those of pairs that the next level has
    inside = each.withColumns({"low": F.ceil(start / width).cast("bigint"), "high": F.floor(end / width).cast("bigint")})
    first = F.when((F.col("low") % 2 == 1) & (F.col("low") < F.col("high")), F.col("low"))
    last = F.when((F.col("high") % 2 == 1) & (F.col("low") + F.col("low") % 2 < F.col("high")), F.col("high") - 1)
    return inside.select("from_date", "to_date", "level", F.explode(F.array_compact(F.array(first, last))).alias("block"))


def top_sellers_in_ranges(named_sales: DataFrame, ranges: DataFrame, longest: int, n: int = 10) -> DataFrame:
    """The top ``n`` (distributor, seller) pairs by amount of each (from_date, to_date) in
    ``ranges``, with the order and tie rules of the other rankings. No range has more than
    ``longest`` days."""
    pair = ["distributor_name", "seller_name"]
    levels = longest.bit_length()
    blocks = range_blocks(ranges, levels)
    needed = blocks.select("level", "block").distinct()
    days = named_sales.groupBy("sale_date", *pair).agg(sum_parts("amount").alias("amount"))
    days = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).withColumn("block", F.expr(f"shiftright(unix_date(sale_date) + {OFFSET}L, level)"))
    wanted = days.join(needed, ["level", "block"])
    totals = wanted.groupBy("level", "block", *pair).agg(merge_parts("amount").alias("amount"))
    summed = blocks.join(totals, ["level", "block"])
    ranked = summed.groupBy("from_date", "to_date", *pair).agg(rounded_total(summed, "amount").alias("total_amount"))
    top = top_n_per_group(ranked, ["from_date", "to_date"], seller_order(), n)
    return top.select("from_date", "to_date", F.col("rank").cast("int").alias("rank"), *pair, "total_amount")
