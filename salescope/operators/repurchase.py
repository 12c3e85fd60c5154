"""How likely each customer of a distributor is to buy again soon.

A customer's history is reduced to how often and how recently they bought. Earlier days
serve as practice: histories up to such a day fall into cells of alike customers, and the share
of a cell that bought within the horizon after it is the estimate for customers who are in
that cell now. Small cells lean on the wider cell around them. All of it is counting, so
the result doesn't depend on the order of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["distributor_id", "customer_id"]
#: Cells from wide to narrow; each narrows the one before it.
CELLS = [["silence"], ["silence", "purchases"], ["silence", "purchases", "pace"]]


def _histories(sales: DataFrame, cuts: list[dt.date], horizon: int) -> DataFrame:
    """A row for each pair and each of ``cuts`` up to which it had bought, numbered by cut."""
    day = F.col("sale_date")

    def until(cut: dt.date) -> Column:
        seen = F.when(day <= F.lit(cut), day)
        after = (day > F.lit(cut)) & (day <= F.lit(cut + dt.timedelta(days=horizon)))
        return F.struct(F.count(seen).alias("n"), F.min(seen).alias("first"), F.max(seen).alias("last"), (F.count_if(after) > 0).alias("bought"))

    pairs = sales.groupBy(*PAIR).agg(*[until(cut).alias(f"cut_{k}") for k, cut in enumerate(cuts)])
    ends = F.array(*[F.struct(F.lit(k).alias("cut"), F.lit(cut).alias("day"), F.col(f"cut_{k}").alias("was")) for k, cut in enumerate(cuts)])
    rows = pairs.select(*PAIR, F.inline(ends)).where("was.n > 0").select(*PAIR, "cut", "day", "was.*")
    silent, span = F.date_diff("day", "last"), F.date_diff("last", "first")
    return rows.select(
        *PAIR,
        "cut",
        "bought",
        F.floor(2 * F.log2(1 + silent / 7)).alias("silence"),
        F.floor(2 * F.log2("n")).alias("purchases"),
        F.floor(F.log2(1 + span / F.col("n"))).alias("pace"),
    )


def next_purchase_scores(sales: DataFrame, as_of: dt.date, horizon: int = 90, practice: int = 4, lean: float = 20.0) -> DataFrame:
    """(distributor_id, customer_id, probability, bought) for every pair with a sale up to ``as_of``.

    ``probability`` estimates a sale in the ``horizon`` days after ``as_of`` and is learned from
    ``practice`` earlier days, each a horizon apart, so from no later sale. ``bought`` tells what
    happened. ``lean`` is the number of customers by which a cell trusts the wider one; without
    any earlier history all probabilities are one half."""
    cuts = [as_of - dt.timedelta(days=horizon * k) for k in range(practice + 1)]
    rows = _histories(sales, cuts, horizon)
    known = rows.where("cut > 0").groupBy(*CELLS[-1]).agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("hits"))
    scored = rows.where("cut = 0").withColumn("probability", F.lit(0.5))
    for cell in CELLS:
        scored = scored.join(known.groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), cell, "left")
        leaning = (F.coalesce("hits", F.lit(0)) + lean * F.col("probability")) / (F.coalesce("n", F.lit(0)) + lean)
        scored = scored.withColumn("probability", leaning).drop("n", "hits")
    return scored.select(*PAIR, "probability", "bought")
