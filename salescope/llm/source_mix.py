"""A training order that mixes sources to target weights.

Sources get weights proportional to their token shares raised to an exponent: 0 makes them all
equal, 1 leaves them as they are, and more favours the large ones. The exponent is found by bisection: the flattest mix in which no
source repeats more often than allowed, or the one that meets a target entropy. With the
token budget, weights become budgets: how many tokens each source gives, in whole passes
over its documents and a part of one more.

Each pass is a permutation of the source's documents by hash. Documents lie along it by
their tokens, and the mix is cut into blocks of equal budget, so every block holds all
sources in the target proportions. Running totals are taken in two steps, within and across
short runs of the permutation, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.workspace import stored

#: Documents in a run of a permutation, on average.
RUN_DOCS = 4096


def _weights(sources: DataFrame, exponent: float) -> tuple[float, float, float]:
    """(sum of the powered shares, most passes if the largest source gets one, entropy)."""
    power = F.pow(F.col("share"), exponent)
    one = sources.agg(F.sum(power).alias("z"), F.max(power / F.col("share")).alias("most"), F.max_by(power / F.col("share"), "share").alias("largest"), F.sum(power * F.log(power)).alias("h")).first()
    return one.z, one.most / one.largest, math.log(one.z) - one.h / one.z


def fit_exponent(sources: DataFrame, most_passes: float, entropy: float | None = None, steps: int = 24) -> float:
    """The exponent for (share) rows, by bisection: the smallest that keeps the repetition
    limit and, with ``entropy`` (in nats), goes down to it. An entropy that equally large sources
    keep out of reach is approached with the largest exponent tried, 64."""
    low, high = 0.0, 1.0
    fits = lambda e: (lambda z, most, h: most <= most_passes and (entropy is None or h <= entropy))(*_weights(sources, e))
    if fits(low):
        return low
    while entropy is not None and high < 64 and not fits(high):
        low, high = high, 2 * high
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame, most_passes: float = 4.0, entropy: float | None = None, budget: int | None = None, block_tokens: int = 1 << 20, seed: int = 0
) -> DataFrame:
    """The training order: block, place, doc_id, source, pass, n_tokens and weight, a row for
    each time that a document is read. Within a block, documents are read by place and doc_id.

    ``docs`` has distinct doc_ids, source and text; tokens are words. Without a ``budget``
    the largest source is read once, so every document is in the mix and none more than
    ``most_passes`` times (rounded up). A null source is a source of its own; a document
    without words counts as one token; other columns are ignored.
    """
    rows = stored(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.greatest(F.lit(1), F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))).cast("long").alias("n_tokens"),
        ),
        "mix_documents",
    )
    sources = rows.groupBy("source").agg(F.sum("n_tokens").alias("total"), F.count("*").alias("n_docs"))
    whole = sources.agg(F.sum("total"), F.sum("n_docs"), F.max("total")).first()
    if whole[0] is None:
        return rows.select(F.lit(0).cast("long").alias("block"), F.lit(0.0).alias("place"), "doc_id", "source", F.lit(0).alias("pass"), "n_tokens", F.lit(0.0).alias("weight"))
    sources = stored(sources.withColumn("share", F.col("total") / whole[0]), "mix_sources")
    exponent = fit_exponent(sources, most_passes, entropy)
    z, *_ = _weights(sources, exponent)
    largest = whole[2] / whole[0]
    budget = budget or whole[2] * z / largest**exponent
    weight = F.pow("share", F.lit(exponent)) / z
    sources = stored(sources.withColumn("weight", weight).withColumn("tokens", F.round(weight * budget).cast("long")), "mix_sources")
    # place in the permutation: run by run, then by hash within a run
    passes = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("tokens") / F.col("total")).cast("int") - 1))
    dealt = (
        rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "n_tokens", "total", "tokens", "weight", "n_docs", F.explode(passes).alias("pass"))
        .withColumn("order", F.xxhash64("doc_id", "pass", F.lit(seed)))
        .withColumn("run", F.floor((F.shiftrightunsigned("order", 11) / 2**53) * F.ceil(F.col("n_docs") / RUN_DOCS)))
    )
    runs = dealt.groupBy("source", "pass", "run").agg(F.sum("n_tokens").alias("here"))
    before = F.coalesce(F.sum("here").over(Window.partitionBy("source", "pass").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.select(F.col("source").alias("of"), F.col("pass").alias("p"), F.col("run").alias("r"), before.alias("before")), "mix_runs")
    inside = Window.partitionBy("source", "pass", "run").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("pass") == F.col("p")) & (F.col("run") == F.col("r"))
    )
    at = F.col("pass") * F.col("total") + F.col("before") + F.col("within")
    blocks = max(1, math.ceil(budget / block_tokens))
    return placed.withColumn("at", at).where("at < tokens").withColumn("place", F.col("at") / F.col("tokens")).select(
        F.floor(F.col("place") * blocks).alias("block"), "place", "doc_id", "source", "pass", "n_tokens", "weight"
    )
