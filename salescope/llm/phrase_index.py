"""Benchmark passages found in training texts through a positional inverted index.

The words of the benchmark's windows are the index's terms. For every window the two rarest
terms in the corpus are looked up: their postings (document, position), moved by the term's
place in the window, are two lists of places where the window could start. The lists are
intersected, and what is left is compared word by word. Postings of common words are never
read, and a window with a word that the corpus lacks ends at once.

Everything is DataFrame functions. A document's hits are intervals, merged by one pass in
order of their starts, so a passage copied many times costs a row for each place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.link_trust import LOWER, UPPER
from salescope.workspace import stored

#: What separates words: ASCII characters other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAPS), ""), F.array().cast("array<string>"))


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item, window) for each distinct run of ``size`` words, or the whole of shorter items."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), plain_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("at"))
        .select("item", F.slice("words", F.col("at"), size).alias("window"))
        .distinct()
    )


def find_windows(docs: DataFrame, benchmark: DataFrame, size: int = 13, slack: int = 3) -> tuple[DataFrame, DataFrame]:
    """Places (doc_id, start, window, exact) where windows occur, and the (item, window) table.

    A place is exact if all its words match in order; others are near matches, whose two
    rarest terms stand at most ``slack`` words from where the window has them.
    """
    items = stored(_windows(benchmark, size), "phrase_windows")
    windows = items.select("window").distinct().withColumn("id", F.xxhash64("window"))
    places = windows.select("id", "window", F.posexplode("window").alias("place", "term"))
    terms = stored(places.select("term").distinct(), "phrase_terms")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words"))
    counts = stored(texts.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("n")), "phrase_terms")
    ordered = (
        places.join(counts, "term")
        .groupBy("id")
        .agg(F.first("window").alias("window"), F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("rarest"))
        .where(F.size("rarest") == F.size("window"))
    )
    pick = lambda k: F.col("rarest")[F.least(F.lit(k), F.size("rarest") - 1)]
    leads = stored(ordered.select("id", "window", pick(0).alias("one"), pick(1).alias("two")), "phrase_leads")
    wanted = stored(leads.select(F.explode(F.array("one.term", "two.term")).alias("term")).distinct(), "phrase_leads")
    # a posting also has the words around it, as far as a window reaches
    postings = stored(
        texts.select("doc_id", "words", F.posexplode("words").alias("position", "term"))
        .join(wanted, "term")
        .select(
            "term",
            "doc_id",
            "position",
            F.least("position", F.lit(size - 1)).alias("before"),
            F.slice("words", F.greatest(F.col("position") - size + 2, F.lit(1)), 2 * size - 1).alias("around"),
        ),
        "phrase_postings",
    )

    def starts(lead: str) -> DataFrame:
        of = leads.select("id", "window", F.col(f"{lead}.term").alias("term"), F.col(f"{lead}.place").alias("place"))
        return postings.join(of, "term").withColumn("start", F.col("position") - F.col("place"))

    first = starts("one").where("start >= 0").withColumn("step", F.floor(F.col("start") / (slack + 1)))
    second = (
        starts("two")
        .select("id", "doc_id", F.col("start").alias("other"), F.floor(F.col("start") / (slack + 1)).alias("at"))
        .select("id", "doc_id", "other", F.explode(F.array(F.col("at") - 1, "at", F.col("at") + 1)).alias("step"))
    )
    same = F.slice("around", F.greatest(F.col("before") - F.col("place") + 1, F.lit(1)), F.size("window")) == F.col("window")
    found = first.join(second, ["id", "doc_id", "step"]).where(F.abs(F.col("start") - F.col("other")) <= slack)
    exact = F.max((F.col("start") == F.col("other")) & same)
    return found.groupBy("doc_id", "start", "id").agg(F.first("window").alias("window"), exact.alias("exact")).drop("id"), items


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, least_share: float = 0.05) -> DataFrame:
    """One row for each document: doc_id, n_words, n_hit (words inside a window's exact
    occurrence), n_items, items_sha256 (of the sorted, comma-joined ids of items found),
    contaminated (n_hit is at least ``least_share`` of n_words) and n_near (items with near
    matches only).

    ``docs`` has distinct integer doc_ids and text, ``benchmark`` item_id and text; other
    columns are ignored. Null or wordless texts have no words and no hits. An item of fewer
    than ``size`` words is one window. Items without an id count as one with an empty id.
    """
    found, items = find_windows(docs, benchmark, size)
    found = stored(found, "phrase_places")
    reached = F.max("end").over(Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    hits = (
        found.where("exact")
        .groupBy("doc_id", "start")
        .agg(F.max(F.col("start") + F.size("window")).alias("end"))
        .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0)))))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    named = (
        found.select("doc_id", "window", "exact").distinct().join(items, "window").groupBy("doc_id", "item").agg(F.max("exact").alias("exact"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"), F.count_if(~F.col("exact")).alias("n_near"))
    )
    counted = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit, share = F.coalesce("n_hit", F.lit(0)).cast("long"), round(1 / least_share)
    return counted.join(hits.join(named, "doc_id", "full"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
