"""Lines that an earlier line repeats, exactly or nearly, by an exact set-similarity join.

A line's tokens are its 5-word shingles, or the whole line if it is shorter. A line goes when
an earlier one, in order of doc_id and line number, has a Jaccard similarity of at least the
threshold with it. Lines are judged on the input, not on what is left of it.

1. Lines with equal token sets are one set, known by its earliest line.
2. Two similar sets share several of their first tokens in any common order, so a set whose
   first tokens are nearly all its own is alone. This drops nearly all lines.
3. The others order their tokens by rarity. Sets that share one of their rarest tokens are
   compared if their lengths and the token's places in both leave enough to share. Each is
   first compared with the earliest set of each token; only those not removed by that meet
   the rest. So a large group of near copies never forms all its pairs.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.link_trust import LOWER, UPPER
from salescope.workspace import stored

#: White space that separates words as a space does.
OTHER_SPACES = r"[\x09-\x0D]"
#: First tokens that a line must share with others to be compared with them. Each one more
#: lengthens the list of first tokens by one and leaves fewer lines.
FIRST_SHARED = 4


def shingles(line: Column, size: int = 5) -> Column:
    """The sorted distinct codes of a line's runs of ``size`` words; empty without words."""
    # lower() is much faster than translate(), and the same for a line of ASCII characters
    lowered = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))
    # so is a split at single spaces than one at a pattern
    spaced = F.when(line.rlike(OTHER_SPACES), F.regexp_replace(lowered, OTHER_SPACES, " ")).otherwise(lowered)
    words = F.array_remove(F.split(spaced, " "), "")

    def runs(words: Column) -> Column:
        # past the end there are nulls, which a hash skips: a short line gets one code
        return F.transform(words, lambda word, at: F.xxhash64(word, *[F.get(words, at + k) for k in range(1, size)]))

    # an array of one binds the words to a name, so they are split once a line
    codes = F.transform(F.array(words), lambda words: F.slice(runs(words), F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))))[0]
    # outside of the functions above, these two run as compiled code
    return F.sort_array(F.array_distinct(codes))


def _with_codes(lines: DataFrame, size: int) -> DataFrame:
    """``lines`` with codes in place of line; exploding an array of one keeps the codes from being computed anew
    wherever they are used."""
    return lines.select(*[c for c in lines.columns if c != "line"], F.explode(F.array(shingles(F.col("line"), size))).alias("codes"))


def _lines(docs: DataFrame) -> DataFrame:
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.select(F.struct("doc_id", "line_no").alias("line_id"), "line")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The later lines of those (later, earlier) pairs that reach the threshold."""
    one = sets.select(F.col("line_id").alias("later"), F.col("codes").alias("x"))
    two = sets.select(F.col("line_id").alias("earlier"), F.col("codes").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - shared
    return pairs.join(one, "later").join(two, "earlier").where(100 * shared >= threshold * union).select("later").distinct()


def repeated_lines(docs: DataFrame, threshold: int = 75, size: int = 5) -> DataFrame:
    """(doc_id, line_no) of the lines to remove; line numbers start at 0."""
    needed = lambda n: F.ceil(n * threshold / 100)
    prefix = lambda codes, n, more: F.slice(codes, F.lit(1), (F.size(codes) - needed(n) + more).cast("int"))
    lines = _with_codes(_lines(docs), size).where(F.size("codes") > 0)
    n = F.size("codes")
    sets = stored(lines.select("line_id", F.xxhash64("codes").alias("set_id"), n.alias("n"), prefix("codes", n, FIRST_SHARED).alias("first")), "line_sets")
    earliest = sets.groupBy("set_id").agg(F.min(F.struct("line_id", "n", "first")).alias("line"))
    earliest = stored(earliest.select("set_id", "line.*"), "line_earliest")
    alone = F.count("*").over(Window.partitionBy("code")) == 1
    met = earliest.select("set_id", F.explode("first").alias("code")).withColumn("alone", alone).where("not alone").groupBy("set_id").agg(F.count("*").alias("met"))
    hopeful = stored(met.join(earliest, "set_id").where(F.col("met") >= F.least(F.lit(FIRST_SHARED), needed(F.col("n")))).select("line_id", "set_id"), "line_hopeful")
    full = stored(_with_codes(_lines(docs).join(hopeful.hint("merge"), "line_id"), size), "line_hopeful")
    tokens = full.select("set_id", F.explode("codes").alias("code"))
    shared = stored(tokens.groupBy("code").agg(F.count("*").alias("df")).where("df > 1"), "line_tokens")
    # tokens of one line only come first in the order, and no partner has them
    ranked = (
        tokens.join(shared, "code")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("df", "code"))).alias("t"))
        .join(full.select("set_id", "line_id", n.alias("n")), "set_id")
        .where(F.size("t") >= needed(F.col("n")))
        .select("line_id", "n", F.size("t").alias("m"), F.posexplode(prefix("t", F.col("n"), 1)).alias("place", "t"))
    )
    rarest = stored(ranked.select(F.col("t.code").alias("code"), "line_id", "n", (F.col("m") - F.col("place")).alias("rest")), "line_rarest")
    heads = stored(rarest.groupBy("code").agg(F.min("line_id").alias("earlier"), F.count("*").alias("df")).where("df > 1"), "line_rarest")
    pairs = rarest.join(heads, "code").where("line_id > earlier").select(F.col("line_id").alias("later"), "earlier").distinct()
    near = stored(_similar(pairs, full, threshold), "line_near")
    left = rarest.join(near, F.col("line_id") == F.col("later"), "left_anti").select("code", F.col("line_id").alias("later"), F.col("n").alias("a"), F.col("rest").alias("p"))
    others = rarest.select("code", F.col("line_id").alias("earlier"), F.col("n").alias("b"), F.col("rest").alias("q"))
    fits = (
        (F.col("later") > F.col("earlier"))
        & (100 * F.least("a", "b") >= threshold * F.greatest("a", "b"))
        & ((100 + threshold) * F.least("p", "q") >= threshold * (F.col("a") + F.col("b")))
    )
    # the places bound what is shared from the first common token on, so one such token fits
    more = left.join(others, "code").where(fits).select("later", "earlier").distinct()
    found = near.unionByName(_similar(more, full, threshold)).distinct()
    # of a set that stays, the earliest line stays
    first = earliest.select("set_id", F.col("line_id").alias("earliest")).join(found, F.col("earliest") == F.col("later"), "left")
    return sets.join(first, "set_id").where("later is not null or line_id <> earliest").select("line_id.*")


def remove_repeated_lines(docs: DataFrame, threshold: int = 75, size: int = 5) -> DataFrame:
    """``docs`` with the repeated lines cut from text, and n_lines and n_removed.

    ``docs`` has distinct integer doc_ids and text; other columns are kept as they are.
    Lines without words always stay. A null text stays null with no lines. A text whose
    lines are all repeated becomes empty.
    """
    gone = stored(repeated_lines(docs, threshold, size), "line_removed")
    gone = gone.groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")).withColumnRenamed("doc_id", "_of")
    lines, removed = F.split("text", "\n"), F.coalesce("_gone", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(lines, lambda _, at: ~F.array_contains("_gone", at)), "\n")
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    result = docs.join(gone.hint("merge"), F.col("doc_id") == F.col("_of"), "left").select(
        *rest,
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
    )
    return result.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
