"""URL verdicts from allow and block rules, spread to other hosts over the link graph.

Pages that a rule fits take its verdict. They are also the seeds of two walks over the
graph of hosts: trust starts at hosts by their allowed pages and follows links, as
personalised PageRank; distrust starts at hosts by their blocked pages and goes against
links, as whoever links to bad hosts is suspect. Other pages are blocked when their host's
distrust is more than a given share of both.

A host links to the hosts its pages name in absolute links; a subdomain and its parent
domain link to each other. All counts are per host pair, so a host with many pages is a few
rows by the time anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
#: Walk steps between stored tables, which keep plans short.
STORE_EVERY = 4


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` ("host/path" to "allow" or "block") that fits, as a struct
    (length, rule, verdict), or null. Subdomains of a rule's host fit too."""
    fits = []
    for rule, verdict in rules.items():
        rule_host, slash, rule_path = rule.partition("/")
        at_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(at_host & path.startswith(slash + rule_path), found))
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def _host_links(pages: DataFrame) -> DataFrame:
    named = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to"))
    links = named.select(F.col("host").alias("a"), F.translate("to", UPPER, LOWER).alias("b")).groupBy("a", "b").agg(F.count("*").alias("n"))
    up = pages.select("host").distinct().select(F.col("host").alias("a"), F.regexp_extract("host", r"\A[^.]+\.([^.]+\..+)\z", 1).alias("b"))
    up = up.where("b <> ''").withColumn("n", F.lit(1).cast("long"))
    return links.unionByName(up).unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")).where("a <> b and a <> '' and b <> ''")


def _distance(old: DataFrame, new: DataFrame) -> tuple[float, int]:
    """By how much two tables of scores differ in all, and how many hosts only the new one has."""
    both = old.select("kind", "host", F.col("score").alias("was")).join(new, ["kind", "host"], "full")
    apart = F.sum(F.abs(F.coalesce("was", F.lit(0.0)) - F.coalesce("score", F.lit(0.0))))
    return both.agg(F.coalesce(apart, F.lit(0.0)), F.count_if(F.col("was").isNull())).first()[:]


def host_scores(pages: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(host, trust, distrust) from pages of (host, html, verdict); hosts that no walk
    reaches have no row. The walks go on until they reach no new host and four more steps change
    all scores together by less than ``tolerance``; each walk's scores add up to 1 at most."""
    links = _host_links(pages)
    links = links.select(F.lit("trust").alias("kind"), "a", "b", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "n")
    )
    links = stored(links.groupBy("kind", "a", "b").agg(F.sum("n").alias("n")), "host_links")
    out = links.groupBy("kind", "a").agg(F.sum("n").alias("out"))
    links = stored(links.join(out, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("out")).alias("share")), "host_links")
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    seeds = pages.where("verdict is not null and host <> ''").groupBy(kind.alias("kind"), "host").agg(F.count("*").alias("n"))
    total = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = stored(seeds.join(total, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("start")), "host_seeds")
    start = seeds.select("kind", "host", (F.col("start") * (1 - damping)).alias("score"))
    scores, apart, reached = seeds.select("kind", "host", F.col("start").alias("score")), 1.0, 1
    while apart >= tolerance or reached:
        before = scores
        for _ in range(STORE_EVERY):
            moved = links.join(scores.withColumnRenamed("host", "a"), ["kind", "a"]).select(
                "kind", F.col("b").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")
            )
            scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host_scores")
        apart, reached = _distance(before, scores)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], most_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) for every row of (page_id, url, html).

    ``distrust`` is the host's share of distrust, or null where no walk came; such pages and
    those without a host are allowed unless a rule blocks them. A null url or one without
    ``://`` has an empty host and path; a null html has no links. Other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    parts = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", F.col("fit.verdict"))
    scores = stored(host_scores(parts), "host_scores").select("host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust"))
    judged = F.when(F.col("distrust") > most_distrust, "block").otherwise("allow")
    return parts.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("verdict", judged).alias("verdict"), "distrust"
    )
