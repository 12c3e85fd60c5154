"""Published copies of reports that receive only the rows that changed.

A copy is a log of changes on Parquet: each publication appends the inserted, updated and
deleted rows as one batch, and readers take the latest version of each key. The next state is
always compared with what readers see, so a publication that failed is simply run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators import activity, customers, rankings
from salescope.operators.cleaning import clean_distributors, clean_sales
from salescope.operators.enrich import name_sales
from salescope.sources.feeds import read_distributor_feed, read_sale_feed
from salescope.sources.logtable import BATCH, append_batch, log_exists, read_log
from salescope.workspace import new_run_dir, stored

CHANGE = "_change"

#: The reports that are published and their keys.
REPORT_KEYS = {
    "new_customer_months": ["distributor_name", "customer_id", "year_month"],
    "selling_days": ["distributor_name", "year_month"],
    "top_sellers_monthly": ["month", "rank"],
    "top_sellers_quarterly": ["quarter", "rank"],
    "top_sellers_annual": ["year", "rank"],
}


def row_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The rows to insert, update or delete so that ``old`` becomes ``new``, with the kind of
    change in ``_change``. NULL keys equal each other; a deleted row has its old values."""

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*keys).alias(f"{name}_key"), F.struct(*new.columns).alias(name))

    both = side(old, "old").join(side(new, "new"), F.col("old_key") == F.col("new_key"), "full")
    kind = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.col("old") != F.col("new"), "updated")
    changed = both.withColumn(CHANGE, kind).where(F.col(CHANGE).isNotNull())
    return changed.select(F.coalesce("new", "old").alias("row"), CHANGE).select("row.*", CHANGE)


class PublishedTable:
    """A published copy under ``path`` whose rows are told apart by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys

    def read(self) -> DataFrame | None:
        """The copy as it stands, or None before the first publication."""
        if not log_exists(self.spark, self.path):
            return None
        newest = Window.partitionBy(*self.keys).orderBy(F.desc(BATCH))
        log = read_log(self.spark, self.path).withColumn("_version", F.row_number().over(newest))
        return log.where((F.col("_version") == 1) & (F.col(CHANGE) != "deleted")).drop("_version", CHANGE, BATCH)

    def publish(self, report: DataFrame) -> DataFrame:
        """Bring the copy up to date; one row of inserted, updated, deleted and unchanged."""
        report = stored(report, "publish_staging")
        old, batch = self.read(), 0
        if old is None:
            old = report.limit(0)
        else:
            batch = read_log(self.spark, self.path).agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0] + 1
        append_batch(row_changes(old, report, self.keys), self.path, batch)
        written = read_log(self.spark, self.path).where(F.col(BATCH) == batch)
        counts = written.agg(*[F.count_if(F.col(CHANGE) == kind).alias(kind) for kind in ("inserted", "updated", "deleted")])
        return counts.withColumn("unchanged", F.lit(report.count()) - F.col("inserted") - F.col("updated"))


def publish_reports(sales: DataFrame, distributors: DataFrame, output_dir: str) -> DataFrame:
    """Publish the five reports over clean tables; one row of change counts for each."""
    named = name_sales(sales, distributors)
    amounts = stored(rankings.seller_month_amounts(named), "seller_months")
    reports = {
        "new_customer_months": customers.new_customer_months(sales, distributors),
        "selling_days": activity.selling_days(named),
        "top_sellers_monthly": rankings.top_sellers(amounts, "month"),
        "top_sellers_quarterly": rankings.top_sellers(amounts, "quarter"),
        "top_sellers_annual": rankings.top_sellers(amounts, "year"),
    }
    counts = [
        PublishedTable(sales.sparkSession, f"{output_dir}/{name}", REPORT_KEYS[name]).publish(report).select(F.lit(name).alias("report"), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_report_changes(
    spark: SparkSession, source_dir: str, published_at: dt.datetime | None = None, output_dir: str | None = None
) -> DataFrame:
    """How much the reports changed since ``published_at``: publish them as they stood then, by
    default 365 days before the latest delivery, and bring that copy up to date."""
    out = output_dir or new_run_dir(spark, "published_reports")
    feed = read_sale_feed(spark, source_dir)
    distributors = stored(clean_distributors(read_distributor_feed(spark, source_dir)), "distributors")
    then = F.lit(published_at).cast("timestamp")
    if published_at is None:
        latest = feed.agg(F.max(F.unix_micros("received_at"))).first()[0]
        then = F.timestamp_micros(F.lit(latest).cast("long")) - F.expr("INTERVAL 365 DAYS")
    publish_reports(stored(clean_sales(feed.where(F.col("received_at") <= then)), "sales"), distributors, out)
    return publish_reports(stored(clean_sales(feed), "sales"), distributors, out)
