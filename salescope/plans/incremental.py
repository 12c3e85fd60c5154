"""Incremental jobs: merge new deliveries into stored tables, resumable after a stop.

A delivery is the set of sale_feed rows sharing one received_at instant. Pending
deliveries (those after the last applied instant) are cut into batches at exact
received_at values taken from an approximate quantile of the pending arrivals, so a
delivery is never split and batches hold similar numbers of rows; the driver only ever
sees the few cut points.

For each batch, in order:

1. the batch is cleaned, and only tuples not yet stored are kept (one grouping together with
   the stored rows of the months the batch touches, read with partition pruning);
2. those rows are appended to the sales table, partitioned by sale month;
3. the maintained reports append their changes: daily net totals and the selling-days
   rows of touched (name, month) pairs, and earlier first purchases of
   (distributor, customer) pairs;
4. a ledger row records the batch, its last arrival instant and its commit id.

Every row written in step 2 and 3 carries the commit id of its attempt, and readers keep
only committed ids. A stop anywhere before step 4 leaves rows no reader will see, and the
restart redoes the batch under a new commit id, so nothing is lost or applied twice, and
no file is ever rewritten or deleted.

Each sale is stored with the arrival of its first row, so the sales and the selling-days
report can be read as they stood after any delivery, not only at the ends of batches.

Batches leave small files. After some batches, every table is written anew, without the rows
that later ones replaced, into the folders of the next generation, and one ledger row commits
all of them. Readers only open the newest generation in the ledger, so the number of files
that they read stays bounded, and a stop before that row leaves the old generation in use.
Folders of earlier generations are no longer read and may be removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import month_label
from salescope.operators import activity, history
from salescope.operators.cleaning import kept_sales_rows
from salescope.operators.enrich import name_sales
from salescope.plans.tables import clean_tables
from salescope.schemas import SALES_FIELDS, SALES_SCHEMA, SELLING_DAYS_COLUMNS
from salescope.sources.feeds import read_sale_feed
from salescope.sources.logtable import latest_rows, log_exists
from salescope.workspace import new_run_dir

COMMIT = "commit_id"
GENERATION = "generation"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("last_received_at", T.TimestampType()),
        T.StructField(COMMIT, T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField(GENERATION, T.IntegerType()),
    ]
)


class IncrementalStore:
    """Stored clean sales plus the reports kept current with them, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, distributors: DataFrame | None = None, reports: tuple[str, ...] = (), compact_after: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.distributors = distributors
        self.reports = reports
        self.compact_after = compact_after
        if reports and distributors is None:
            raise ValueError("maintained reports need the distributor table")

    # -------------------------------------------------------------- paths and reads

    def _path(self, name: str, generation: int) -> str:
        return f"{self.root}/{name}/{GENERATION}={generation}"

    def ledger(self) -> DataFrame:
        """The committed batches of the newest generation."""
        path = f"{self.root}/ledger"
        if not log_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(path)
        return ledger.where(F.col(GENERATION) == ledger.agg(F.max(GENERATION)).scalar())

    def generation(self) -> int:
        return self.ledger().agg(F.max(GENERATION)).first()[0] or 0

    def _committed(self, name: str) -> DataFrame | None:
        ledger = self.ledger()
        path = self._path(name, self.generation())
        if not log_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).join(ledger.select(COMMIT), COMMIT, "left_semi")

    def dated_sales(self) -> DataFrame:
        """The stored clean sales, each tuple once, with the arrival of its first row."""
        stored = self._committed("sales")
        if stored is None:
            return self.spark.createDataFrame([], SALES_SCHEMA).withColumn(history.VALID_FROM, F.lit(None).cast("timestamp"))
        return stored.select(*SALES_FIELDS, history.VALID_FROM)

    def sales(self, as_of: dt.datetime | None = None) -> DataFrame:
        """The stored clean sales, as they stood at an instant if one is given."""
        dated = self.dated_sales()
        return dated.select(*SALES_FIELDS) if as_of is None else history.as_of(dated, F.lit(as_of))

    def selling_days_history(self) -> DataFrame:
        """The selling-days report as it stood after each delivery."""
        return history.selling_days_history(name_sales(self.dated_sales(), self.distributors))

    def selling_days(self) -> DataFrame:
        """The stored selling-days table: the latest committed row per (name, month)."""
        log = self._committed("selling_days")
        if log is None:
            return self.spark.createDataFrame([], activity_schema())
        return _latest_report(log)

    def new_customer_months(self) -> DataFrame:
        """The stored long-form new-customer table: for each (code, customer) its current
        first month, given to every name of the code."""
        log = self._committed("first_seen")
        if log is None:
            return self.spark.createDataFrame([], "distributor_name string, customer_id int, year_month string")
        firsts = log.groupBy("distributor_id", "customer_id").agg(F.min("first_sale_date").alias("first_sale_date"))
        return (
            name_sales(firsts, self.distributors)
            .select("distributor_name", "customer_id", month_label("first_sale_date").alias("year_month"))
            .distinct()
        )

    def last_applied(self) -> tuple[dt.datetime | None, int]:
        """The last applied arrival instant (None before the first batch) and batch number."""
        row = self.ledger().agg(F.max("last_received_at"), F.max("batch")).first()
        return row[0], (row[1] if row[1] is not None else 0)

    # -------------------------------------------------------------- applying

    def pending(self, feed: DataFrame) -> DataFrame:
        last, _ = self.last_applied()
        return feed if last is None else feed.where(F.col("received_at") > F.lit(last))

    def cut_points(self, pending: DataFrame, batches: int) -> list:
        """At most ``batches`` received_at values splitting the pending rows into runs of
        similar size; each is an actual arrival instant, so deliveries stay whole."""
        if batches <= 1:
            last = pending.agg(F.max("received_at")).first()[0]
            return [] if last is None else [last]
        qs = [i / batches for i in range(1, batches)] + [1.0]
        row = pending.agg(F.percentile_approx(F.unix_micros("received_at"), qs, 10_000).alias("q")).first()
        if row["q"] is None:
            return []
        return [dt.datetime.fromtimestamp(us / 1e6, tz=dt.timezone.utc) for us in sorted(set(row["q"]))]

    def apply(self, feed: DataFrame, batches: int = 6, max_batches: int | None = None) -> int:
        """Apply pending deliveries of ``feed`` in up to ``batches`` batches (stopping after
        ``max_batches``); returns the number of batches applied."""
        pending = self.pending(feed)
        applied = 0
        lower = self.last_applied()[0]
        for upper in self.cut_points(pending, batches):
            if max_batches is not None and applied >= max_batches:
                break
            rows = feed.where(F.col("received_at") <= F.lit(upper))
            if lower is not None:
                rows = rows.where(F.col("received_at") > F.lit(lower))
            self._apply_batch(rows, upper)
            if self.ledger().count() > self.compact_after:
                self.compact()
            lower = upper
            applied += 1
        return applied

    def _apply_batch(self, rows: DataFrame, upper) -> None:
        batch, generation = self.last_applied()[1] + 1, self.generation()
        commit = f"{batch:08d}-{uuid.uuid4().hex[:12]}"
        months = [r[0] for r in kept_sales_rows(rows).select(_month_key("sale_date")).distinct().collect()]
        stored = self._committed("sales")
        if stored is not None and months:
            existing = stored.where(F.col("sale_month").isin(months)).select(*SALES_FIELDS, history.VALID_FROM)
            added = history.newly_dated_sales(rows, existing)
        else:
            added = history.dated_sales(rows)
        added = added.withColumns({"sale_month": _month_key("sale_date"), COMMIT: F.lit(commit)}).persist()
        n_added = added.count()
        self._append(added, "sales", generation)

        if "selling_days" in self.reports and months:
            self._update_selling_days(added, batch, commit, months, generation)
        if "new_customers" in self.reports:
            self._update_first_seen(added, commit, generation)

        self._commit(batch, upper, commit, n_added, generation)
        added.unpersist()

    def _append(self, rows: DataFrame, name: str, generation: int) -> None:
        """Append rows, by month if they have one, with few files a month."""
        by_month = "sale_month" in rows.columns
        writer = (rows.hint("rebalance", "sale_month") if by_month else rows).write.mode("append")
        (writer.partitionBy("sale_month") if by_month else writer).parquet(self._path(name, generation))

    def _commit(self, batch: int, upper, commit: str, n_added: int, generation: int) -> None:
        row = self.spark.createDataFrame([(batch, upper, commit, n_added, generation)], LEDGER_SCHEMA)
        row.coalesce(1).write.mode("append").partitionBy(GENERATION).parquet(f"{self.root}/ledger")

    def compact(self) -> None:
        """Write every table anew into the next generation, each key once."""
        upper, batch = self.last_applied()
        n_rows = self.ledger().agg(F.sum("rows_added")).first()[0]
        generation, commit = self.generation() + 1, f"{batch:08d}-{uuid.uuid4().hex[:12]}"
        tables = {name: self._committed(name) for name in ("sales", "daily_totals", "selling_days", "first_seen")}
        newest = {
            "sales": lambda log: log.drop(COMMIT),
            "daily_totals": lambda log: activity.merged_daily_parts(log, ["distributor_name", "sale_date", "sale_month"]),
            "selling_days": lambda log: _latest_report(log).withColumn("batch", F.lit(batch).cast("long")),
            "first_seen": lambda log: log.groupBy("distributor_id", "customer_id").agg(F.min("first_sale_date").alias("first_sale_date")),
        }
        for name, log in tables.items():
            if log is not None:
                self._append(newest[name](log).withColumn(COMMIT, F.lit(commit)), name, generation)
        self._commit(batch, upper, commit, n_rows, generation)

    def _update_selling_days(self, added: DataFrame, batch: int, commit: str, months: list[int], generation: int) -> None:
        deltas = (
            activity.daily_parts(name_sales(added, self.distributors), ["distributor_name", "sale_date", "sale_month"])
            .withColumn(COMMIT, F.lit(commit))
        )
        self._append(deltas, "daily_totals", generation)
        daily_log = self.spark.read.parquet(self._path("daily_totals", generation)).where(F.col("sale_month").isin(months))
        committed = daily_log.where(F.col(COMMIT) == commit).unionByName(
            daily_log.join(self.ledger().select(COMMIT), COMMIT, "left_semi")
        )
        touched = deltas.select("distributor_name", month_label("sale_date").alias("year_month")).distinct()
        report = activity.selling_days_from_daily(activity.merged_daily_totals(committed))
        changed = report.join(
            touched,
            report.year_month.eqNullSafe(touched.year_month) & report.distributor_name.eqNullSafe(touched.distributor_name),
            "left_semi",
        )
        self._append(changed.withColumns({"batch": F.lit(batch).cast("long"), COMMIT: F.lit(commit)}), "selling_days", generation)

    def _update_first_seen(self, added: DataFrame, commit: str, generation: int) -> None:
        firsts = added.groupBy("distributor_id", "customer_id").agg(F.min("sale_date").alias("first_sale_date"))
        log = self._committed("first_seen")
        if log is not None:
            current = log.groupBy("distributor_id", "customer_id").agg(F.min("first_sale_date").alias("current"))
            firsts = firsts.join(current, ["distributor_id", "customer_id"], "left").where(
                F.col("current").isNull() | (F.col("first_sale_date") < F.col("current"))
            ).drop("current")
        self._append(firsts.withColumn(COMMIT, F.lit(commit)), "first_seen", generation)


def _month_key(d) -> F.Column:
    # Partition key of a sale month as an integer yyyymm, such as 202403.
    return (F.year(d) * 100 + F.month(d)).cast("int")


def _latest_report(log: DataFrame) -> DataFrame:
    """The latest selling-days row of each (name, month)."""
    rows = latest_rows(log.withColumnRenamed("batch", "batch_id").drop(COMMIT), ["distributor_name", "year_month"])
    return rows.select(*SELLING_DAYS_COLUMNS)


def activity_schema() -> str:
    return "distributor_name string, year_month string, total_days int, selling_days bigint, idle_days bigint"


# ---------------------------------------------------------------- jobs


def _run(spark: SparkSession, source_dir: str, state_dir: str | None, reports: tuple[str, ...], batches: int, job: str) -> IncrementalStore:
    root = state_dir or new_run_dir(spark, job)
    distributors = clean_tables(spark, source_dir).distributors if reports else None
    store = IncrementalStore(spark, root, distributors, reports)
    store.apply(read_sale_feed(spark, source_dir), batches=batches)
    return store


def incremental_ingest_sales(spark: SparkSession, source_dir: str, state_dir: str | None = None, batches: int = 6) -> DataFrame:
    """Merge every pending delivery into the stored sales table and return it."""
    return _run(spark, source_dir, state_dir, (), batches, "incremental_sales").sales()


def incremental_selling_days(spark: SparkSession, source_dir: str, state_dir: str | None = None, batches: int = 6) -> DataFrame:
    """Keep the stored selling-days table current with every pending delivery."""
    return _run(spark, source_dir, state_dir, ("selling_days",), batches, "incremental_selling_days").selling_days()


def incremental_new_customers(spark: SparkSession, source_dir: str, state_dir: str | None = None, batches: int = 6) -> DataFrame:
    """Keep the stored long-form new-customer table current with every pending delivery."""
    return _run(spark, source_dir, state_dir, ("new_customers",), batches, "incremental_new_customers").new_customer_months()
