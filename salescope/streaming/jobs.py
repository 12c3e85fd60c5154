"""Structured Streaming versions of the ingest and of two maintained reports.

Deliveries land as Parquet files in a landing folder and are read as a file stream in
the order they landed. Cleaning is the batch ingest applied to each micro-batch; duplicate
removal spans the whole stream, so a tuple is added once however late its copy lands.

* The sales seen so far are a stored table, and a micro-batch adds the tuples that the table
  doesn't hold. Only the stored sales between the first and the last sale day of the micro-batch
  are read for that. A micro-batch that is applied again after a stop finds what it had already
  added, so nothing is lost or repeated.
* The maintained reports append the exact partial sums of a micro-batch's new sales to an
  append-only log (partitioned by month or year), recompute only the months or years it
  touched from that log, and append the new report rows. Readers take the latest rows per
  key. Replayed batches add identical rows that readers collapse, so nothing is ever counted
  twice and no file is ever rewritten.
* The watermarked totals are a second stream, over the table of clean sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.calendar import month_start
from salescope.functions.money import exact_sum, rounded_total, sum_parts
from salescope.operators import activity, rankings
from salescope.operators.cleaning import kept_sales_rows, unseen_sales
from salescope.operators.enrich import name_sales
from salescope.plans.tables import lines_as_feed
from salescope.sources.logtable import BATCH, append_batch, distinct_batches, latest_rows, log_exists, read_log
from salescope.schemas import SALES_FIELDS, SALES_SCHEMA
from salescope.workspace import settings

#: Streams keep their state in RocksDB on the executors' disks, as it may not fit in memory. A
#: checkpoint stays with the store it began with.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SALE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.StringType()),
        T.StructField("distributor_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of delivered rows, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _kept_rows(landed: DataFrame) -> DataFrame:
    """The landed sales rows or lines that the ingest keeps, parsed by all cores, however few or uneven
    the landed files are."""
    dealt = landed.repartition(2 * landed.sparkSession.sparkContext.defaultParallelism)
    return kept_sales_rows(lines_as_feed(dealt) if "line" in landed.columns else dealt)


def _create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty table at ``path`` if there is none, so that it can be read from the start."""
    if not log_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _add_unseen(batch: DataFrame, table: DataFrame, append) -> None:
    """Give ``append`` the sales of a micro-batch that ``table`` doesn't hold yet. The parsed rows
    are kept meanwhile, so that they are parsed once."""
    kept = batch.select(*SALES_FIELDS).persist()
    first, last = kept.agg(F.min("sale_date"), F.max("sale_date")).first()
    append(unseen_sales(kept, table.where(F.col("sale_date").between(F.lit(first), F.lit(last)))))
    kept.unpersist()


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(stream: DataFrame, apply, checkpoint_dir: str, until_caught_up: bool) -> StreamingQuery:
    """Give each micro-batch to ``apply``, with adaptive execution."""

    def run(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            apply(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    with settings(stream.sparkSession, STATE_ON_DISK):
        query = writer.start()
    return _run(query) if until_caught_up else query


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    lines: bool = False,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Append clean sales to a Parquet table as deliveries land.

    With ``until_caught_up`` the query processes what has landed and stops (a scheduled
    run); otherwise it keeps running every few seconds. Either way it resumes from the
    offsets in ``checkpoint_dir`` and the sales in the table, which only this job may change."""
    landed = read_landing(spark, landing_dir, FEED_LINES_SCHEMA if lines else SALE_FEED_SCHEMA, max_files_per_trigger)
    kept = _kept_rows(landed)
    _create_table(spark, table_dir, SALES_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = spark.read.schema(SALES_SCHEMA).parquet(table_dir)
        _add_unseen(batch, table, lambda new: new.write.mode("append").parquet(table_dir))

    return _start(kept, apply, checkpoint_dir, until_caught_up)


# ---------------------------------------------------------------- maintained reports


def _touched(df: DataFrame, column: str) -> list:
    # Months or years present in one micro-batch: bounded by the calendar.
    return [r[0] for r in df.select(column).distinct().collect()]


def selling_days_batch_writer(spark: SparkSession, distributors: DataFrame, state_dir: str):
    """``foreachBatch`` function keeping the selling-days report current."""
    daily_log = f"{state_dir}/daily_totals"
    report_log = f"{state_dir}/report"

    def apply(batch: DataFrame, batch_id: int) -> None:
        deltas = (
            activity.daily_parts(name_sales(batch, distributors), ["distributor_name", "sale_date"])
            .withColumn("month", month_start("sale_date").cast("string"))
        )
        deltas = deltas.persist()
        months = _touched(deltas, "month")
        if months:
            append_batch(deltas, daily_log, batch_id, partition_by=["month"])
            log = distinct_batches(
                read_log(spark, daily_log).where(F.col("month").isin(months)), ["distributor_name", "sale_date"]
            )
            append_batch(activity.selling_days_from_daily(activity.merged_daily_totals(log)), report_log, batch_id)
        deltas.unpersist()

    return apply


def read_selling_days_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current selling-days report: the latest row per (name, month)."""
    return latest_rows(read_log(spark, f"{state_dir}/report"), ["distributor_name", "year_month"]).select(
        "distributor_name", "year_month", "total_days", "selling_days", "idle_days"
    )


def top_sellers_annual_batch_writer(spark: SparkSession, distributors: DataFrame, state_dir: str, n: int = 10):
    """``foreachBatch`` function keeping the annual top-``n`` ranking current: each batch
    adds its partial totals per (name, year, seller) and re-ranks only touched years."""
    totals_log = f"{state_dir}/totals"
    ranking_log = f"{state_dir}/ranking"

    def apply(batch: DataFrame, batch_id: int) -> None:
        deltas = (
            name_sales(batch, distributors)
            .groupBy(F.year("sale_date").alias("year"), "distributor_name", "seller_name")
            .agg(sum_parts("amount").alias("amount"))
        ).persist()
        years = _touched(deltas, "year")
        if years:
            append_batch(deltas, totals_log, batch_id, partition_by=["year"])
            log = distinct_batches(
                read_log(spark, totals_log).where(F.col("year").isin(years)),
                ["year", "distributor_name", "seller_name"],
            )
            totals = log.groupBy("distributor_name", "year", "seller_name").agg(
                rounded_total(log, "amount").alias("total_amount")
            )
            ranked = rankings.top_n_per_group(totals, ["year"], rankings.seller_order(), n)
            append_batch(
                ranked.select("distributor_name", "year", "seller_name", "total_amount", F.col("rank").cast("int")),
                ranking_log,
                batch_id,
            )
        deltas.unpersist()

    return apply


def read_top_sellers_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current annual ranking: for each year, the rows of its latest re-ranking."""
    return latest_rows(read_log(spark, f"{state_dir}/ranking"), ["year"]).select(
        "distributor_name", F.col("year").cast("int").alias("year"), "seller_name", "total_amount", "rank"
    )


def maintain_report_stream(
    spark: SparkSession,
    landing_dir: str,
    distributors: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    report: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep ``report`` ('selling_days' or 'top_sellers_annual') current from the landing
    stream; the distributor table is fixed for the life of the query."""
    writers = {"selling_days": selling_days_batch_writer, "top_sellers_annual": top_sellers_annual_batch_writer}
    update = writers[report](spark, distributors, state_dir)
    kept = _kept_rows(read_landing(spark, landing_dir, SALE_FEED_SCHEMA, max_files_per_trigger))
    sales_log, schema = f"{state_dir}/sales", T.StructType([*SALES_SCHEMA, T.StructField(BATCH, T.LongType())])
    _create_table(spark, sales_log, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = spark.read.schema(schema).parquet(sales_log)
        _add_unseen(batch, table, lambda new: append_batch(new, sales_log, batch_id))
        update(spark.read.schema(schema).parquet(sales_log).where(F.col(BATCH) == batch_id).drop(BATCH), batch_id)

    return _start(kept, apply, checkpoint_dir, until_caught_up)


# ---------------------------------------------------------------- watermarked daily totals


def daily_totals_watermarked(sales: DataFrame, distributors: DataFrame, lateness: str = "10 days") -> DataFrame:
    """Daily net totals per distributor name from a stream of clean sales, each day closed once
    the watermark (the latest sale day seen minus ``lateness``) passes its end; rows for a closed
    day are dropped. Only the totals of open days are kept as state, so it stays bounded however
    long the stream runs."""
    watermarked = sales.withColumn("sale_time", F.col("sale_date").cast("timestamp")).withWatermark("sale_time", lateness)
    totals = name_sales(watermarked, distributors).groupBy("sale_time", "distributor_name").agg(
        exact_sum("quantity").alias("net_quantity"), exact_sum("amount").alias("net_amount")
    )
    return totals.select(
        "distributor_name",
        F.to_date("sale_time").alias("sale_date"),
        F.col("net_quantity").cast("double").alias("net_quantity"),
        F.col("net_amount").cast("double").alias("net_amount"),
    )


def watermarked_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    distributors: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "10 days",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each closed day's totals to a Parquet table, once, as the watermark moves.

    What has landed is first added to a table of clean sales in ``checkpoint_dir``, and the totals
    follow that table. Their state has a partition for each core, as every partition is saved
    with every micro-batch, however few days it holds."""
    sales_dir = f"{checkpoint_dir}/sales"
    ingest_stream(spark, landing_dir, sales_dir, f"{checkpoint_dir}/ingest", max_files_per_trigger=max_files_per_trigger)
    sales = read_landing(spark, sales_dir, SALES_SCHEMA, max_files_per_trigger)
    writer = (
        daily_totals_watermarked(sales, distributors, lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with settings(spark, STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}):
        query = writer.start(table_dir)
    return _run(query)


__all__ = [
    "BATCH",
    "daily_totals_watermarked",
    "ingest_stream",
    "log_exists",
    "maintain_report_stream",
    "read_landing",
    "read_selling_days_state",
    "read_top_sellers_state",
    "watermarked_totals_stream",
]
