"""Jobs that store their results: ingestion, the full refresh and the file outputs.

Stored tables are Parquet folders. Reports in the refresh read the stored clean tables
back rather than re-deriving them, so the sales fact is parsed and deduplicated once and
every later step scans compact, column-pruned Parquet; the write also cuts the lineage.

When no output folder is given, a fresh folder under the session's shared checkpoint
folder is used, so a default run never replaces anything that already exists.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import activity, customers, profiling, quality, rankings
from salescope.operators.cleaning import (
    DISTRIBUTOR_KEYS,
    SALES_KEYS,
    clean_distributors,
    clean_sales,
    parse_distributor_fields,
    parse_sales_fields,
    relabel,
)
from salescope.functions.money import exact_sum
from salescope.operators import resolve
from salescope.operators.enrich import name_sales
from salescope.plans.tables import clean_sales_from_lines, clean_tables, lines_as_feed
from salescope.schemas import SALES_FIELDS, SELLING_DAYS_CSV_LABELS
from salescope.sources.feeds import read_distributor_feed, read_distributors_csv, read_file_lines, read_sale_feed
from salescope.sources.files import read_text_lines, write_parquet, write_single_csv
from salescope.sources.jdbc import jdbc_options, write_jdbc
from salescope.workspace import new_run_dir

# Stored outputs of the full refresh, in the order they are written.
REFRESH_OUTPUTS = [
    "sales",
    "distributors",
    "new_customers",
    "selling_days",
    "top_sellers_monthly",
    "top_sellers_quarterly",
    "top_sellers_annual",
]


class Database(NamedTuple):
    """Where the refresh writes its database tables."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def options(self, table: str) -> dict:
        return jdbc_options(self.url, table, self.user, self.password, self.driver)


def _output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, job)


# ---------------------------------------------------------------- ingestion


def store_clean_tables(spark: SparkSession, source_dir: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean sales and distributors to ``output_dir`` and read them back."""
    sales, distributors = clean_tables(spark, source_dir)
    write_parquet(sales, f"{output_dir}/sales")
    write_parquet(distributors, f"{output_dir}/distributors")
    return spark.read.parquet(f"{output_dir}/sales"), spark.read.parquet(f"{output_dir}/distributors")


def ingestion(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both ingests, stored, with a count summary per output: rows read, rows kept after
    dropping rows missing a key field, and rows written after duplicate removal."""
    out = _output_dir(spark, output_dir, "ingestion")
    stored_sales, stored_distributors = store_clean_tables(spark, source_dir, out)

    def counts(parsed: DataFrame, keys: list[str]) -> DataFrame:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        kept = F.count_if(present)
        return parsed.agg(F.count(F.lit(1)).alias("rows_read"), kept.alias("rows_kept"))

    sales_counts = counts(parse_sales_fields(read_sale_feed(spark, source_dir)), SALES_KEYS)
    dist_counts = counts(parse_distributor_fields(read_distributor_feed(spark, source_dir)), DISTRIBUTOR_KEYS)
    written_sales = stored_sales.count()
    written_distributors = stored_distributors.count()
    return sales_counts.select(
        F.lit("sales").alias("output"), "rows_read", "rows_kept", F.lit(written_sales).cast("bigint").alias("rows_written")
    ).unionByName(
        dist_counts.select(
            F.lit("distributors").alias("output"),
            "rows_read",
            "rows_kept",
            F.lit(written_distributors).cast("bigint").alias("rows_written"),
        )
    )


# ---------------------------------------------------------------- file outputs


def write_selling_days_csv(report: DataFrame, path: str) -> None:
    """The selling-days report as one ``;``-separated CSV file with display headers and
    every field quoted."""
    write_single_csv(relabel(report, SELLING_DAYS_CSV_LABELS), path)


def selling_days_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the selling-days CSV report and return its lines, header first."""
    out = _output_dir(spark, output_dir, "selling_days_csv")
    sales, distributors = clean_tables(spark, source_dir)
    write_selling_days_csv(activity.selling_days(name_sales(sales, distributors)), out)
    return read_text_lines(spark, out)


def publish_sales_partitioned(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the clean sales as Parquet partitioned by sale year and month, replacing
    the folder, and return the folder read back whole.

    Rows are range-partitioned on sale_date before the write, so each task writes a
    contiguous slice of days into one or two month folders: few files per month, and
    no single task owns a whole month."""
    out = _output_dir(spark, output_dir, "sales_by_month")
    sales = clean_tables(spark, source_dir).sales
    dated = sales.withColumns({"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")})
    write_parquet(dated.repartitionByRange("sale_date", "customer_id"), out, partition_by=["sale_year", "sale_month"])
    return read_sales_partitioned(spark, out)


def read_sales_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The published sales folder; filters on sale_year and sale_month prune folders."""
    return spark.read.parquet(path)


def _stored_months(spark: SparkSession, named: DataFrame, output_dir: str) -> DataFrame:
    write_parquet(rankings.seller_month_amounts(named), f"{output_dir}/seller_months")
    return spark.read.parquet(f"{output_dir}/seller_months")


def _store(spark: SparkSession, report: DataFrame, output_dir: str, table: str, database: Database | None) -> DataFrame:
    """Replace a report's stored table, and its database table if there is a database."""
    write_parquet(report, f"{output_dir}/{table}")
    stored = spark.read.parquet(f"{output_dir}/{table}")
    if database:
        write_jdbc(stored, database.options(table))
    return stored


def _clean_from(spark: SparkSession, source_dir: str, output_dir: str | None, job: str) -> tuple[str, DataFrame, DataFrame]:
    out = _output_dir(spark, output_dir, job)
    return out, *store_clean_tables(spark, source_dir, out)


def ingest_sales(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Replace the stored clean sales with those of the delivered feed."""
    return _store(spark, clean_tables(spark, source_dir).sales, _output_dir(spark, output_dir, "ingest"), "sales", database)


def ingest_sales_text(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Replace the stored clean sales with those of the raw file lines."""
    return _store(spark, clean_sales_from_lines(spark, source_dir), _output_dir(spark, output_dir, "ingest"), "sales", database)


def merge_sales_channels(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Replace the stored merged sales: one row per sale of the delivered feed or the raw file
    lines, with in_rows and in_lines telling which of them has it."""
    rows = clean_tables(spark, source_dir).sales.withColumns({"in_rows": F.lit(True), "in_lines": F.lit(False)})
    lines = clean_sales_from_lines(spark, source_dir).withColumns({"in_rows": F.lit(False), "in_lines": F.lit(True)})
    merged = rows.unionByName(lines).groupBy(*SALES_FIELDS).agg(F.bool_or("in_rows").alias("in_rows"), F.bool_or("in_lines").alias("in_lines"))
    return _store(spark, merged, _output_dir(spark, output_dir, "ingest"), "merged_sales", database)


def ingest_distributors(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Replace the stored distributor dimension."""
    return _store(spark, clean_tables(spark, source_dir).distributors, _output_dir(spark, output_dir, "ingest"), "distributors", database)


def ingest_files(spark: SparkSession, sales_dir: str, distributors_path: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Replace the stored clean sales and distributors with those of delimited files: every
    sales file under a folder, and the distributor master. Returns the stored sales."""
    out = _output_dir(spark, output_dir, "ingest")
    _store(spark, clean_distributors(read_distributors_csv(spark, distributors_path)), out, "distributors", database)
    return _store(spark, clean_sales(lines_as_feed(read_file_lines(spark, sales_dir))), out, "sales", database)


def resolve_distributors(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Store and return the real distributor of each distributor code."""
    groups = resolve.resolve_distributors(clean_tables(spark, source_dir).distributors)
    return _store(spark, groups, _output_dir(spark, output_dir, "distributor_groups"), "distributor_groups", database)


def selling_days(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """The selling-days report over stored clean tables: its table, its CSV file and, with
    a database, its database table are replaced."""
    out, sales, distributors = _clean_from(spark, source_dir, output_dir, "selling_days")
    stored = _store(spark, activity.selling_days(name_sales(sales, distributors)), out, "selling_days", database)
    write_selling_days_csv(stored, f"{out}/selling_days_csv")
    return stored


def _top_sellers(grain: str, table: str, spark: SparkSession, source_dir: str, output_dir: str | None, database: Database | None) -> DataFrame:
    out, sales, distributors = _clean_from(spark, source_dir, output_dir, table)
    return _store(spark, rankings.top_sellers(name_sales(sales, distributors), grain), out, table, database)


def top_sellers_monthly(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Store and return the top 10 pairs per month of year."""
    return _top_sellers("month", "top_sellers_monthly", spark, source_dir, output_dir, database)


def top_sellers_quarterly(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Store and return the top 10 pairs per quarter of year."""
    return _top_sellers("quarter", "top_sellers_quarterly", spark, source_dir, output_dir, database)


def top_sellers_annual(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Store and return the top 10 pairs per calendar year."""
    return _top_sellers("year", "top_sellers_annual", spark, source_dir, output_dir, database)


def data_profile(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The date range of the stored sales; the previews of both tables and the earliest
    months are stored beside it, one folder each."""
    out, sales, distributors = _clean_from(spark, source_dir, output_dir, "data_profile")
    for part, rows in profiling.data_profile(sales, distributors)._asdict().items():
        write_parquet(rows, f"{out}/profile/{part}")
    return spark.read.parquet(f"{out}/profile/date_range")


def sales_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the delivered rows that the ingest drops in a quarantine table."""
    return _store(spark, quality.sales_rejects(read_sale_feed(spark, source_dir)), _output_dir(spark, output_dir, "rejects"), "sales_rejects", None)


def top_sellers_rankings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ranking job: store the clean tables, read them back once, write the monthly,
    quarterly and annual rankings as their own tables, and return them as one long table
    keyed by (grain, period, rank)."""
    out = _output_dir(spark, output_dir, "top_sellers")
    sales, distributors = store_clean_tables(spark, source_dir, out)
    named = _stored_months(spark, name_sales(sales, distributors), out)
    tables = {}
    for grain, table in (("month", "top_sellers_monthly"), ("quarter", "top_sellers_quarterly"), ("year", "top_sellers_annual")):
        write_parquet(rankings.top_sellers(named, grain), f"{out}/{table}")
        tables[grain] = spark.read.parquet(f"{out}/{table}")
    return rankings.rankings_long(tables["month"], tables["quarter"], tables["year"])


# ---------------------------------------------------------------- full refresh


def rebuild_reports(sales: DataFrame, distributors: DataFrame, output_dir: str, database: Database | None = None) -> DataFrame:
    """Replace the five report tables from the clean tables alone, and the selling-days CSV.

    The clean tables may be read from stored files or from a database (``read_jdbc``).
    Returns a row for each stored report: its row count and the sum of its measure, which is
    the number of new customers, selling days or the ranked amounts."""
    spark = sales.sparkSession
    named = name_sales(sales, distributors)
    write_parquet(customers.new_customer_months(sales, distributors), f"{output_dir}/new_customer_months")
    matrix = customers.new_customers_matrix(spark.read.parquet(f"{output_dir}/new_customer_months"))
    matrix = _store(spark, matrix, output_dir, "new_customers", database)
    days = _store(spark, activity.selling_days(named), output_dir, "selling_days", database)
    write_selling_days_csv(days, f"{output_dir}/selling_days_csv")
    months = [F.col(c) for c in matrix.columns if c not in ("distributor_name", "customer_id")]
    measured = {"new_customers": (matrix, sum(months, F.lit(0))), "selling_days": (days, F.col("selling_days"))}
    amounts = _stored_months(spark, named, output_dir)
    for grain, table in (("month", "top_sellers_monthly"), ("quarter", "top_sellers_quarterly"), ("year", "top_sellers_annual")):
        measured[table] = _store(spark, rankings.top_sellers(amounts, grain), output_dir, table, database), F.col("total_amount")
    totals = [
        stored.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(exact_sum(measure), F.lit(0.0)).alias("measure_total")).select(
            F.lit(table).alias("report"), "row_count", "measure_total"
        )
        for table, (stored, measure) in measured.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def refresh_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Store the clean tables, then rebuild every report from them."""
    out, sales, distributors = _clean_from(spark, source_dir, output_dir, "refresh_reports")
    return rebuild_reports(sales, distributors, out, database)


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Every job from the delivered inputs to all stored tables and files, in order,
    stopping at the first failing step (its exception propagates; nothing after it is
    written). Returns one row per stored output with the row count it holds.

    Outputs: the clean tables (Parquet), the new-customer matrix (Parquet), the
    selling-days report (CSV), and with a ``database`` its seven tables.
    """
    out, sales, distributors = _clean_from(spark, source_dir, output_dir, "full_refresh")
    if database:
        write_jdbc(sales, database.options("sales"))
        write_jdbc(distributors, database.options("distributors"))
    rebuild_reports(sales, distributors, out, database)
    write_parquet(profiling.data_profile(sales, distributors).date_range, f"{out}/data_profile")
    counts = [(table, spark.read.parquet(f"{out}/{table}").count()) for table in REFRESH_OUTPUTS]
    schema = T.StructType([T.StructField("output", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)
