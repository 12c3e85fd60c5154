"""Data-quality reports over the delivered and the clean tables.

They explain what the ingest did: which rows it dropped and why, which values it could
not parse, which sales arrived more than once, late, or for distributors it does not
know, and which names split one distributor or seller in the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import days_between, month_label, utc_date
from salescope.functions.money import exact_sum
from salescope.functions.parsing import comma_to_point, is_missing, parse_date, parse_decimal_text, parse_int32
from salescope.functions.text import name_match_key
from salescope.operators.cleaning import clean_sales, kept_sales_rows, parse_sales_fields
from salescope.operators.enrich import name_sales
from salescope.schemas import SALES_FIELDS

# Typed fields of the sales feed, with the parser each one goes through.
TYPED_FIELDS = [
    ("sale_date", parse_date),
    ("distributor_code", parse_int32),
    ("customer_code", parse_int32),
    ("quantity", parse_decimal_text),
    ("amount", parse_decimal_text),
]

# Key fields in the order a rejected row reports them, with their parsers.
KEY_FIELDS = [("sale_date", parse_date), ("distributor_code", parse_int32), ("customer_code", parse_int32)]


def sales_rejects(feed: DataFrame) -> DataFrame:
    """One row per delivered row the ingest drops, naming the first failing key field,
    whether it was missing or unparseable, and its text as delivered."""
    field = F.lit(None).cast("string")
    raw_value = F.lit(None).cast("string")
    for raw, parse in reversed(KEY_FIELDS):
        failed = parse(raw).isNull()
        field = F.when(failed, F.lit(raw)).otherwise(field)
        raw_value = F.when(failed, F.col(raw)).otherwise(raw_value)
    rejected = feed.select("file_name", "line_no", "received_at", field.alias("field"), raw_value.alias("raw_value"))
    return rejected.where(F.col("field").isNotNull()).select(
        "file_name",
        "line_no",
        "received_at",
        "field",
        F.when(is_missing(F.col("raw_value")), F.lit("missing")).otherwise(F.lit("unparseable")).alias("problem"),
        "raw_value",
    )


def unparsed_field_counts(feed: DataFrame) -> DataFrame:
    """Per (file, typed field): present values that fail to parse, and the smallest one.

    The five fields are unpivoted with ``stack`` and only failing values survive the
    filter, so the aggregate sees a small stream of bad values per task."""
    flags = feed.select(
        "file_name",
        *[
            F.when(~is_missing(F.col(raw)) & fn(raw).isNull(), F.col(raw)).alias(raw)
            for raw, fn in TYPED_FIELDS
        ],
    )
    stack_args = ", ".join(f"'{raw}', `{raw}`" for raw, _ in TYPED_FIELDS)
    long = flags.selectExpr("file_name", f"stack({len(TYPED_FIELDS)}, {stack_args}) as (field, value)")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("file_name", "field")
        .agg(F.count(F.lit(1)).alias("bad_values"), F.min("value").alias("example"))
    )


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """One row per delivery (file_name, received_at): lines, rejected rows, line range,
    and its number among the deliveries of that file name (above 1 means resent)."""
    parsed = parse_sales_fields(feed)
    rejected = F.col("sale_date").isNull() | F.col("distributor_id").isNull() | F.col("customer_id").isNull()
    per_delivery = parsed.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(rejected).alias("rejected_rows"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    numbering = Window.partitionBy("file_name").orderBy("received_at")
    return per_delivery.withColumn("delivery_number", F.row_number().over(numbering).cast("int"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count is not 6 (lines already split, headers and empty
    lines removed)."""
    return lines.where(F.col("field_count") != 6).select("file_name", "line_no", F.col("field_count").cast("int"))


def duplicate_sales(feed: DataFrame) -> DataFrame:
    """Clean tuples that came from two or more delivered rows, with the number of copies
    and of distinct deliveries among them.

    Two plain aggregates instead of a distinct count: rows per (tuple, delivery) first,
    then per tuple, each combining partially on every task before its shuffle."""
    kept = kept_sales_rows(feed)
    per_delivery = kept.groupBy(*SALES_FIELDS, "file_name", "received_at").agg(F.count(F.lit(1)).alias("n"))
    delivered = F.col("file_name").isNotNull() & F.col("received_at").isNotNull()
    return (
        per_delivery.groupBy(*SALES_FIELDS)
        .agg(F.sum("n").alias("copies"), F.count_if(delivered).alias("deliveries"))
        .where(F.col("copies") > 1)
    )


def distributor_conflicts(distributors: DataFrame) -> DataFrame:
    """Dimension rows whose id carries several names or whose name carries several ids."""
    by_id = Window.partitionBy("distributor_id")
    by_name = Window.partitionBy("distributor_name")
    counted = distributors.select(
        "distributor_id",
        "distributor_name",
        F.count(F.lit(1)).over(by_id).alias("names_for_id"),
        F.count(F.lit(1)).over(by_name).alias("ids_for_name"),
    )
    return counted.where((F.col("names_for_id") > 1) | (F.col("ids_for_name") > 1))


def unknown_distributor_sales(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Sales per distributor id that the dimension does not list."""
    ids = distributors.select("distributor_id").distinct()
    unknown = sales.join(ids, "distributor_id", "left_anti")
    return unknown.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        exact_sum("amount").alias("total_amount"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


def idle_distributors(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Dimension rows whose id has no sales at all. Sales are first reduced to their
    distinct ids, so only that small set is shuffled."""
    sold = sales.select("distributor_id").distinct()
    return distributors.join(sold, "distributor_id", "left_anti").select("distributor_id", "distributor_name")


def seller_name_variants(sales: DataFrame) -> DataFrame:
    """Seller names under one distributor id that share a match key (case, Unicode form
    and white space folded) with another name there, with their row counts."""
    names = sales.where(F.col("seller_name").isNotNull()).groupBy("distributor_id", "seller_name").agg(
        F.count(F.lit(1)).alias("sales_rows")
    )
    keyed = names.withColumn("match_key", name_match_key("seller_name"))
    sharing = Window.partitionBy("distributor_id", "match_key")
    return (
        keyed.withColumn("names", F.count(F.lit(1)).over(sharing))
        .where(F.col("names") > 1)
        .select("distributor_id", "seller_name", "match_key", "sales_rows")
    )


def distributor_name_variants(distributors: DataFrame) -> DataFrame:
    """Distinct distributor names that share a match key with another distinct name."""
    names = distributors.groupBy("distributor_name").agg(F.count_distinct("distributor_id").alias("ids"))
    keyed = names.withColumn("match_key", name_match_key("distributor_name"))
    sharing = Window.partitionBy("match_key")
    return (
        keyed.withColumn("names", F.count(F.lit(1)).over(sharing))
        .where(F.col("names") > 1)
        .select("distributor_name", "match_key", "ids")
    )


def late_arrivals(feed: DataFrame, distributors: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Kept rows (repeats counted) whose UTC arrival date is more than ``max_lag_days``
    after the sale day, per (distributor name, sale month), with the longest lag."""
    kept = kept_sales_rows(feed).select(
        "distributor_id",
        "sale_date",
        days_between("sale_date", utc_date("received_at")).alias("lag"),
    )
    late = kept.where(F.col("lag") > max_lag_days)
    named = name_sales(late, distributors)
    return named.groupBy("distributor_name", month_label("sale_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("lag").cast("int").alias("longest_lag"),
    )


def comma_amounts_lost(feed: DataFrame, distributors: DataFrame) -> DataFrame:
    """Amounts as reported and as they would be if decimal commas were read, per name and
    month. Each reading keeps one row per distinct sale, so a sale that was also delivered
    with a decimal point loses nothing."""
    reported = clean_sales(feed).withColumn("corrected", F.lit(False))
    corrected = clean_sales(feed.withColumn("amount", comma_to_point("amount"))).withColumn("corrected", F.lit(True))
    named = name_sales(reported.unionByName(corrected), distributors)
    total = lambda amount: F.coalesce(exact_sum(amount), F.lit(0.0))
    fixed, amount = F.col("corrected"), F.col("amount")
    return named.groupBy("distributor_name", month_label("sale_date").alias("year_month")).agg(
        total(F.when(~fixed, amount)).alias("reported_amount"),
        total(F.when(fixed, amount)).alias("corrected_amount"),
        total(F.when(fixed, amount).otherwise(-amount)).alias("lost_amount"),
    )
