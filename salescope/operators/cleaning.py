"""Cleaning operators: typed parsing, trimming, key checks and duplicate removal.

The ingest order is: parse each field strictly, trim seller names, drop rows missing a key
field, then keep one row per distinct six-column tuple. Rows that differ only in date
format or outer spaces therefore collapse into one sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.parsing import (
    missing_to_null,
    parse_date,
    parse_decimal_text,
    parse_int32,
    trim_spaces,
)
from salescope.schemas import DELIVERY_FIELDS, SALES_FIELDS

SALES_KEYS = ["sale_date", "distributor_id", "customer_id"]
DISTRIBUTOR_KEYS = ["distributor_id", "distributor_name"]


def parse_sales_fields(feed: DataFrame) -> DataFrame:
    """Typed view of delivered sales text: the six fields parsed by the ingest rules,
    followed by any delivery columns (file_name, line_no, received_at) present."""
    delivery = [c for c in DELIVERY_FIELDS if c in feed.columns]
    return feed.select(
        parse_date("sale_date").alias("sale_date"),
        parse_int32("distributor_code").alias("distributor_id"),
        parse_int32("customer_code").alias("customer_id"),
        trim_spaces(missing_to_null(F.col("seller_name"))).alias("seller_name"),
        parse_decimal_text("quantity").alias("quantity"),
        parse_decimal_text("amount").alias("amount"),
        *delivery,
    )


def drop_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop a row when any listed column is NULL."""
    return df.dropna(how="any", subset=keys)


def deduplicate(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``columns`` (all columns when omitted); NULLs compare
    equal. Runs as a partial aggregate on each task before the shuffle."""
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()


def kept_sales_rows(feed: DataFrame) -> DataFrame:
    """Parsed sales rows whose key fields are present, before duplicate removal,
    with their delivery columns."""
    return drop_missing_keys(parse_sales_fields(feed), SALES_KEYS)


def dedupe_kept_rows(kept: DataFrame) -> DataFrame:
    """The six sales fields of rows that passed parsing and key checks, one row per
    distinct tuple."""
    return deduplicate(kept.select(*SALES_FIELDS), SALES_FIELDS)


def unseen_sales(kept: DataFrame, seen: DataFrame) -> DataFrame:
    """The six sales fields of kept rows, one row per distinct tuple, without the tuples that
    ``seen`` holds. Both are told apart in one grouping, so NULLs compare equal."""
    both = kept.select(*SALES_FIELDS, F.lit(False).alias("_seen")).unionByName(
        seen.select(*SALES_FIELDS, F.lit(True).alias("_seen"))
    )
    return both.groupBy(*SALES_FIELDS).agg(F.max("_seen").alias("_seen")).where(~F.col("_seen")).drop("_seen")


def clean_sales(feed: DataFrame) -> DataFrame:
    """Delivered sales text to the clean fact table: one row per distinct tuple."""
    return dedupe_kept_rows(kept_sales_rows(feed))


def parse_distributor_fields(feed: DataFrame) -> DataFrame:
    """Typed view of distributor master text: id parsed strictly, name trimmed of outer
    spaces. An empty name is missing; a name of only spaces becomes ``''``."""
    return feed.select(
        parse_int32("distributor_code").alias("distributor_id"),
        trim_spaces(missing_to_null(F.col("distributor_name"))).alias("distributor_name"),
    )


def clean_distributors(feed: DataFrame) -> DataFrame:
    """Distributor master text to the clean dimension: one row per distinct (id, name);
    an id may keep several names and a name several ids."""
    return deduplicate(drop_missing_keys(parse_distributor_fields(feed), DISTRIBUTOR_KEYS), DISTRIBUTOR_KEYS)


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Strip outer U+0020 spaces from every string column, found from the schema,
    in one projection."""
    return df.withColumns(
        {f.name: trim_spaces(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    )


def fill_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL with 0 in the numeric columns (all of them, or those listed)."""
    return df.fillna(0, subset=columns) if columns else df.fillna(0)


def relabel(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select, order and rename columns, display labels with spaces or accents included."""
    return df.select(*[F.col(src).alias(dst) for src, dst in labels.items()])
