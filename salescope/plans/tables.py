"""The clean tables every report starts from, built from the delivered inputs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.feedline import split_feed_line, strip_line_end
from salescope.operators.cleaning import clean_distributors, clean_sales
from salescope.operators.enrich import name_sales
from salescope.schemas import SALE_FEED_TEXT_FIELDS
from salescope.sources.feeds import read_distributor_feed, read_feed_lines, read_sale_feed


class CleanTables(NamedTuple):
    sales: DataFrame
    distributors: DataFrame


def clean_tables(spark: SparkSession, source_dir: str) -> CleanTables:
    """Clean sales and distributors from the delivered feeds in ``source_dir``."""
    sales = clean_sales(read_sale_feed(spark, source_dir))
    distributors = clean_distributors(read_distributor_feed(spark, source_dir))
    return CleanTables(sales, distributors)


def named_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales with their distributor names attached."""
    sales, distributors = clean_tables(spark, source_dir)
    return name_sales(sales, distributors)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of raw files split into fields: header lines (line 1 of each file) and
    lines empty after removing the carriage return are skipped.

    Exploding an array of one splits each line once; else it would be split anew wherever one of
    its fields is used."""
    text = strip_line_end("line")
    return (
        lines.where(F.col("line_no") != 1)
        .select("file_name", "line_no", "received_at", text.alias("line"))
        .where(F.col("line") != "")
        .select("file_name", "line_no", "received_at", F.explode(F.array(split_feed_line("line"))).alias("fields"))
        .withColumn("field_count", F.size("fields"))
    )


def lines_as_feed(lines: DataFrame) -> DataFrame:
    """Split data lines bound by position to the delivered sales fields; missing trailing
    fields are NULL, fields past the sixth are ignored, empty fields are missing."""
    fields = F.col("fields")
    return split_lines(lines).select(
        *[
            F.nullif(F.get(fields, i), F.lit("")).alias(name)
            for i, name in enumerate(SALE_FEED_TEXT_FIELDS)
        ],
        "file_name",
        "line_no",
        "received_at",
    )


def clean_sales_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean sales fact built from raw file lines instead of the split feed."""
    return clean_sales(lines_as_feed(read_feed_lines(spark, source_dir)))
