"""Readers of the delivered inputs: the sales feed, raw feed lines and distributor master.

Every reader takes the folder that holds the inputs as an argument; tables are stored as
one Parquet dataset per name (``<folder>/<name>.parquet``). Only the columns a job
selects are read, since Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.schemas import DISTRIBUTOR_TEXT_SCHEMA, SALES_TEXT_SCHEMA
from salescope.workspace import stored

SALE_FEED = "sale_feed"
FEED_LINES = "feed_lines"
DISTRIBUTOR_FEED = "distributor_feed"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One stored input table."""
    return spark.read.parquet(table_path(source_dir, name))


def read_sale_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales rows: six text fields plus file_name, line_no, received_at."""
    return read_table(spark, source_dir, SALE_FEED)


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of delimited sales files: file_name, line_no, line, received_at."""
    return read_table(spark, source_dir, FEED_LINES)


def read_distributor_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered distributor master rows: distributor_code, distributor_name as text."""
    return read_table(spark, source_dir, DISTRIBUTOR_FEED)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of all delimited files under a folder, with the columns of
    ``read_feed_lines``.

    Only a line feed ends a line. Each file's first line is its header and is left out,
    whatever it says; a CSV reader would take the first line that isn't blank. The others
    are numbered from 2 on, with gaps. The lines are stored once, so that finding the
    headers and leaving them out see the same numbers."""
    lines = stored(
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            (F.col("_metadata.file_block_start") == 0).alias("begins"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        ),
        "file_lines",
    )
    headers = lines.where("begins").groupBy("file_name").agg(F.min("place").alias("place")).select("place")
    return lines.join(headers, "place", "left_anti").select(
        "file_name", (F.col("place") + 2).alias("line_no"), "line", "received_at"
    )


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ";", header: bool = True, **options) -> DataFrame:
    """A delimited file read against a declared schema; columns bind by position and
    header text is ignored. Bad fields become NULL and their rows are kept. ``options`` are
    further options of Spark's CSV reader."""
    return (
        spark.read.options(**options)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .schema(schema)
        .csv(path)
    )


def read_sales_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A sales file in the delivered layout, as six text fields ready for cleaning."""
    return read_delimited(spark, path, SALES_TEXT_SCHEMA, sep=sep)


def read_distributors_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A distributor master file, as two text fields ready for cleaning. A quoted value may
    hold line ends, and quotes written twice."""
    return read_delimited(spark, path, DISTRIBUTOR_TEXT_SCHEMA, sep=sep, multiLine=True, escape='"')
