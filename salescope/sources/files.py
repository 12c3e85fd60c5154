"""File sinks: Parquet tables, partitioned Parquet and the quoted CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the folder's contents with ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(
    df: DataFrame,
    path: str,
    sep: str = ";",
    quote_all: bool = True,
    escape: str = "\\",
    header: bool = True,
) -> None:
    """Replace the folder with one CSV part file: header, every field quoted, UTF-8.

    ``repartition(1)`` keeps the stages before it parallel; only the final write of the
    (small) report runs in one task. A NULL is written as an empty quoted field. Values
    are written exactly: the writer's default trimming of outer white space is off.
    """
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", escape)
        .option("quoteAll", quote_all)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the data files in a folder, in file order, without line ends."""
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(F.regexp_replace("value", r"\r\z", "").alias("line"))
    )
