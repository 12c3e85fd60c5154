"""Database source and sink over JDBC.

A read can be split over several connections by giving a numeric partition column with
bounds; without them Spark reads the whole table through one task, which only suits small
tables. Writes replace a table's contents: when the stored table already has exactly the
new columns it is truncated and refilled, keeping its definition; when the columns differ
(a pivot gained or lost a month) the table is recreated, so a refill never fails halfway
after emptying the old table.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None, driver: str | None = None, **extra) -> dict:
    """Connection options for one table."""
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc(
    spark: SparkSession,
    options: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a table, in parallel slices of ``partition_column`` when bounds are given."""
    reader = spark.read.format("jdbc").options(**options).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


#: SQL states that databases give for a table that doesn't exist.
NO_SUCH_TABLE = ("42X05", "42P01", "42S02", "42000")


def _stored_columns(spark: SparkSession, options: dict) -> list[str] | None:
    """The table's columns, or None if there is no such table; other errors are raised."""
    try:
        return [c.lower() for c in spark.read.format("jdbc").options(**options).load().columns]
    except Py4JJavaError as e:
        cause = e.java_exception
        while cause is not None and "SQL" not in cause.getClass().getSimpleName():
            cause = cause.getCause()
        if cause is not None and cause.getSQLState() in NO_SUCH_TABLE:
            return None
        raise


def write_jdbc(df: DataFrame, options: dict, mode: str = "overwrite", batch_size: int = 10000) -> None:
    """Write ``df`` to a table. ``overwrite`` truncates when the stored columns equal the
    new ones and recreates the table otherwise; other save modes pass through."""
    writer = df.write.format("jdbc").options(**options).option("batchsize", batch_size)
    if mode == "overwrite":
        stored = _stored_columns(df.sparkSession, options)
        same = stored is not None and stored == [c.lower() for c in df.columns]
        writer = writer.option("truncate", "true" if same else "false")
    writer.mode(mode).save()
