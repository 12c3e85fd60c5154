"""Append-only change logs on Parquet, for jobs that update results batch by batch.

Each write appends the rows of one batch tagged with its batch number and never rewrites
or deletes earlier files. Readers resolve the log: the latest version of each key, or an
additive sum with every batch counted once. Because a batch number always carries the
same rows, a batch that is applied again after a failure only adds identical copies,
which readers collapse, so a replay can never count anything twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the log at ``path`` as batch ``batch_id``. Rows of one partition are
    brought together first, so that not every task writes a file into every partition."""
    df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def log_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``; an error in reading it is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def distinct_batches(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (batch, key): copies written by a replayed batch collapse."""
    return log.dropDuplicates([BATCH, *keys])


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the rows written by the latest batch that wrote that key.

    With ``keys`` naming a whole row's key this is the latest version of each row; with a
    coarser key (such as a year) it is the whole group as last replaced."""
    newest = Window.partitionBy(*keys)
    return (
        log.withColumn("_newest", F.max(BATCH).over(newest))
        .where(F.col(BATCH) == F.col("_newest"))
        .drop("_newest", BATCH)
        .dropDuplicates()
    )
