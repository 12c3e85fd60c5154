"""Where jobs keep the tables they write between steps.

Jobs that store results (refresh, incremental merges, streams) write under the shared
folder that the cluster names in ``spark.checkpoint.dir``, never under a machine-local
temporary folder. Only a local-mode session with no such setting gets a fresh folder of
its own, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that removes a query's shuffle files when the query ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode when absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster"
        )
    local = tempfile.mkdtemp(prefix="salescope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then start from files that survive lost executors, and Spark plans them
    with the table's true size. The step's shuffle files are of no more use then, so they
    are removed at its end instead of filling the executors' disks until the job ends.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    with settings(spark, {REMOVE_SHUFFLES: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
