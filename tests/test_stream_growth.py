"""Streams over many files and tasks; the sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from salescope.schemas import SALES_SCHEMA
from salescope.sources.logtable import append_batch
from salescope.streaming import jobs
from salescope.workspace import settings


def test_a_batch_writes_few_files_into_each_partition(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).select("id", (F.col("id") % 5).alias("year"))
    append_batch(rows, str(tmp_path / "log"), 0, partition_by=["year"])
    assert len(list((tmp_path / "log").rglob("part-*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "log")).count() == 800


def test_seen_sales_are_kept_on_disk_and_settings_restored(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before, landing = spark.conf.get(provider), str(tmp_path / "landing")
    row = ("2024-03-01", "1", "7", "Ana", "2", "5.5", "f", 2, dt.datetime(2024, 3, 2))
    for _ in range(2):  # the second delivery repeats the first
        spark.createDataFrame([row], jobs.SALE_FEED_SCHEMA).write.mode("append").parquet(landing)
        jobs.ingest_stream(spark, landing, str(tmp_path / "sales"), str(tmp_path / "log"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "sales")).collect()] == [(dt.date(2024, 3, 1), 1, 7, "Ana", 2.0, 5.5)]
    assert "RocksDB" in next(Path(tmp_path / "log" / "offsets").glob("0")).read_text()
    assert spark.conf.get(provider) == before


def test_totals_save_few_partitions_and_count_copies_once(spark, tmp_path):
    landing, days = str(tmp_path / "landing"), [("2024-03-01", "5.5"), ("2024-03-01", "5.5"), ("2024-05-01", "1")]
    names = spark.createDataFrame([(1, "Norte")], "distributor_id int, distributor_name string")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        for day, amount in days:  # the second delivery repeats the first
            row = (day, "1", "7", "Ana", "2", amount, "f", 2, dt.datetime(2024, 5, 2))
            spark.createDataFrame([row], jobs.SALE_FEED_SCHEMA).write.mode("append").parquet(landing)
            jobs.watermarked_totals_stream(spark, landing, names, str(tmp_path / "totals"), str(tmp_path / "log"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "totals")).collect()] == [("Norte", dt.date(2024, 3, 1), 2.0, 5.5)]
    saved = [d for d in (tmp_path / "log").rglob("state/*/*") if d.name.isdigit()]
    assert 0 < len(saved) <= spark.sparkContext.defaultParallelism


def test_lines_read_again_from_the_start_add_nothing(spark, tmp_path):
    landing, sales = str(tmp_path / "landing"), str(tmp_path / "sales")
    lines = [("f", k, f"2024-03-0{k};1;7;Ana;2;5.5", dt.datetime(2024, 3, 9)) for k in (2, 3, 4)]
    spark.createDataFrame(lines, jobs.FEED_LINES_SCHEMA).write.parquet(landing)
    for log in ("log", "new-log"):
        jobs.ingest_stream(spark, landing, sales, str(tmp_path / log), lines=True)
        assert not (tmp_path / log / "state").exists()
    assert sorted(r.sale_date.day for r in spark.read.parquet(sales).collect()) == [2, 3, 4]


def test_a_report_counts_sales_stored_just_before_a_stop(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    names = spark.createDataFrame([(1, "Norte")], "distributor_id int, distributor_name string")
    stored = spark.createDataFrame([(dt.date(2024, 3, 1), 1, 7, "Ana", 2.0, 5.5)], SALES_SCHEMA)
    append_batch(stored, f"{state}/sales", 0)  # the first micro-batch stopped before its report
    for day in ("2024-03-01", "2024-03-02"):
        row = (day, "1", "7", "Ana", "2", "5.5", "f", 2, dt.datetime(2024, 3, 2))
        spark.createDataFrame([row], jobs.SALE_FEED_SCHEMA).write.mode("append").parquet(landing)
    jobs.maintain_report_stream(spark, landing, names, state, str(tmp_path / "log"), "top_sellers_annual")
    assert [tuple(r) for r in jobs.read_top_sellers_state(spark, state).collect()] == [("Norte", 2024, "Ana", 11.0, 1)]
    assert not (tmp_path / "log" / "state").exists()


def test_lines_are_split_once_and_parsed_by_all_cores(spark):
    lines = [("f", k, f'2024-03-01;1;{k};"Ana; B";2;5.5' if k % 2 else f"2024-03-01;1;{k};Ana;2;5.5\r", None) for k in range(2, 202)]
    kept = jobs._kept_rows(spark.createDataFrame(lines, jobs.FEED_LINES_SCHEMA).coalesce(1))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    parts = kept.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= spark.sparkContext.defaultParallelism and sum(r["count"] for r in parts) == 200
    assert {r.seller_name for r in kept.collect()} == {"Ana", "Ana; B"}
