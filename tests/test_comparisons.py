"""Reports over time and across channels, with hand-worked values on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.plans import refresh, reports
from tests.helpers import assert_same_rows

ROWS = [
    ("2023-01-01", "1", "7", "Ana", "1", "10.00"),
    ("2023-01-03", "1", "7", "Ana", "1", "1.234,50"),
    ("2023-01-04", "1", "8", "Ana", "1", "12,50"),
    ("2023-01-04", "1", "8", "Ana", "1", "12.50"),
    ("2023-01-05", "1", "8", "Bia", "-1", "-2.00"),
    ("2024-01-02", "1", "9", "Ana", "1", "15.00"),
    ("2024-01-02", "5", "7", "Ana", "1", "1.00"),
    ("2024-01-04", "5", "7", "Ana", "1", "2.00"),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("comparisons"))
    names = "sale_date string, distributor_code string, customer_code string, seller_name string, quantity string, amount string"
    delivery = {"file_name": F.lit("a"), "line_no": F.lit(1).cast("long"), "received_at": F.lit("2024-02-01").cast("timestamp")}
    spark.createDataFrame(ROWS, names).withColumns(delivery).write.parquet(f"{folder}/sale_feed.parquet")
    spark.createDataFrame([("1", "North")], "distributor_code string, distributor_name string").write.parquet(f"{folder}/distributor_feed.parquet")
    lines = [("f", 1, "header"), ("f", 2, "01/01/2023;1;7;Ana;1;10.0\r"), ("f", 3, "2023-06-01;1;7;;1;3")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn("received_at", delivery["received_at"]).write.parquet(f"{folder}/feed_lines.parquet")
    return folder


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_idle_streaks(spark, source):
    assert_same_rows(
        reports.idle_streaks(spark, source).collect(),
        [
            ("North", day("2023-01-02"), day("2023-01-02"), 1, False),
            ("North", day("2023-01-05"), day("2024-01-01"), 362, False),
            ("North", day("2024-01-03"), day("2024-01-04"), 2, True),
            (None, day("2024-01-03"), day("2024-01-03"), 1, False),
        ],
    )


def test_lapsed_customers(spark, source):
    assert_same_rows(
        reports.lapsed_customers(spark, source).collect(),
        [("North", 7, day("2023-01-03"), 366, 2, 2, 10.0), ("North", 8, day("2023-01-05"), 364, 1, 2, 10.5)],
    )


def test_year_over_year_sales(spark, source):
    assert_same_rows(
        reports.year_over_year_sales(spark, source).collect(),
        [("North", "2023|01", 20.5, None, None), ("North", "2024|01", 15.0, 20.5, 100 * (15 - 20.5) / 20.5), (None, "2024|01", 3.0, 0.0, None)],
    )


def test_comma_amounts_lost(spark, source):
    assert_same_rows(
        reports.comma_amounts_lost(spark, source).collect(),
        [("North", "2023|01", 20.5, 1255.0, 1234.5), ("North", "2024|01", 15.0, 15.0, 0.0), (None, "2024|01", 3.0, 3.0, 0.0)],
    )


def test_seller_totals_begin_with_the_rankings(spark, source):
    totals = reports.seller_period_totals_by_year(spark, source)
    for grain, ranking in (("month", reports.top_sellers_monthly_by_year), ("quarter", reports.top_sellers_quarterly_by_year)):
        top = ranking(spark, source).select("year", grain, "distributor_name", "seller_name", "total_amount")
        assert_same_rows(totals.where(F.col("grain") == grain).drop("grain").collect(), top.collect())


def test_merged_channels(spark, source, tmp_path):
    merged = refresh.merge_sales_channels(spark, source, str(tmp_path))
    for flag, channel in (("in_rows", reports.ingest_sales), ("in_lines", reports.ingest_sales_text)):
        assert_same_rows(merged.where(flag).drop("in_rows", "in_lines").collect(), channel(spark, source).collect())
    assert merged.where("in_rows and in_lines").count() == 1
    assert spark.read.parquet(f"{tmp_path}/merged_sales").count() == merged.count() == 9
