"""Sums that cancel are exactly zero, however the rows are grouped. Compared without rounding."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from salescope.functions.money import exact_sum, merge_parts, parts_total, rounded_sum, sum_parts
from salescope.plans import incremental, reports
from salescope.sources.feeds import read_distributor_feed, read_sale_feed
from salescope.operators.cleaning import clean_distributors
from salescope.streaming import jobs

CASES = [
    ([0.1, 0.2, -0.3], 0.0),
    ([1e27, 1.0, -1e27], 1.0),
    ([0.1, 0.2, 1e-13, -0.3, -1e-13], 0.0),
    ([1e30, 0.1, 0.2, -0.3, -1e30], 0.0),
    ([12345678.91, 0.01, None], 12345678.92),
    ([-0.5, -0.70004, 1e17], 99999999999999998.79996),
    ([9999999.9999] * 3, 29999999.9997),
    ([None, None], None),
    ([], None),
]


@pytest.mark.parametrize("values, total", CASES)
def test_sums_are_exact_in_any_order_and_grouping(spark, values, total):
    orders = list(permutations(values))[::7]
    rows = [(i, k % 2, v) for i, order in enumerate(orders) for k, v in enumerate(order)]
    df = spark.createDataFrame(rows, "i int, part int, v double")
    in_parts = df.groupBy("i", "part").agg(sum_parts("v").alias("v")).groupBy("i").agg(parts_total(merge_parts("v")).alias("total"))
    assert {r.total for r in in_parts.collect()} == ({total} if values else set())
    assert {r.total for r in df.groupBy("i").agg(exact_sum("v").alias("total")).collect()} == ({total} if values else set())
    assert df.limit(0).agg(exact_sum("v")).first()[0] is None


def test_totals_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0, 1.004), (0, 0.001), (1, -1.004), (1, -0.001), (2, 2.675)], "i int, v double")
    assert sorted(tuple(r) for r in df.groupBy("i").agg(rounded_sum("v")).collect()) == [(0, 1.01), (1, -1.01), (2, 2.68)]


@pytest.fixture(scope="module")
def cancelled(spark, tmp_path_factory) -> str:
    """One day's sales that cancel out, delivered on three days; made up for the test."""
    folder = str(tmp_path_factory.mktemp("cancelled"))
    rows = [
        ("2024-03-01", "1", str(k), "Ana", amount, amount, "f", k, dt.datetime(2024, 3, 2 + k))
        for k, amount in enumerate(["0.1", "0.2", "-0.3"])
    ]
    spark.createDataFrame(rows, jobs.SALE_FEED_SCHEMA).write.parquet(f"{folder}/sale_feed.parquet")
    spark.createDataFrame([("1", "Norte")], "distributor_code string, distributor_name string").write.parquet(f"{folder}/distributor_feed.parquet")
    return folder


def test_a_cancelled_day_does_not_sell_in_any_report(spark, cancelled, tmp_path):
    expected = [("Norte", "2024|03", 31, 0, 31)]
    assert [tuple(r) for r in reports.selling_days(spark, cancelled).collect()] == expected
    assert [tuple(r) for r in incremental.incremental_selling_days(spark, cancelled, str(tmp_path / "state")).collect()] == expected
    feed, landing = read_sale_feed(spark, cancelled), str(tmp_path / "landing")
    for day in range(3):
        feed.where(F.col("line_no") == day).coalesce(1).write.mode("append").parquet(landing)
    distributors = clean_distributors(read_distributor_feed(spark, cancelled))
    for report, read, result in (
        ("selling_days", jobs.read_selling_days_state, expected),
        ("top_sellers_annual", jobs.read_top_sellers_state, [("Norte", 2024, "Ana", 0.0, 1)]),
    ):
        state = str(tmp_path / report)
        jobs.maintain_report_stream(spark, landing, distributors, state, f"{state}-log", report, max_files_per_trigger=1)
        assert [tuple(r) for r in read(spark, state).collect()] == result


def test_monthly_totals_of_a_cancelled_day_are_zero(spark, cancelled):
    (row,) = reports.monthly_sales_totals(spark, cancelled).collect()
    assert (row.net_quantity, row.net_amount, row.sales_rows, row.customers) == (0.0, 0.0, 3, 3)
    assert [r.total_amount for r in reports.seller_period_totals(spark, cancelled).collect()] == [0.0] * 3
