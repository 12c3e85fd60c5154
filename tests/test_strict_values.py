"""Odd delivered values: huge and tiny amounts, line breaks in fields, broken quotes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salescope.functions.feedline import split_feed_line, strip_line_end
from salescope.functions.money import exact_sum, rounded_sum
from salescope.functions.parsing import parse_date, parse_decimal_text, parse_int32
from salescope.operators.forecast import monthly_amount_forecast
from salescope.plans import refresh, reports
from salescope.sources import logtable
from tests.helpers import assert_same_rows


def test_sums_hold_any_amount(spark):
    rows = [("a", 1e27), ("a", 1.0), ("b", 1e-13), ("c", 0.1), ("c", 0.2), ("d", 1.005), ("d", None), ("e", None)]
    df = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s"), rounded_sum("v").alias("r"))
    assert {r.k: (r.s, r.r) for r in df.collect()} == {
        "a": (1e27, 1e27), "b": (1e-13, 0.0), "c": (0.3, 0.3), "d": (1.005, 1.01), "e": (None, None)
    }


def test_fields_with_line_breaks_do_not_parse(spark):
    df = spark.createDataFrame([("2024-03-01\n", "77\n", "1.5\r"), ("2024-03-01", "77", "1.5")], "d string, i string, n string")
    got = df.select(parse_date("d"), parse_int32("i"), parse_decimal_text("n")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (dt.date(2024, 3, 1), 77, 1.5)]


def test_one_carriage_return_goes_and_an_open_quote_runs_to_the_end(spark):
    df = spark.createDataFrame([("a;b\r\r",), ('1;2;3;"open;x;',)], "line string")
    got = df.select(strip_line_end("line").alias("s"), split_feed_line("line").alias("f")).collect()
    assert got[0].s == "a;b\r"
    assert got[1].f == ["1", "2", "3", "open;x;"]


def test_only_a_missing_log_counts_as_absent(spark, scratch):
    assert not logtable.log_exists(spark, f"{scratch}/none")
    spark.range(3).write.parquet(f"{scratch}/log")
    assert logtable.log_exists(spark, f"{scratch}/log")
    for part in Path(scratch, "log").glob("part-*.parquet"):
        part.write_bytes(b"not parquet")  # made up for the test
    for crc in Path(scratch, "log").glob(".*.crc"):
        crc.unlink()
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        logtable.log_exists(spark, f"{scratch}/log")


def test_forecast_shares_the_next_month_and_keeps_unknown_names(spark):
    rows = [("a", dt.date(2024, 1, 5), 10.0), ("a", dt.date(2024, 2, 5), 20.0), ("a", dt.date(2024, 3, 5), 30.0), ("b", dt.date(2024, 1, 9), 6.0), (None, dt.date(2024, 3, 1), 7.0)]
    df = spark.createDataFrame(rows, "distributor_name string, sale_date date, amount double")
    got = {r.distributor_name: r for r in monthly_amount_forecast(df).collect()}
    assert {r.forecast_month for r in got.values()} == {"2024|04"}
    assert got["a"].forecast_amount == 40.0 and got["b"].forecast_amount == -4.0 and got[None].forecast_amount == 7.0
    assert got["b"].last_amount == 0.0 and got["b"].history_months == 3


@pytest.mark.parametrize("job", ["ingest_sales", "ingest_sales_text", "ingest_distributors", "selling_days", "top_sellers_annual", "data_profile", "sales_rejects"])
def test_jobs_store_what_they_return(spark, tables_root, scratch, job):
    folder = f"{tables_root}/odd"
    got = getattr(refresh, job)(spark, folder, scratch)
    assert_same_rows(got.collect(), getattr(reports, job)(spark, folder).collect(), job)
    table = {"ingest_sales": "sales", "ingest_sales_text": "sales", "ingest_distributors": "distributors", "data_profile": "profile/date_range"}.get(job, job)
    assert spark.read.parquet(f"{scratch}/{table}").count() == got.count()


def test_sample_is_the_same_however_rows_are_stored(spark, tables_root):
    rows = reports.sample_sales(spark, f"{tables_root}/sf0.001", 0.1)
    assert_same_rows(rows.collect(), reports.sample_sales(spark, f"{tables_root}/sf0.001", 0.1).repartition(3).collect(), "sample")
    assert 0 < rows.count() < reports.ingest_sales(spark, f"{tables_root}/sf0.001").where(F.lit(True)).count() / 5
