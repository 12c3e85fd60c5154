"""Resumed refreshes, published changes, repurchase scores and stored previews. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salescope.operators import profiling
from salescope.operators.repurchase import next_purchase_scores
from salescope.plans import refresh
from salescope.plans.publish import PublishedTable, row_changes
from salescope.plans.resume import resumable_refresh, table_version
from salescope.streaming.jobs import SALE_FEED_SCHEMA

LANDED = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def feed(spark):
    lines = [(f"2024-0{1 + n % 3}-0{1 + n % 7}", str(n % 3), str(n % 5), "Ana" if n % 2 else "Rui", "1", str(n), "f", n, LANDED) for n in range(40)]
    return spark.createDataFrame(lines, SALE_FEED_SCHEMA)


def masters(spark, *names):
    return spark.createDataFrame([(str(k), name) for k, name in enumerate(names)], "distributor_code string, distributor_name string")


def test_refresh_redoes_only_what_failed_or_changed(spark, feed, scratch):
    runs = lambda counts: {r.output: r.stored_in_run for r in counts.collect()}
    assert set(runs(resumable_refresh(feed, masters(spark, "Norte", "Sul"), scratch)).values()) == {1}
    named = masters(spark, "Norte", "Sul", "Leste")
    made = []

    def stop(output):
        made.append(output)
        if output == "selling_days":
            raise OSError("disk full")

    with pytest.raises(OSError):
        resumable_refresh(feed, named, scratch, before_step=stop)
    assert "sales" not in made and made[-1] == "selling_days"
    got = runs(resumable_refresh(feed.repartition(3), named, scratch))
    assert got == {"sales": 1, "distributors": 2, "new_customers": 2, "selling_days": 3, "top_sellers_monthly": 3, "top_sellers_quarterly": 3, "top_sellers_annual": 3}
    again = []
    resumable_refresh(feed, named, scratch, before_step=again.append)
    assert again == []


def test_version_ignores_order_but_not_repeats(spark, feed):
    assert table_version(feed) == table_version(feed.orderBy(F.desc("line_no")))
    assert table_version(feed) != table_version(feed.unionByName(feed.limit(1)))
    assert table_version(feed) != table_version(feed.limit(0))


def test_published_copy_receives_only_changed_rows(spark, scratch):
    schema = "name string, month int, total double"
    first = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), (None, 1, 3.0), ("b", 1, 4.0)], schema)
    then = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), (None, 1, 3.0), (None, None, 5.0)], schema)
    copy = PublishedTable(spark, f"{scratch}/copy", ["name", "month"])
    assert copy.read() is None
    assert copy.publish(first).first()[:] == (4, 0, 0, 0)
    assert copy.publish(then).first()[:] == (1, 1, 1, 2)
    assert rows(copy.read()) == rows(then)
    assert copy.publish(then).first()[:] == (0, 0, 0, 4)
    assert copy.publish(first.limit(0)).first()[:] == (0, 0, 4, 0)
    assert copy.read().count() == 0
    assert copy.publish(first).first()[:] == (4, 0, 0, 0)
    assert rows(copy.read()) == rows(first)
    assert row_changes(first, first, ["name", "month"]).count() == 0


def test_scores_follow_habits_and_ignore_later_sales(spark):
    as_of = dt.date(2024, 1, 1)
    regular = [(1, c, as_of + dt.timedelta(days=30 * k)) for c in range(60) for k in range(-24, 3)]
    gone = [(1, c, as_of - dt.timedelta(days=600 + c)) for c in range(100, 160)]
    sales = spark.createDataFrame(regular + gone, "distributor_id int, customer_id int, sale_date date")
    got = {r.customer_id: r for r in next_purchase_scores(sales, as_of).collect()}
    assert len(got) == 120 and all(0 <= r.probability <= 1 for r in got.values())
    assert all(got[c].probability > 0.8 and got[c].bought for c in range(60))
    assert all(got[c].probability < 0.2 and not got[c].bought for c in range(100, 160))
    before = {r.customer_id: r for r in next_purchase_scores(sales.where(F.col("sale_date") <= as_of), as_of).collect()}
    assert {c: r.probability for c, r in before.items()} == {c: r.probability for c, r in got.items()}
    assert not any(r.bought for r in before.values())
    assert next_purchase_scores(sales.limit(0), as_of).count() == 0


def test_previews_are_rows_of_the_stored_tables(spark, tables_root, scratch):
    refresh.data_profile(spark, f"{tables_root}/sf0.001", scratch)
    for part, table in (("sales_preview", "sales"), ("distributors_preview", "distributors")):
        preview, whole = rows(spark.read.parquet(f"{scratch}/profile/{part}")), rows(spark.read.parquet(f"{scratch}/{table}"))
        assert sum(preview.values()) == min(20, sum(whole.values())) and preview <= whole
    assert profiling.preview_rows(spark.range(5), 20).count() == 5
