"""The incremental store over many small batches, made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salescope.operators import activity, history
from salescope.operators.cleaning import clean_sales
from salescope.operators.enrich import name_sales
from salescope.plans.incremental import GENERATION, IncrementalStore
from salescope.streaming.jobs import SALE_FEED_SCHEMA

START = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def delivered(spark):
    """Six deliveries of sales, returns and repeats of earlier rows."""
    lines = []
    for k in range(6):
        for n in range(12):
            day, amount = 1 + n * (k + 2) % 5, (n % 4 - 1.5) * (k % 3 + 1)
            lines.append((f"2024-0{1 + n % 2}-0{day}", str(n % 3), str(n), "Ana", "1" if amount > 0 else "-1", str(amount), f"f{k}", n, START + dt.timedelta(days=k)))
    distributors = spark.createDataFrame([(0, "Norte"), (1, "Sul"), (1, "Sul 2")], "distributor_id int, distributor_name string")
    return spark.createDataFrame(lines, SALE_FEED_SCHEMA).persist(), distributors.persist()


def data_files(root: Path, generation: int) -> int:
    return len([p for p in root.rglob("part-*.parquet") if f"{GENERATION}={generation}" in str(p)])


def test_batches_are_compacted_and_every_delivery_can_be_read(spark, delivered, tmp_path):
    feed, distributors = delivered
    store = IncrementalStore(spark, str(tmp_path), distributors, ("selling_days", "new_customers"), compact_after=2)
    for k in range(6):
        landed = feed.where(F.col("received_at") <= F.lit(START + dt.timedelta(days=k)))
        if k == 2:  # a compaction that stops before its ledger row changes nothing
            commit, store._commit = store._commit, lambda *row: 1 / 0
            with pytest.raises(ZeroDivisionError):
                store.compact()
            store._commit = commit
        assert store.apply(landed, batches=1) == 1
    assert store.generation() >= 2 and store.ledger().count() <= 3
    assert data_files(tmp_path, store.generation()) <= 60
    assert rows(store.selling_days()) == rows(activity.selling_days(name_sales(clean_sales(feed), distributors)))
    history = store.selling_days_history().persist()
    for k in (0, 3, 5):
        at = START + dt.timedelta(days=k)
        then = clean_sales(feed.where(F.col("received_at") <= F.lit(at)))
        assert rows(store.sales(at)) == rows(then)
        valid = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert rows(valid.drop("valid_from", "valid_to")) == rows(activity.selling_days(name_sales(then, distributors)))
    assert store.apply(feed) == 0


def test_known_sales_are_left_out_without_a_join(spark):
    # the second delivery repeats a sale without name and amount, and brings a new one twice
    def feed(day: int, *customers: str):
        rows = [("2024-03-01", "1", c, None, "2", None, "f", k, dt.datetime(2024, 3, day)) for k, c in enumerate(customers)]
        return spark.createDataFrame(rows, SALE_FEED_SCHEMA)

    new = history.newly_dated_sales(feed(3, "7", "8", "8"), history.dated_sales(feed(2, "7")))
    assert [(r.customer_id, r.seller_name, r.valid_from.day) for r in new.collect()] == [(8, None, 3)]
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
