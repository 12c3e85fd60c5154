"""A small hand-worked input with the expected output of each main job.

The rows are made up for the test. They cover a duplicate that only appears after date
parsing and trimming, months pooled across years, a day that nets to zero, selling days
on amount alone and on quantity alone, unknown distributor codes merging under a NULL
name, and rows dropped for an impossible date, a padded date, a missing customer and a
non-integer code.
"""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.operators import activity, customers, rankings
from salescope.operators.cleaning import clean_distributors, clean_sales
from salescope.operators.enrich import name_sales
from salescope.operators.profiling import date_range, earliest_months
from tests.helpers import assert_same_rows

DISTRIBUTOR_ROWS = [("1", "North"), ("2", "  South "), ("2", "South"), ("3", ""), (None, "Nowhere"), ("4", "Idle")]

SALES_ROWS = [
    ("2023-01-10", "1", "100", "Ana", "1", "10.00"),
    ("10/01/2023", "1", "100", " Ana ", "1", "10.00"),
    ("2023-01-20", "1", "100", "Bia", "2", "30.00"),
    ("2024-01-15", "1", "101", "Ana", "1", "20.00"),
    ("2024-02-29", "1", "100", "Ana", "1", "5.00"),
    ("2024-02-10", "2", "100", "Ana", "3", "40.00"),
    ("2024-02-10", "2", "102", "Ana", "-3", "-40.00"),
    ("2024-04-01", "2", "102", "Caio", "0", "7.50"),
    ("2024-04-02", "2", "102", "", "1", "1,5"),
    ("2024-02-05", "8", "103", "Davi", "1", "9.00"),
    ("2024-04-05", "9", "103", "Davi", "1", "2.00"),
    ("31/02/2024", "1", "104", "Ana", "1", "1.00"),
    (" 2024-03-01", "1", "105", "Ana", "1", "1.00"),
    ("2024-03-02", "1", None, "Ana", "1", "1.00"),
    ("2024-03-03", "x", "106", "Ana", "1", "1.00"),
]

FEED_SCHEMA = (
    "sale_date string, distributor_code string, customer_code string, seller_name string, quantity string, amount string"
)


@pytest.fixture(scope="module")
def tables(spark):
    feed = spark.createDataFrame(SALES_ROWS, FEED_SCHEMA)
    dist = spark.createDataFrame(DISTRIBUTOR_ROWS, "distributor_code string, distributor_name string")
    sales = clean_sales(feed).cache()
    distributors = clean_distributors(dist).cache()
    return sales, distributors, name_sales(sales, distributors)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_ingestion(tables):
    sales, distributors, _ = tables
    assert sales.count() == 10
    assert sorted(tuple(r) for r in distributors.collect()) == [(1, "North"), (2, "South"), (4, "Idle")]
    (row,) = date_range(sales).collect()
    assert (row.first_sale_date, row.last_sale_date) == (d("2023-01-10"), d("2024-04-05"))
    months = [tuple(r) for r in earliest_months(sales).collect()]
    assert months == [(2023, 1), (2024, 1), (2024, 2), (2024, 4)]


def test_selling_days(tables):
    _, _, named = tables
    expected = [
        ("North", "2023|01", 31, 2, 29),
        ("North", "2024|01", 31, 1, 30),
        ("North", "2024|02", 29, 1, 28),
        ("South", "2024|02", 29, 0, 29),
        ("South", "2024|04", 30, 2, 28),
        (None, "2024|02", 29, 0, 29),
        (None, "2024|04", 30, 0, 30),
    ]
    assert_same_rows(activity.selling_days(named).collect(), expected, "selling_days")
    true_count = [r if r[0] is not None else (None, r[1], r[2], 1, r[2] - 1) for r in expected]
    assert_same_rows(activity.selling_days(named, count_unmatched=True).collect(), true_count, "true count")


def test_new_customers_matrix(tables):
    sales, distributors, _ = tables
    matrix = customers.new_customers_matrix(customers.new_customer_months(sales, distributors))
    assert matrix.columns == ["distributor_name", "customer_id", "2023|01", "2024|01", "2024|02", "2024|04"]
    expected = [
        ("North", 100, 1, 0, 0, 0),
        ("North", 101, 0, 1, 0, 0),
        ("South", 100, 0, 0, 1, 0),
        ("South", 102, 0, 0, 1, 0),
        (None, 103, 0, 0, 1, 1),
    ]
    assert_same_rows(matrix.collect(), expected, "new_customers")


def test_top_sellers(tables):
    _, _, named = tables
    monthly = [
        ("North", 1, "Ana", 30.0, 1),
        ("North", 1, "Bia", 30.0, 2),
        (None, 2, "Davi", 9.0, 1),
        ("North", 2, "Ana", 5.0, 2),
        ("South", 2, "Ana", 0.0, 3),
        ("South", 4, "Caio", 7.5, 1),
        (None, 4, "Davi", 2.0, 2),
        ("South", 4, None, None, 3),
    ]
    quarterly = [
        ("North", 1, "Ana", 35.0, 1),
        ("North", 1, "Bia", 30.0, 2),
        (None, 1, "Davi", 9.0, 3),
        ("South", 1, "Ana", 0.0, 4),
        ("South", 2, "Caio", 7.5, 1),
        (None, 2, "Davi", 2.0, 2),
        ("South", 2, None, None, 3),
    ]
    annual = [
        ("North", 2023, "Bia", 30.0, 1),
        ("North", 2023, "Ana", 10.0, 2),
        ("North", 2024, "Ana", 25.0, 1),
        (None, 2024, "Davi", 11.0, 2),
        ("South", 2024, "Caio", 7.5, 3),
        ("South", 2024, "Ana", 0.0, 4),
        ("South", 2024, None, None, 5),
    ]
    assert_same_rows(rankings.top_sellers(named, "month").collect(), monthly, "monthly")
    assert_same_rows(rankings.top_sellers(named, "quarter").collect(), quarterly, "quarterly")
    assert_same_rows(rankings.top_sellers(named, "year").collect(), annual, "annual")


def test_top_cut_is_exact_through_ties(spark):
    # Twelve made-up sellers with equal totals: the first ten by name are kept.
    rows = [(d("2024-01-05"), "D", f"S{i:02d}", 10.0) for i in range(12)]
    named = spark.createDataFrame(rows, "sale_date date, distributor_name string, seller_name string, amount double")
    top = rankings.top_sellers(named, "year").orderBy("rank").collect()
    assert [r.seller_name for r in top] == [f"S{i:02d}" for i in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_rounding_ties_break_on_name(spark):
    # 10.001 and 10.004 both round to 10.00, so the seller name decides.
    rows = [(d("2024-01-05"), "D", "Zed", 10.001), (d("2024-01-06"), "D", "Amy", 10.004)]
    named = spark.createDataFrame(rows, "sale_date date, distributor_name string, seller_name string, amount double")
    top = rankings.top_sellers(named, "month").orderBy("rank").collect()
    assert [(r.seller_name, r.total_amount) for r in top] == [("Amy", 10.0), ("Zed", 10.0)]


def test_exact_sums_do_not_drift(spark):
    # Ten made-up lines of 0.1 and one return of 1.0 net to exactly zero: not a selling day.
    rows = [(d("2024-03-01"), "D", None, 0.1)] * 10 + [(d("2024-03-01"), "D", None, -1.0)]
    named = spark.createDataFrame(rows, "sale_date date, distributor_name string, quantity double, amount double")
    (row,) = activity.selling_days(named).collect()
    assert row.selling_days == 0
    (daily,) = activity.daily_totals(named).collect()
    assert daily.net_amount == 0.0 and daily.net_quantity is None
