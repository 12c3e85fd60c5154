"""Returns, date ranges, common days and report versions against plain Python, on the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salescope.operators import activity, history
from salescope.operators.enrich import name_sales
from salescope.operators.returns import match_returns
from salescope.plans import reports
from salescope.plans.tables import clean_tables, named_clean_sales
from salescope.schemas import SALES_FIELDS
from salescope.sources.feeds import read_sale_feed


@pytest.fixture(scope="module")
def odd(tables_root) -> str:
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def named(spark, odd) -> list:
    return named_clean_sales(spark, odd).collect()


def returns_one_by_one(sales: list) -> Counter:
    """Units by (distributor, customer, return day, purchase day, seller), matched unit by unit."""
    customers = defaultdict(list)
    for s in sales:
        if s.quantity:
            customers[s.distributor_id, s.customer_id].append(s)
    found = Counter()
    for key, rows in customers.items():
        bought, returned = defaultdict(Decimal), defaultdict(Decimal)
        for s in rows:
            units = Decimal(str(s.quantity))
            if units > 0:
                bought[s.sale_date, s.seller_name is not None, s.seller_name or ""] += units
            else:
                returned[s.sale_date] -= units
        for day in sorted(returned):
            left = returned[day]
            for purchase in sorted(p for p in bought if p[0] <= day):
                taken = min(left, bought[purchase])
                if taken:
                    found[(*key, day, purchase[0], purchase[2] if purchase[1] else None)] += taken
                bought[purchase] -= taken
                left -= taken
            if left:
                found[(*key, day, None, None)] += left
    return found


def as_counter(df) -> Counter:
    return Counter({tuple(r)[:-1]: Decimal(str(r.returned_quantity)) for r in df.collect()})


def test_returns_match_the_oldest_purchases(spark, odd):
    rows = [(dt.date(2024, 1, 1 + (k * k) % 9), k % 3 % 2, 7, [None, "", "Ana", "É"][k % 4], float(k * 31 % 17 - 8) / 2, 1.0) for k in range(120)]
    made_up = spark.createDataFrame(rows, "sale_date date, distributor_id int, customer_id int, seller_name string, quantity double, amount double")
    for sales in (made_up, reports.ingest_sales(spark, odd)):
        assert as_counter(match_returns(sales)) == returns_one_by_one(sales.collect())


def test_ranges_equal_totals_over_their_days(spark, odd, named):
    first, last = min(s.sale_date for s in named), max(s.sale_date for s in named)
    ranges = [(first, last), (first, first), (last, first), (dt.date(2022, 1, 1), dt.date(2022, 12, 31))]
    ranges += [(first + dt.timedelta(a), first + dt.timedelta(a + n)) for a, n in ((3, 64), (64, 63), (100, 1), (257, 511), (257, 511))]
    got = defaultdict(list)
    for r in reports.top_sellers_any_dates(spark, odd, ranges).orderBy("rank").collect():
        got[r.from_date, r.to_date].append((r.distributor_name, r.seller_name, r.total_amount))
    for start, end in ranges:
        totals = defaultdict(list)
        for s in named:
            if start <= s.sale_date <= end:
                totals[s.distributor_name, s.seller_name].append(s.amount)
        summed = []
        for pair, amounts in totals.items():
            known = [Decimal(str(a)) for a in amounts if a is not None]
            summed.append((*pair, float(sum(known).quantize(Decimal("0.01"), ROUND_HALF_UP)) if known else None))
        summed.sort(key=lambda t: (t[2] is None, -(t[2] or 0), t[1] is not None, t[1] or "", t[0] is not None, t[0] or ""))
        assert got[start, end] == summed[:10]


def test_common_customers_and_days(spark, odd, named):
    customers, days = defaultdict(set), defaultdict(set)
    for s in named:
        customers[s.distributor_name].add(s.customer_id)
    for r in reports.active_days(spark, odd).collect():
        days[r.distributor_name].add(r.sale_date)
    customers.pop(None, None)
    expected = {
        (a, b, len(customers[a]), len(customers[b]), len(customers[a] & customers[b]), len(days[a] & days[b]), len(days[a] | days[b]))
        for a, b in combinations(sorted(customers), 2)
        if customers[a] & customers[b]
    }
    assert expected and {tuple(r) for r in reports.distributor_overlap(spark, odd).collect()} == expected


def test_versions_are_the_report_at_any_instant(spark, odd):
    feed, (_, distributors) = read_sale_feed(spark, odd), clean_tables(spark, odd)
    versions = reports.selling_days_history(spark, odd).persist()
    arrivals = sorted(r[0] for r in feed.select("received_at").distinct().collect())
    for instant in (arrivals[0], arrivals[len(arrivals) // 2], arrivals[-1]):
        at = F.lit(instant)
        then = history.as_of(history.dated_sales(feed), at)
        assert then.columns == SALES_FIELDS
        valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
        expected = activity.selling_days(name_sales(then, distributors))
        assert Counter(map(tuple, valid.collect())) == Counter(map(tuple, expected.collect()))
    rows = sorted(versions.collect(), key=lambda r: (r.distributor_name or "", r.distributor_name is None, r.year_month, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if (a.distributor_name, a.year_month) == (b.distributor_name, b.year_month):
            assert a.valid_to == b.valid_from and a.selling_days != b.selling_days
