"""Laws the reports obey, error bounds of the approximate ones, and plan shapes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salescope.operators import rankings
from salescope.plans import refresh, reports
from salescope.plans.tables import named_clean_sales

FOLDER = "odd"


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/{FOLDER}"


def test_cleaning_is_idempotent_and_partition_independent(spark, folder):
    from salescope.operators.cleaning import dedupe_kept_rows

    clean = reports.ingest_sales(spark, folder)
    again = dedupe_kept_rows(clean.repartition(3))
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, again.collect()))


def test_selling_and_idle_days_add_up(spark, folder):
    for r in reports.selling_days(spark, folder).collect():
        assert r.selling_days + r.idle_days == r.total_days
        assert 0 <= r.selling_days <= r.total_days


def test_active_days_match_selling_days(spark, folder):
    per_month = Counter(
        (r.distributor_name, f"{r.sale_date.year:04d}|{r.sale_date.month:02d}")
        for r in reports.active_days(spark, folder).collect()
        if r.distributor_name is not None
    )
    for r in reports.selling_days(spark, folder).collect():
        if r.distributor_name is not None:
            assert per_month[(r.distributor_name, r.year_month)] == r.selling_days


def test_ranks_run_from_one_without_gaps(spark, folder):
    groups = defaultdict(list)
    for r in reports.top_sellers_monthly(spark, folder).collect():
        groups[r.month].append(r.rank)
    for ranks in groups.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) <= 10


def test_period_totals_contain_the_rankings(spark, folder, scratch):
    totals = reports.seller_period_totals(spark, folder)
    ranked = rankings.top_n_per_group(totals, ["grain", "period"], rankings.seller_order(), 10)
    expected = {(r.grain, r.period, r.rank, r.distributor_name, r.seller_name, r.total_amount) for r in ranked.collect()}
    actual = {tuple(r) for r in refresh.top_sellers_rankings(spark, folder, scratch).collect()}
    assert actual == expected


def test_returning_plus_new_is_active(spark, folder):
    for r in reports.returning_customers_monthly(spark, folder).collect():
        assert r.new_customers + r.returning_customers == r.active_customers


def test_cohorts_never_grow(spark, folder):
    base = {}
    rows = reports.customer_cohorts(spark, folder).collect()
    for r in rows:
        if r.months_since == 0:
            base[(r.distributor_name, r.cohort_month)] = r.customers
    for r in rows:
        assert r.customers <= base[(r.distributor_name, r.cohort_month)]


def test_approx_distinct_within_bounds(spark, folder):
    exact = {(r.distributor_name, r.year_month): r.active_customers for r in reports.returning_customers_monthly(spark, folder).collect()}
    approx = {(r.distributor_name, r.year_month): r.approx_customers for r in reports.approx_active_customers_monthly(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert all(a >= 1 for a in approx.values())
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_quantiles_are_amounts_near_their_rank(spark, folder):
    amounts = defaultdict(list)
    for r in named_clean_sales(spark, folder).where("amount IS NOT NULL").collect():
        amounts[(r.distributor_name, r.sale_date.year)].append(r.amount)
    for r in reports.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[(r.distributor_name, r.year)])
        n = len(values)
        assert r.amounts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "a percentile must be one of the amounts"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_sample_size_is_within_bounds(spark, folder):
    clean = reports.ingest_sales(spark, folder)
    n = clean.count()
    sample = reports.sample_sales(spark, folder, fraction=0.01, seed=5).collect()
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)
    assert len(set(map(tuple, sample))) == len(sample)
    again = reports.sample_sales(spark, folder, fraction=0.01, seed=5).collect()
    assert Counter(map(tuple, sample)) == Counter(map(tuple, again))


def test_forecast_follows_a_linear_history(spark):
    import datetime as dt

    from salescope.operators.forecast import monthly_amount_forecast

    # Made-up history: 100, 200, 300 in three months gives 400 next.
    rows = [(dt.date(2024, m, 3), "D", float(100 * m)) for m in (1, 2, 3)]
    named = spark.createDataFrame(rows, "sale_date date, distributor_name string, amount double")
    (r,) = monthly_amount_forecast(named).collect()
    assert (r.forecast_month, r.history_months) == ("2024|04", 3)
    assert abs(r.forecast_amount - 400.0) < 1e-6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_scan_once_broadcast_and_stay_in_the_jvm(spark, folder):
    plan = _plan(reports.selling_days(spark, folder))
    assert plan.count("FileScan parquet") == 2
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_n_keeps_only_n_rows_per_task_before_the_shuffle(spark, folder):
    df = reports.top_sellers_monthly(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(reports.top_sellers_annual(spark, folder))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_period_operators_agree_with_the_report(spark, folder):
    from salescope.operators import activity, periods

    named = named_clean_sales(spark, folder)
    spine = periods.month_spine(named, ["distributor_name"])
    active = activity.active_days(named).withColumn("year_month", F.date_format("sale_date", "yyyy|MM"))
    counts = active.groupBy("distributor_name", "year_month").agg(F.count(F.lit(1)).alias("selling_days"))
    composed = periods.attach_counts(spine, counts, ["distributor_name", "year_month"], "selling_days", null_safe=True)
    expected = {(r.distributor_name, r.year_month, r.total_days, r.selling_days) for r in reports.selling_days_true_count(spark, folder).collect()}
    got = {(r.distributor_name, r.year_month, r.total_days, r.selling_days) for r in composed.collect()}
    assert got == expected
    firsts = periods.first_month_rows(named, ["distributor_id", "customer_id"]).select(
        "distributor_name", "customer_id", F.date_format("sale_date", "yyyy|MM").alias("year_month")
    ).distinct()
    assert {tuple(r) for r in firsts.collect()} == {tuple(r) for r in reports.new_customer_months(spark, folder).collect()}
    parts = periods.calendar_parts(named).select("year", "quarter", "month", "day").first()
    assert 1 <= parts.quarter <= 4 and 1 <= parts.day <= 31
    assert periods.distinct_periods(named).count() == reports.months_covered(spark, folder).count()
