"""Report jobs over the delivered inputs in a folder.

Every job takes ``(spark, source_dir)`` (plus its own parameters), reads the delivered
tables from ``source_dir``, cleans them with the ingest rules and returns a lazy
DataFrame; nothing is collected. The result columns are part of each job's interface.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import month_close_seconds
from salescope.operators import activity, approx, comparisons, customers, date_ranges, forecast, history, overlap, profiling, quality, rankings, repurchase, returns, similar_names
from salescope.operators.cleaning import clean_sales, dedupe_kept_rows, kept_sales_rows
from salescope.operators.enrich import name_sales
from salescope.plans.tables import clean_sales_from_lines, clean_tables, named_clean_sales, split_lines
from salescope.sources.feeds import read_feed_lines, read_sale_feed
from salescope.workspace import shared_dir, stored

# ---------------------------------------------------------------- ingest and profile


def ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean, deduplicated sales fact."""
    return clean_tables(spark, source_dir).sales


def ingest_distributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean distributor dimension."""
    return clean_tables(spark, source_dir).distributors


def ingest_sales_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean sales fact parsed from raw delimited file lines."""
    return clean_sales_from_lines(spark, source_dir)


def ingest_sales_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The clean sales as they stood at arrival instant ``as_of`` (all rows when None)."""
    feed = read_sale_feed(spark, source_dir)
    if as_of is not None:
        feed = feed.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    return clean_sales(feed)


def data_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest sale date of the clean sales (previews via ``data_profile_parts``)."""
    return data_profile_parts(spark, source_dir).date_range


def data_profile_parts(spark: SparkSession, source_dir: str) -> profiling.Profile:
    """The profile with its side outputs: both previews and the earliest months."""
    sales, distributors = clean_tables(spark, source_dir)
    return profiling.data_profile(sales, distributors)


def earliest_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 calendar months holding clean sales, in order."""
    return profiling.earliest_months(ingest_sales(spark, source_dir), 20)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 20-row preview of the clean sales."""
    return profiling.preview_rows(ingest_sales(spark, source_dir), 20)


def months_covered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales rows per calendar month present."""
    return profiling.months_covered(ingest_sales(spark, source_dir))


def sample_sales(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each clean sale kept with probability ``fraction``, by a seeded hash of its columns,
    so the same seed gives the same rows however they are stored."""
    sales = ingest_sales(spark, source_dir)
    return sales.where(F.pmod(F.xxhash64(F.lit(seed), *sales.columns), F.lit(1_000_000)) < fraction * 1_000_000)


# ---------------------------------------------------------------- selling activity


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net quantity and amount per distributor name and sale day."""
    return activity.daily_totals(named_clean_sales(spark, source_dir))


def active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which each distributor name sold (net quantity or amount positive)."""
    return activity.active_days(named_clean_sales(spark, source_dir))


def selling_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, selling and idle days per distributor name and month; unknown
    distributors (NULL name) report 0 selling days."""
    return activity.selling_days(named_clean_sales(spark, source_dir))


def selling_days_true_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``selling_days``, with the real selling days of unknown distributors."""
    return activity.selling_days(named_clean_sales(spark, source_dir), count_unmatched=True)


def selling_days_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, selling and idle days per distributor code and month, no name lookup."""
    return activity.selling_days(ingest_sales(spark, source_dir), keys=["distributor_id"], count_unmatched=True)


def monthly_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net quantity, net amount, rows and distinct customers per name and month."""
    return activity.monthly_totals(named_clean_sales(spark, source_dir))


def selling_days_restated(spark: SparkSession, source_dir: str, grace_days: int = 5) -> DataFrame:
    """Months whose selling days differ between the month's close and now.

    A month closes at 00:00 UTC ``grace_days`` days after its last day. Selling days of a
    month only depend on that month's sales, so the at-close figure is the same report
    over the rows that arrived before their own month closed: one extra filter, no loop.
    """
    feed = read_sale_feed(spark, source_dir)
    sales, distributors = clean_tables(spark, source_dir)
    final = activity.selling_days(name_sales(sales, distributors))
    on_time = kept_sales_rows(feed).where(
        F.unix_seconds("received_at") < month_close_seconds("sale_date", grace_days)
    )
    at_close_sales = dedupe_kept_rows(on_time)
    at_close = activity.selling_days(name_sales(at_close_sales, distributors)).select(
        "distributor_name", "year_month", F.col("selling_days").alias("selling_days_at_close")
    )
    joined = final.join(
        at_close,
        (final.year_month == at_close.year_month) & final.distributor_name.eqNullSafe(at_close.distributor_name),
        "left",
    )
    return joined.where(
        at_close.selling_days_at_close.isNull() | (at_close.selling_days_at_close != final.selling_days)
    ).select(
        final.distributor_name,
        final.year_month,
        at_close.selling_days_at_close,
        final.selling_days.alias("selling_days_final"),
    )


def selling_days_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the selling-days report with the time at which it was valid."""
    _, distributors = clean_tables(spark, source_dir)
    return history.selling_days_history(name_sales(history.dated_sales(read_sale_feed(spark, source_dir)), distributors))


def distributor_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and selling days that each pair of distributor names has in common."""
    named = named_clean_sales(spark, source_dir)
    masks = stored(overlap.day_masks(activity.active_days(named.where("distributor_name is not null"))), "day_masks")
    return overlap.distributor_overlap(named, masks)


# ---------------------------------------------------------------- customers


def match_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The purchases that returned units came from, and the returns that match none."""
    return returns.match_returns(ingest_sales(spark, source_dir))


def first_seen_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest sale day and row count of each customer at each distributor code."""
    return customers.first_seen(ingest_sales(spark, source_dir))


def new_customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distributor name, customer and month in which that customer was new."""
    sales, distributors = clean_tables(spark, source_dir)
    return customers.new_customer_months(sales, distributors)


def new_customers(spark: SparkSession, source_dir: str, months: list[str] | None = None) -> DataFrame:
    """The new-customer matrix: one 0/1 column per month in which somebody was new.

    Without ``months`` the columns are found from the data first; the long form is then
    checkpointed to the shared folder so that finding them and pivoting read one stored
    result instead of cleaning the sales twice."""
    long_form = new_customer_months(spark, source_dir)
    if months is None:
        shared_dir(spark)
        long_form = long_form.checkpoint(eager=True)
    return customers.new_customers_matrix(long_form, months)


def new_customer_months_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first month of each customer under each distributor name, codes pooled."""
    return customers.new_customer_months_by_name(named_clean_sales(spark, source_dir))


def new_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of new customers per distributor name and month."""
    return customers.new_customer_counts(new_customer_months(spark, source_dir))


def returning_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, new and returning customers per distributor name and month."""
    return customers.returning_customers(named_clean_sales(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-month cohort still buying N months later, per name."""
    return customers.customer_cohorts(named_clean_sales(spark, source_dir))


def multi_distributor_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who bought from more than one distributor code."""
    return customers.multi_distributor_customers(ingest_sales(spark, source_dir))


# ---------------------------------------------------------------- rankings


def top_sellers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 (distributor, seller) pairs per month of year, years pooled."""
    return rankings.top_sellers(named_clean_sales(spark, source_dir), "month")


def top_sellers_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 (distributor, seller) pairs per quarter of year, years pooled."""
    return rankings.top_sellers(named_clean_sales(spark, source_dir), "quarter")


def top_sellers_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 (distributor, seller) pairs per calendar year."""
    return rankings.top_sellers(named_clean_sales(spark, source_dir), "year")


def top_sellers_monthly_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 pairs per (year, month), years not pooled."""
    return rankings.top_sellers(named_clean_sales(spark, source_dir), "year_month")


def top_sellers_quarterly_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 pairs per (year, quarter), years not pooled."""
    return rankings.top_sellers(named_clean_sales(spark, source_dir), "year_quarter")


def top_sellers_per_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 sellers within each distributor name and year."""
    return rankings.top_sellers(named_clean_sales(spark, source_dir), "year", per_distributor=True)


def seller_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair's total per month of year, quarter and year, before any cut."""
    shared_dir(spark)
    months = rankings.seller_month_amounts(named_clean_sales(spark, source_dir)).checkpoint()
    return rankings.seller_period_totals(months)


def top_sellers_any_dates(spark: SparkSession, source_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Top 10 pairs of each range of days, both ends included. Without ``ranges``: of the 30, 90
    and 365 days that end with each month that has sales."""
    named = named_clean_sales(spark, source_dir)
    if ranges is not None:
        wanted = spark.createDataFrame(ranges, "from_date date, to_date date")
        longest = max(((end - start).days + 1 for start, end in ranges), default=1)
    else:
        months = kept_sales_rows(read_sale_feed(spark, source_dir)).select(F.last_day("sale_date").alias("to_date")).distinct()
        longest, length = 365, F.explode(F.array(*map(F.lit, (30, 90, 365))))
        wanted = months.withColumn("days", length).select(F.date_sub("to_date", F.col("days") - 1).alias("from_date"), "to_date")
    return date_ranges.top_sellers_in_ranges(named, wanted, max(1, longest))


def distributor_annual_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """All distributor names ranked by net amount within each year."""
    return rankings.distributor_annual_ranking(named_clean_sales(spark, source_dir))


# ---------------------------------------------------------------- approximate and forecast


def approx_active_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per distributor name and month."""
    return approx.approx_active_customers(named_clean_sales(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per name and year."""
    return approx.approx_amount_quantiles(named_clean_sales(spark, source_dir))


def monthly_amount_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's net amount per distributor name from a linear trend of its history."""
    return forecast.monthly_amount_forecast(named_clean_sales(spark, source_dir))


# ---------------------------------------------------------------- comparisons over time


def _sale_day(spark: SparkSession, source_dir: str, pick) -> Column:
    """The earliest or latest sale date of all clean sales; repeats don't change it."""
    return kept_sales_rows(read_sale_feed(spark, source_dir)).agg(pick("sale_date")).scalar()


def idle_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unbroken run of days on which a distributor name sold nothing."""
    return comparisons.idle_streaks(named_clean_sales(spark, source_dir), _sale_day(spark, source_dir, F.max))


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers silent at a distributor name for longer than ever before."""
    return comparisons.lapsed_customers(named_clean_sales(spark, source_dir), _sale_day(spark, source_dir, F.max))


def year_over_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distributor name's monthly amount against the same month a year earlier."""
    first, last = (_sale_day(spark, source_dir, pick) for pick in (F.min, F.max))
    return comparisons.year_over_year(named_clean_sales(spark, source_dir), first, last)


def seller_period_totals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair's total per month and quarter of each year, before any cut."""
    shared_dir(spark)
    months = rankings.seller_month_amounts(named_clean_sales(spark, source_dir)).checkpoint()
    return rankings.seller_period_totals_by_year(months)


# ---------------------------------------------------------------- data quality


def late_arrivals(spark: SparkSession, source_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Rows landing more than ``max_lag_days`` after their sale day, per name and month."""
    _, distributors = clean_tables(spark, source_dir)
    return quality.late_arrivals(read_sale_feed(spark, source_dir), distributors, max_lag_days)


def sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows the ingest drops, with the failing field and the kind of failure."""
    return quality.sales_rejects(read_sale_feed(spark, source_dir))


def unparsed_field_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and typed field: present values that fail to parse."""
    return quality.unparsed_field_counts(read_sale_feed(spark, source_dir))


def feed_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per file delivery with counts, line range and resend number."""
    return quality.feed_file_summary(read_sale_feed(spark, source_dir))


def malformed_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of raw sales files that do not hold exactly six fields."""
    return quality.malformed_lines(split_lines(read_feed_lines(spark, source_dir)))


def duplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales delivered more than once, with copies and deliveries."""
    return quality.duplicate_sales(read_sale_feed(spark, source_dir))


def distributor_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributor rows whose id has several names or whose name has several ids."""
    return quality.distributor_conflicts(ingest_distributors(spark, source_dir))


def unknown_distributor_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of distributor ids missing from the dimension, per id."""
    sales, distributors = clean_tables(spark, source_dir)
    return quality.unknown_distributor_sales(sales, distributors)


def idle_distributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributor rows with no clean sales."""
    sales, distributors = clean_tables(spark, source_dir)
    return quality.idle_distributors(sales, distributors)


def seller_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller names under one code that differ only in case, Unicode form or spaces."""
    return quality.seller_name_variants(ingest_sales(spark, source_dir))


def misspelt_seller_names(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of seller names that differ by a letter or two."""
    return similar_names.misspelt_seller_names(ingest_sales(spark, source_dir), max_edits)


def distributor_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributor names that differ only in case, Unicode form or spaces."""
    return quality.distributor_name_variants(ingest_distributors(spark, source_dir))


def comma_amounts_lost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money missing from the reports because of decimal commas, per name and month."""
    _, distributors = clean_tables(spark, source_dir)
    return quality.comma_amounts_lost(read_sale_feed(spark, source_dir), distributors)


def next_purchase_scores(spark: SparkSession, source_dir: str, horizon: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """How likely each customer of a distributor is to buy within ``horizon`` days after
    ``as_of``, by default that long before the latest sale, and whether it did."""
    sales = stored(ingest_sales(spark, source_dir), "sales")
    if as_of is None:
        as_of = (sales.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)) - dt.timedelta(days=horizon)
    return repurchase.next_purchase_scores(sales, as_of, horizon)
