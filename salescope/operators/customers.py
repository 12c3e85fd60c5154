"""Customer reports: first purchases, new-customer months, returning customers, cohorts.

Newness is found with an aggregate, not a window over every sale: the earliest date per
(distributor code, customer) is a grouped ``min`` that combines on each task before the
shuffle, and only that much smaller result meets the distributor names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import month_label, month_start, months_between_labels
from salescope.operators.enrich import name_sales


def first_seen(sales: DataFrame, keys: list[str] = ["distributor_id", "customer_id"]) -> DataFrame:
    """Earliest sale_date, its month label and the row count per ``keys``; every row
    counts, returns and zero amounts included."""
    return sales.groupBy(*keys).agg(
        F.min("sale_date").alias("first_sale_date"),
        F.count(F.lit(1)).alias("sales_rows"),
    ).select(*keys, "first_sale_date", month_label("first_sale_date").alias("first_month"), "sales_rows")


def new_customer_months(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Each (distributor name, customer, month) in which the customer was new.

    Newness is judged per distributor code; the first month of a code goes to every name
    of that code (NULL for an unknown code), so a customer can have several rows.
    """
    firsts = sales.groupBy("distributor_id", "customer_id").agg(F.min("sale_date").alias("first_sale_date"))
    named = name_sales(firsts, distributors)
    return named.select(
        "distributor_name", "customer_id", month_label("first_sale_date").alias("year_month")
    ).distinct()


def new_customer_months_by_name(named_sales: DataFrame) -> DataFrame:
    """The month of each (distributor name, customer)'s earliest sale, codes that share a
    name judged together; all NULL names form one group."""
    return named_sales.groupBy("distributor_name", "customer_id").agg(
        month_label(F.min("sale_date")).alias("year_month")
    )


def new_customer_counts(new_months: DataFrame) -> DataFrame:
    """Distinct new customers per (distributor name, month)."""
    return new_months.groupBy("distributor_name", "year_month").agg(
        F.count_distinct("customer_id").alias("new_customers")
    )


def presence_pivot(
    df: DataFrame,
    keys: list[str],
    label: str,
    values: list[str] | None = None,
) -> DataFrame:
    """(keys, label) rows to a 0/1 matrix with one column per label in ascending order.

    Give ``values`` to fix the columns; otherwise the distinct labels are found first
    (one small job whose result is bounded by the calendar, not by the data).
    """
    if values is None:
        values = [r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().orderBy(label).collect()]
    if not values:
        return df.select(*keys).distinct()
    wide = df.groupBy(*keys).pivot(label, values).agg(F.max(F.lit(1)))
    return wide.fillna(0, subset=values)


def new_customers_matrix(new_months: DataFrame, months: list[str] | None = None) -> DataFrame:
    """The new-customer matrix: one row per (name, customer), one 0/1 column per month."""
    return presence_pivot(new_months, ["distributor_name", "customer_id"], "year_month", months)


def _customer_month_sets(named_sales: DataFrame) -> DataFrame:
    # The months in which each (name, customer) bought; bounded by the calendar span.
    return named_sales.groupBy("distributor_name", "customer_id").agg(
        F.collect_set(month_start("sale_date")).alias("months")
    )


def returning_customers(named_sales: DataFrame) -> DataFrame:
    """Active, new and returning customers per (distributor name, month)."""
    sets = _customer_month_sets(named_sales)
    rows = sets.select(
        "distributor_name",
        F.array_min("months").alias("first_month"),
        F.explode("months").alias("month"),
    )
    counts = rows.groupBy("distributor_name", "month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
    )
    return counts.select(
        "distributor_name",
        month_label("month").alias("year_month"),
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    )


def customer_cohorts(named_sales: DataFrame) -> DataFrame:
    """Distinct customers per (name, first-month cohort, months since the cohort month)."""
    sets = _customer_month_sets(named_sales)
    rows = sets.select(
        "distributor_name",
        F.array_min("months").alias("cohort"),
        F.explode("months").alias("month"),
    )
    return rows.groupBy(
        "distributor_name",
        month_label("cohort").alias("cohort_month"),
        months_between_labels("cohort", "month").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def multi_distributor_customers(sales: DataFrame) -> DataFrame:
    """Customers with sales at two or more distributor codes, with the count of codes
    and their earliest sale date at any of them."""
    per_code = sales.groupBy("customer_id", "distributor_id").agg(F.min("sale_date").alias("first"))
    return (
        per_code.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("distributors"), F.min("first").alias("first_sale_date"))
        .where(F.col("distributors") > 1)
    )
