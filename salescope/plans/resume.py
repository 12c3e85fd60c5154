"""A full refresh that redoes only what never finished or whose inputs changed.

Every output goes to a new folder, and a ledger row names the folder once it is complete. A run
that stops leaves all earlier outputs readable, and the next one goes on at the step that
failed. Inputs are told apart by a checksum of their rows, so files that were only rewritten
or delivered again in another order cause no work.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import activity, customers, rankings
from salescope.operators.cleaning import clean_distributors, clean_sales
from salescope.operators.enrich import name_sales
from salescope.plans.refresh import REFRESH_OUTPUTS
from salescope.sources.logtable import log_exists

_LEDGER = "run int, output string, inputs string, folder string"


def table_version(table: DataFrame) -> str:
    """A checksum of a table's rows, repeats included, whatever their order."""
    code = F.xxhash64(*sorted(table.columns))
    total = table.agg(F.count(F.lit(1)), F.sum(code.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), *sorted(table.columns)))).first()
    return "-".join(map(str, total))


class StepLedger:
    """The finished outputs under a folder, each with the run and the inputs that made it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.root, self.path = spark, output_dir, f"{output_dir}/ledger"
        rows = spark.read.schema(_LEDGER).parquet(self.path).orderBy("run").collect() if log_exists(spark, self.path) else []
        self.done = {row.output: row for row in rows if row.output is not None}
        self.run = max((row.run for row in rows), default=0) + 1
        self._append(None, None, None)

    def _append(self, *row: str | None) -> None:
        self.spark.createDataFrame([(self.run, *row)], _LEDGER).coalesce(1).write.mode("append").parquet(self.path)

    def step(self, output: str, inputs: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The stored output, made anew only if it isn't there for these ``inputs``."""
        row = self.done.get(output)
        if row is not None and row.inputs == inputs:
            return self.spark.read.parquet(f"{self.root}/{row.folder}")
        folder = f"{output}/run={self.run}"
        make().write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        self._append(output, inputs, folder)
        self.done[output] = self.spark.createDataFrame([(self.run, output, inputs, folder)], _LEDGER).first()
        return self.spark.read.parquet(f"{self.root}/{folder}")


def resumable_refresh(
    feed: DataFrame, distributor_feed: DataFrame, output_dir: str, before_step: Callable[[str], None] = lambda output: None
) -> DataFrame:
    """Store the clean tables and the reports under ``output_dir``, as far as they need it.

    ``before_step`` is called with the name of each output that is about to be made; an error
    raised there, or in a step, stops the run. Returns (output, row_count, stored_in_run)."""
    spark = feed.sparkSession
    ledger = StepLedger(spark, output_dir)
    sales_version, distributors_version = table_version(feed), table_version(distributor_feed)
    both = f"{sales_version} {distributors_version}"
    tables = {}

    def store(output: str, make: Callable[[], DataFrame], inputs: str = both) -> DataFrame:
        def announced() -> DataFrame:
            before_step(output)
            return make()

        tables[output] = ledger.step(output, inputs, announced)
        return tables[output]

    sales = store("sales", lambda: clean_sales(feed), sales_version)
    distributors = store("distributors", lambda: clean_distributors(distributor_feed), distributors_version)
    named = name_sales(sales, distributors)
    new_months = store("new_customer_months", lambda: customers.new_customer_months(sales, distributors))
    store("new_customers", lambda: customers.new_customers_matrix(new_months))
    store("selling_days", lambda: activity.selling_days(named))
    amounts = store("seller_months", lambda: rankings.seller_month_amounts(named))
    for grain, output in (("month", "top_sellers_monthly"), ("quarter", "top_sellers_quarterly"), ("year", "top_sellers_annual")):
        store(output, lambda: rankings.top_sellers(amounts, grain))
    counts = [
        tables[output].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(output).alias("output"), "row_count", F.lit(ledger.done[output].run).alias("stored_in_run"))
        for output in REFRESH_OUTPUTS
    ]
    return reduce(DataFrame.unionByName, counts)
