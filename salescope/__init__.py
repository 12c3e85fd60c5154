"""Batch sales analytics for distributor sales feeds, built on Spark DataFrames.

The package turns delivered sales and distributor rows into a clean fact table and a
distributor dimension, then answers reporting questions over them: in which month each
customer was new to each distributor, on how many days each distributor sold per month,
and who the top sellers are per month, quarter and year, with data-quality and
incremental variants.

Layout:

* ``salescope.functions``: column expressions (parsing, calendar, money, text keys).
* ``salescope.operators``: ``DataFrame -> DataFrame`` building blocks.
* ``salescope.sources``: readers and writers (feeds, CSV, Parquet, JDBC).
* ``salescope.plans``: end-to-end jobs taking ``(spark, source_dir)``.
* ``salescope.streaming``: Structured Streaming versions of the ingest and reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
