"""Readers and writers: delivered feeds, delimited files, Parquet and JDBC."""

from salescope.sources.feeds import (
    read_delimited,
    read_distributor_feed,
    read_distributors_csv,
    read_feed_lines,
    read_sale_feed,
    read_sales_csv,
    read_table,
    table_path,
)
from salescope.sources.files import read_text_lines, write_parquet, write_single_csv
from salescope.sources.jdbc import jdbc_options, read_jdbc, write_jdbc

__all__ = [
    "jdbc_options",
    "read_delimited",
    "read_distributor_feed",
    "read_distributors_csv",
    "read_feed_lines",
    "read_jdbc",
    "read_sale_feed",
    "read_sales_csv",
    "read_table",
    "read_text_lines",
    "table_path",
    "write_jdbc",
    "write_parquet",
    "write_single_csv",
]
