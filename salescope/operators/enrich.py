"""Naming sales through the distributor dimension.

The dimension is joined by distributor_id with a left join, so an unknown id gets a NULL
name and an id listed under several names yields one row per name. Spark chooses the join
from the tables' sizes and can split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def name_sales(sales: DataFrame, distributors: DataFrame, key: str = "distributor_id") -> DataFrame:
    """Sales with ``distributor_name`` attached by a left equi-join on ``key``."""
    return sales.join(distributors.select(key, "distributor_name"), on=key, how="left")
