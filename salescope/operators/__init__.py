"""``DataFrame -> DataFrame`` operators that the jobs are composed from.

Each takes DataFrames (and column names or options) and returns a lazy DataFrame, so they
chain with ``DataFrame.transform`` and run on any table with the expected columns.
"""

from salescope.operators import (
    activity,
    approx,
    cleaning,
    customers,
    enrich,
    forecast,
    periods,
    profiling,
    quality,
    rankings,
)

__all__ = [
    "activity",
    "approx",
    "cleaning",
    "customers",
    "enrich",
    "forecast",
    "periods",
    "profiling",
    "quality",
    "rankings",
]
