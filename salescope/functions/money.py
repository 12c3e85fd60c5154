"""Exact sums and half-up rounding of measures stored as doubles.

Measures are kept as doubles in the clean table, as delivered. Adding doubles depends on
the order of the additions, which can move a total across a half cent or leave a
cancelled day just above zero. Sums therefore run in decimal types: casting a double to
a decimal takes its shortest decimal form, so a value read from ``12.50`` adds as exactly
``12.5``.

A sum is kept in parts, by the size and the decimals of the values in them, and each part has
room for any number of such values. Parts of the same rows are equal however the rows were
grouped, so jobs that add up batch by batch, or month by month, store parts and turn them into
a double only in a final column. Values below ten million with up to four decimals, which is
nearly all money, add as long integers, several times faster than as decimals. A value of
10^19 or more, or with more than 20 decimals, fits no part whole; such values are added as
doubles in a part of their own and don't touch the others.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import as_column

#: Values below the first bound add as long integers if they have four decimals at most, others
#: below the second one with 20 decimals, and those below the third with as many as doubles have.
SHORT_BELOW, FINE_BELOW, LARGE_BELOW = 1e7, 1e8, 1e19
FINE, LARGE = T.DecimalType(28, 20), T.DecimalType(28, 9)
PARTS = ("units", "steps", "fine", "large", "beyond")


def sum_parts(c) -> Column:
    """Aggregate: the exact sum of a double column in parts, to be stored and merged. units and
    steps, of a ten-thousandth, are those of values that add as long integers."""
    value = as_column(c).cast("double")
    size, steps = F.abs(value), F.rint(value * 10_000)
    short = (size < SHORT_BELOW) & (steps / 10_000 == value)
    fine = F.when(~short & (size < FINE_BELOW), value.try_cast(FINE))
    return F.struct(
        F.sum(F.when(short, value.try_cast("bigint"))).alias("units"),
        F.sum(F.when(short, (steps % 10_000).cast("bigint"))).alias("steps"),
        F.sum(fine).alias("fine"),
        F.sum(F.when((size >= FINE_BELOW) & (size < LARGE_BELOW), value.try_cast(LARGE))).alias("large"),
        F.sum(F.when(size >= LARGE_BELOW, value).when(fine.cast("double") != value, value - fine.cast("double"))).alias("beyond"),
    )


def merge_parts(c, window: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of sums stored in parts, in parts again, or their running sum over a
    window."""
    sums = {name: F.sum(as_column(c)[name]) for name in PARTS}
    return F.struct(*((total if window is None else total.over(window)).alias(name) for name, total in sums.items()))


def _total(parts: Column, finish) -> Column:
    """The parts together. Decimal types are chosen so that no addition rounds."""
    units, steps, fine, large, beyond = (F.coalesce(parts[name], F.lit(0)) for name in PARTS)
    short = units.cast(T.DecimalType(19, 0)) + steps.cast(T.DecimalType(16, 0)) * F.lit(Decimal("0.0001"))
    whole = (large.try_cast(T.DecimalType(27, 9)) + short).try_cast(T.DecimalType(26, 9))
    exact = finish(whole + fine.try_cast(T.DecimalType(37, 20))).cast("double")
    total = F.coalesce(exact, large.cast("double") + short.cast("double") + fine.cast("double")) + beyond
    return F.when(F.coalesce(*(parts[name].cast("double") for name in PARTS)).isNotNull(), total)


def parts_total(parts) -> Column:
    """A sum in parts as a double, not rounded; NULL when there was no value."""
    return _total(as_column(parts), lambda total: total)


def exact_sum(c) -> Column:
    """Exact sum as a double, not rounded; NULLs skipped, NULL when every value is NULL."""
    return parts_total(sum_parts(c))


def rounded_sum(c, places: int = 2) -> Column:
    """Exact sum rounded to ``places`` with halves away from zero, as a double."""
    return _total(sum_parts(c), lambda total: F.round(total, places))


def rounded_total(df: DataFrame, column: str, places: int = 2) -> Column:
    """``rounded_sum`` of a column of ``df`` that holds either values or sums in parts."""
    in_parts = isinstance(df.schema[column].dataType, T.StructType)
    return _total((merge_parts if in_parts else sum_parts)(column), lambda total: F.round(total, places))
