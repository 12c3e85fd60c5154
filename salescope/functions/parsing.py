"""Strict text-to-value parsers for delivered fields, as JVM-side column expressions.

Every parser returns NULL for text it does not accept, never raising, so one bad field
cannot fail a job. A regular expression decides the accepted shape first; the cast that
follows only runs on text of that shape. This keeps Spark's lenient casts (which trim
whitespace or truncate ``77.0`` to ``77``) out of the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import as_column

# Accepted shapes of the typed fields.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
COMMA_DECIMAL_PATTERN = r"\A-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def missing_to_null(c) -> Column:
    """An empty text field stands for a missing value: turn ``''`` into NULL."""
    c = as_column(c)
    return F.when(c != F.lit(""), c)


def is_missing(c) -> Column:
    """True when the text is NULL or empty."""
    c = as_column(c)
    return c.isNull() | (c == F.lit(""))


def parse_date(c) -> Column:
    """Parse ``yyyy-MM-dd``, else ``dd/MM/yyyy``; anything else (padding, a time of day,
    single-digit parts, an impossible day such as ``31/04/2023``) gives NULL.

    Once the exact shape is checked, a day-first value is reordered to ISO and both go
    through the date cast, which rejects impossible days and is several times cheaper
    than a pattern-based parser."""
    c = as_column(c)
    iso = F.when(c.rlike(ISO_DATE_PATTERN), _try_cast(c, "date"))
    reordered = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    day_first = F.when(c.rlike(DAY_FIRST_DATE_PATTERN), _try_cast(reordered, "date"))
    return F.coalesce(iso, day_first)


def parse_int32(c) -> Column:
    """Digits with an optional leading minus that fit a 32-bit integer; leading zeros are
    allowed (``0042`` is 42). Spaces, ``.0`` suffixes and letters give NULL."""
    c = as_column(c)
    return F.when(c.rlike(INTEGER_PATTERN), _try_cast(c, "int"))


def parse_decimal_text(c) -> Column:
    """An optional minus, digits, then optionally ``.`` and digits, as a double.
    A decimal comma (``1,5``) or a thousands separator gives NULL."""
    c = as_column(c)
    return F.when(c.rlike(DECIMAL_PATTERN), _try_cast(c, "double"))


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay.
    A value of only spaces becomes ``''``."""
    return F.trim(as_column(c), F.lit(" "))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def comma_to_point(c) -> Column:
    """Text of a number with a decimal comma, its digits plain or in groups of three after
    dots, rewritten with a decimal point: ``1.234,56`` is ``1234.56``. Other text stays."""
    c = as_column(c)
    return F.when(c.rlike(COMMA_DECIMAL_PATTERN), F.translate(c, ",.", ".")).otherwise(c)
