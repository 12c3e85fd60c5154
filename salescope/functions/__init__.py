"""Column expressions: strict parsers, calendar parts, exact money sums and text keys."""

from salescope.functions.calendar import (
    days_between,
    days_in_month,
    month_close_seconds,
    month_label,
    month_label_of,
    month_start,
    months_between_labels,
    utc_date,
)
from salescope.functions.feedline import split_feed_line
from salescope.functions.money import exact_sum, rounded_sum
from salescope.functions.parsing import (
    is_missing,
    missing_to_null,
    parse_date,
    parse_decimal_text,
    parse_int32,
    trim_spaces,
)
from salescope.functions.text import name_match_key, nfc

__all__ = [
    "days_between",
    "days_in_month",
    "exact_sum",
    "is_missing",
    "missing_to_null",
    "month_close_seconds",
    "month_label",
    "month_label_of",
    "month_start",
    "months_between_labels",
    "name_match_key",
    "nfc",
    "parse_date",
    "parse_decimal_text",
    "parse_int32",
    "rounded_sum",
    "split_feed_line",
    "trim_spaces",
    "utc_date",
]
