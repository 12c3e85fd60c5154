"""Splitting a raw ``;``-delimited sales line into its fields, inside the JVM.

A field that starts with a double quote runs to the next double quote; the quotes are
dropped and a ``;`` inside them is kept. Other fields run to the next ``;``. Fields bind
by position, so the count is kept for the malformed-line report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import as_column

# One field: starts at the line start or after a ';'; either a quoted run (closing quote
# optional at the end of the line) or plain text up to the next ';'.
FIELD_PATTERN = r'(?<=\A|;)("[^"]*"[^;]*|"[^"]*\z|[^;]*)'
QUOTED_CONTENT = r'^"([^"]*)'


def strip_line_end(line) -> Column:
    """Remove one trailing carriage return, so CRLF and LF files read alike."""
    return F.regexp_replace(as_column(line), r"\r\z", "")


def split_feed_line(line) -> Column:
    """Array of the line's fields with quotes removed; an empty line gives one empty field."""
    line = as_column(line)
    # most lines have no quotes, and a plain split takes a fraction of the time
    return F.when(line.contains('"'), _split_quoted(line)).otherwise(F.split(line, ";", -1))


def _split_quoted(line: Column) -> Column:
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), F.lit(1))
    # an open quote runs to the end, so a ';' there doesn't begin another field
    open_end = F.get(raw, F.size(raw) - 2).rlike(r'\A"[^"]*;\z')
    return F.transform(
        F.when(open_end, F.slice(raw, F.lit(1), F.size(raw) - 1)).otherwise(raw),
        lambda f: F.when(f.startswith('"'), F.regexp_extract(f, QUOTED_CONTENT, 1)).otherwise(f),
    )
