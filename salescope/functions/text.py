"""Text keys for spotting names that differ only in case, Unicode form or white space.

Spark has no built-in Unicode normalisation, so NFC runs in a vectorised Pandas UDF.
Callers apply it to distinct names only, never to every sales row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import as_column

# White space folded by the match key: space, tab, other ASCII white space and no-break space.
WHITE_SPACE_RUN = r"[\s\u00a0]+"


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name; NULL stays NULL."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def name_match_key(c) -> Column:
    """NFC form, lower-cased, every run of white space made one space, outer spaces removed."""
    folded = F.regexp_replace(F.lower(nfc(as_column(c))), WHITE_SPACE_RUN, " ")
    return F.trim(folded, F.lit(" "))
