"""Text normalisation.

Spark has no Unicode normalisation function, so composing characters (NFC)
is the one step done in Python, as an Arrow-batched pandas UDF; trimming,
collapsing white space and lower-casing stay JVM-side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode composed form (NFC) of each value; null stays null."""
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalized_words(col: Column | str) -> Column:
    """NFC, trimmed, inner white-space runs made one space, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(nfc(c), r"\s+", " ")))


def digits_only(col: Column | str) -> Column:
    """The value with every character except the digits 0-9 removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "")


def full_name(first: str, last: str) -> Column:
    """``first || ' ' || last`` exactly as stored; null when either part is."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))
