"""Strict conversion of incoming values to the declared column types.

Text from a form or file becomes a date only as yyyy-MM-dd, a whole number
only as digits, an amount rounded to its declared scale (and only if it
then fits its precision), and a visit time by the visit-time rule. A value that does not convert becomes null, so a
type check can compare "given" with "converted".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.time import visit_time


def coerce(col: Column, target: T.DataType, column_name: str = "") -> Column:
    """``col`` converted to ``target``; null when it does not fit."""
    text = col.cast("string")
    if isinstance(target, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                      F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(target, (T.LongType, T.IntegerType)):
        return F.when(F.trim(text).rlike(r"^-?[0-9]+$"), F.trim(text).try_cast(target))
    if isinstance(target, T.DecimalType):
        # extra decimals are rounded half up; a value too large for the
        # declared precision after rounding does not convert
        wide = F.trim(text).try_cast(T.DecimalType(38, 18))
        return F.when(F.trim(text).rlike(r"^-?[0-9]+(\.[0-9]+)?$"),
                      F.round(wide, target.scale).try_cast(target))
    if isinstance(target, T.TimestampType):
        return text.try_cast(target)
    if column_name == "app_time":
        return visit_time(text)
    return text
