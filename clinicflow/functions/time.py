"""Dates, visit times and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted visit-time spellings: H:MM, HH:MM or HH:MM:SS (after trimming).
VISIT_TIME_PATTERN = r"^([0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})$"
# The end-of-day time accepted as well.
END_OF_DAY = ("24:00", "24:00:00")

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visit_time(col: Column | str) -> Column:
    """Normalise a visit time to zero-padded ``HH:MM:SS``.

    Valid inputs are H:MM, HH:MM or HH:MM:SS with hour 0-23 and minute and
    second 0-59, or exactly 24:00[:00]; anything else (and null) gives null.
    """
    t = F.trim(_col(col))
    parts = F.split(t, ":")
    hour = F.get(parts, 0).try_cast("int")
    minute = F.get(parts, 1).try_cast("int")
    second = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    shaped = t.rlike(VISIT_TIME_PATTERN)
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    padded = F.format_string("%02d:%02d:%02d", hour, minute, second)
    return (F.when(t.isin(*END_OF_DAY), F.lit("24:00:00"))
             .when(shaped & in_range, padded))


def visit_hour(col: Column | str) -> Column:
    """Hour 0-23 of a valid visit time; null for 24:00 and invalid values."""
    norm = visit_time(col)
    return F.when(norm != "24:00:00", F.substring(norm, 1, 2).cast("int"))


def utc_date(col: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years completed from ``birth`` to ``on``.

    A birthday counts on its date; 29 February counts on 1 March in other
    years. Null when either date is null.
    """
    b, d = _col(birth), _col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
