"""One current row per key from feeds with repeats and corrections.

Rows of a key are reduced with ``min`` over a struct whose fields encode
the wanted order: arrival time (newest or oldest first), then every other
column ascending with nulls last. ``min`` is an aggregate, so Spark combines
rows map-side before the shuffle: a key holding a third of all rows is
reduced to one row per input partition instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order(columns: list[str], key: str, ts: str, newest: bool) -> Column:
    """A struct whose ``min`` is the wanted version of a key's rows.

    Fields: arrival time (negated when the newest version wins), then every
    other column as (is null, value) so nulls sort last; the arrival time
    itself rides at the end.
    """
    micros = F.unix_micros(F.col(ts))
    fields = [F.col(ts).isNull().alias("_ts_null"),
              (-micros if newest else micros).alias("_ts_rank")]
    for i, c in enumerate(c for c in columns if c not in (key, ts)):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    fields.append(F.col(ts).alias("_ts"))
    return F.struct(*fields)


def unpack_version(picked: DataFrame, columns: list[str], key: str, ts: str,
                   struct_col: str = "_m") -> DataFrame:
    """Turn ``(key, struct_col)`` rows back into the table's columns."""
    others = [c for c in columns if c not in (key, ts)]
    named = {c: F.col(f"{struct_col}._v{i}") for i, c in enumerate(others)}
    named[ts] = F.col(f"{struct_col}._ts")
    return picked.select(*[F.col(key) if c == key else named[c].alias(c) for c in columns])


def _pick(df: DataFrame, key: str, ts: str, newest: bool) -> DataFrame:
    picked = (df.filter(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.min(version_order(df.columns, key, ts, newest)).alias("_m")))
    return unpack_version(picked, df.columns, key, ts)


def latest_per_key(df: DataFrame, key: str, ts: str = "entered_at") -> DataFrame:
    """Latest version of every non-null key.

    Ties on ``ts`` go to the row that sorts first by the remaining columns
    in table order, ascending, nulls last. Rows with a null key are dropped.
    """
    return _pick(df, key, ts, newest=True)


def earliest_per_key(df: DataFrame, key: str, ts: str = "entered_at") -> DataFrame:
    """Earliest version of every non-null key, same tie rule."""
    return _pick(df, key, ts, newest=False)
