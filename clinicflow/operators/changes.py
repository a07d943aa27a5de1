"""Row and schema changes on immutable tables.

Parquet tables cannot be updated in place, so a change derives a new
DataFrame from the old one (which can then be written as a new table
version). Predicates follow SQL: only rows where the predicate is true are
touched; false and unknown (null) leave the row alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaChangeRefused(ValueError):
    """A schema change that would break the table (for example a duplicate name)."""


def _is_true(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false or null."""
    return df.filter(~_is_true(predicate))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is true.

    Every new value is computed from the row as it was, in one projection,
    so ``{a: b, b: a}`` swaps two columns.
    """
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"no such column: {sorted(unknown)}")
    hit = _is_true(predicate)
    return df.select(*[
        F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c) for c in df.columns])


PHASES = ("before", "changed", "restored")


def preview(df: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table before, with and again without a change, tagged by ``phase``.

    Nothing is written: the change is only a derived DataFrame.
    """
    def tag(frame: DataFrame, phase: str) -> DataFrame:
        return frame.select(F.lit(phase).alias("phase"), *df.columns)

    return (tag(df, PHASES[0]).unionByName(tag(change(df), PHASES[1]))
            .unionByName(tag(df, PHASES[2])))


def add_column(df: DataFrame, name: str, data_type: T.DataType | str) -> DataFrame:
    """Append a column, null in every row. Names compare case-insensitively."""
    if name.lower() in (c.lower() for c in df.columns):
        raise SchemaChangeRefused(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column if present (case-insensitively); otherwise return ``df``."""
    keep = [c for c in df.columns if c.lower() != name.lower()]
    return df.select(*keep) if len(keep) != len(df.columns) else df
