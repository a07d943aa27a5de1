"""Consecutive keys from a start value, computed in parallel.

A database sequence hands out start, start+1, ... one row at a time. Here
the rows that need a key are range-partitioned on the wanted order and
sorted within each partition; ``monotonically_increasing_id`` then encodes
(partition index, position in partition). The per-partition row counts, one
row per partition and so bounded by the partition count, are turned into
running offsets and broadcast back. No step collects rows into one task.

The tagged rows are written to the shared work folder before they are
counted, so the numbering is fixed once even if executors are lost and
stages recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_TIE_SEED = 20240101


def default_order(df: DataFrame, key: str, ts: str = "entered_at") -> list[str]:
    """Arrival time first, then every other column in table order."""
    first = [ts] if ts in df.columns else []
    return first + [c for c in df.columns if c not in (key, ts)]


def number_rows(df: DataFrame, order: Sequence[str], start: int, column: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``column`` = start, start+1, ... following ``order`` (asc, nulls last).

    Rows equal in every order column are interchangeable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # rows equal in every order column are interchangeable: a seeded random
    # last key lets range partitioning split a large group of such copies
    # instead of sending it to one task (rand is reproducible per partition,
    # so a retried task draws the same values)
    sort = [F.asc_nulls_last(c) for c in order] + [F.col("_tie")]
    tagged = materialize(df.withColumn("_tie", F.rand(_TIE_SEED))
                           .repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                           .withColumn("_mid", F.monotonically_increasing_id())
                           .drop("_tie"), "numbered")
    part = F.shiftrightunsigned("_mid", _ROW_BITS)
    row = F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_p"))
    return numbered.withColumn(column, F.lit(start) + F.col("_off") + row).drop(
        "_mid", "_p", "_off")


def fill_missing_keys(df: DataFrame, key: str, start: int,
                      order: Sequence[str] | None = None) -> DataFrame:
    """Give rows with a null ``key`` the values start, start+1, ... in ``order``.

    Supplied keys are kept and never skipped, so they may collide with
    generated ones (the key checks report that).
    """
    order = list(order or default_order(df, key))
    cols = df.columns
    keyed = df.filter(F.col(key).isNotNull())
    missing = df.filter(F.col(key).isNull()).drop(key)
    filled = number_rows(missing, order, start, key).select(*cols)
    return keyed.unionByName(filled)
