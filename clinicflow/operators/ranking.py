"""Exact top-k per group with ties, without sorting a whole group in one task.

rank = 1 + number of rows in the group with a larger value. Rows are first
ranked inside (group, bucket) where the bucket is a hash of the row's id,
and only rows with a local rank of at most k survive: a row whose rank in
the whole group is at most k has at most k-1 larger rows in the group, so
also in its bucket. The survivors (at most buckets × k per group, plus
ties) are ranked again per group. Any survivor whose second rank is at most
k has its true rank: if a larger row had been dropped, its bucket would
hold k rows larger still, all kept, and the survivor's rank would exceed k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_with_ties(df: DataFrame, groups: Sequence[str], value: str, row_id: str, k: int,
                    buckets: int = DEFAULT_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending) within ``groups`` is at most ``k``."""
    bucket = F.pmod(F.xxhash64(F.col(row_id)), F.lit(buckets))
    local = Window.partitionBy(*groups, "_bucket").orderBy(F.desc(value))
    survivors = (df.withColumn("_bucket", bucket)
                   .withColumn("_local", F.rank().over(local))
                   .filter(F.col("_local") <= k)
                   .drop("_bucket", "_local"))
    final = Window.partitionBy(*groups).orderBy(F.desc(value))
    return (survivors.withColumn(rank_col, F.rank().over(final).cast("int"))
                     .filter(F.col(rank_col) <= k))
