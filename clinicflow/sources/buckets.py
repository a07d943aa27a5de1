"""A lasting table split by key, of which a change rewrites only the parts it touches.

Rows lie in buckets by the hash of their key. A load has a number and writes up to two
folders: rows it adds, and new contents for the buckets it changes. It counts once all
are complete, so a load that stopped is repeated and none counts twice. Readers take a
bucket's newest contents and what later loads added to it. Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOAD = re.compile(r"^load=(\d+)$")
#: Marks the row that keeps the place of a bucket whose last row was removed.
_LIVE = "_live"
#: What a load writes, each in a folder of its own.
KINDS = ("added", "changed")


class BucketTable:
    """``buckets`` applies to a new table; an existing one keeps its number."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.schema, self.key = spark, schema, key
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = path
        found = [name for name in self._names(root) if name.startswith("buckets=")]
        self.root = f"{root.rstrip('/')}/{found[0] if found else f'buckets={buckets}'}"
        self.buckets = int(self.root.rpartition("=")[2])

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _complete(self, load: int) -> dict[str, str]:
        """The folders of the first complete attempt to write a load, by kind."""
        top = f"{self.root}/load={load}"
        for name in self._names(top):
            folders = {kind: f"{top}/{name}/{kind}" for kind in KINDS if kind in name}
            if all(self._fs.exists(self._path(f"{folder}/_SUCCESS")) for folder in folders.values()):
                return folders
        return {}

    def loads(self, through: int | None = None) -> list[int]:
        """Numbers of the loads that count, up to ``through`` if given, ascending."""
        found = sorted(int(m[1]) for m in map(_LOAD.match, self._names(self.root)) if m)
        return [n for n in found if (through is None or n <= through) and self._complete(n)]

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets of ``keys`` (one column), at most as many as the table has."""
        return sorted(r[0] for r in keys.select(self.bucket(F.col(keys.columns[0])).alias("b")).distinct().collect())

    def folders(self, buckets: Iterable[int] | None = None, through: int | None = None) -> list[str]:
        """The folders that hold the rows of ``buckets`` (default: all) after load ``through`` (the last)."""
        wanted, out = set(range(self.buckets) if buckets is None else buckets), []
        for load in reversed(self.loads(through)):
            settled = set()  # older loads don't matter for buckets that this one changed
            for kind, folder in self._complete(load).items():
                here = {int(n.partition("=")[2]) for n in self._names(folder) if n.startswith("bucket=")}
                if here and here <= wanted:
                    out.append(folder)
                else:
                    out += [f"{folder}/bucket={b}" for b in sorted(here & wanted)]
                settled |= here if kind == "changed" else set()
            wanted -= settled
            if not wanted:
                break
        return out

    def read(self, buckets: Iterable[int] | None = None, through: int | None = None) -> DataFrame:
        """The rows after load ``through`` (default: the last), of some ``buckets`` only if given."""
        folders = self.folders(buckets, through)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(_LIVE, T.BooleanType())])
        return (self.spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*folders)
                .filter(_LIVE).drop(_LIVE))

    def write(self, load: int, added: DataFrame | None = None, changed: DataFrame | None = None,
              touched: Iterable[int] = ()) -> None:
        """Store a load: rows to add, and all rows that the ``touched`` buckets then hold.

        Rows to add may lie in touched buckets; they aren't part of ``changed``. A load
        that already counts isn't written again.
        """
        if self._complete(load):
            return
        kinds = {k: rows for k, rows in zip(KINDS, (added, changed)) if rows is not None}
        attempt = f"{self.root}/load={load}/{'-'.join(kinds)}-{uuid.uuid4().hex}"
        for kind, rows in kinds.items():
            rows = rows.select(*self.schema.names).withColumns(
                {_LIVE: F.lit(True), "bucket": self.bucket(F.col(self.key))})
            if kind == "changed":
                marks = self.spark.createDataFrame([(b,) for b in touched], "bucket int")
                rows = rows.unionByName(marks.withColumn(_LIVE, F.lit(False)), allowMissingColumns=True)
            # rows of a large bucket, as that of rows without a key, go to several tasks
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{attempt}/{kind}")
