"""A folder of Parquet tables that can be appended to or replaced safely.

Each write goes to a new sub-folder ``g<generation>-s<segment>`` and counts
only once Spark's job commit has written its ``_SUCCESS`` marker. Appends
add a segment to the current generation; a replace starts a new generation
(an empty replace leaves the table empty). Readers take the committed
segments of the newest generation. Nothing is ever deleted, so a job that
stops half-way leaves the previous contents readable, and rerunning it
writes the same rows again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEGMENT = re.compile(r"^g(\d{6})-s(\d{6})(-[0-9a-f]{32})?$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _segments(self, table: str) -> list[tuple[int, int, str, bool]]:
        path = self._Path(self._table_dir(table))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            m = _SEGMENT.match(name)
            if m and status.isDirectory():
                full = f"{self._table_dir(table)}/{name}"
                done = self._fs.exists(self._Path(f"{full}/_SUCCESS"))
                out.append((int(m.group(1)), int(m.group(2)), full, done))
        return sorted(out)

    def _next(self, table: str, new_generation: bool) -> str:
        segs = self._segments(table)
        committed = self.generation(table)
        if new_generation:
            gen, seg = max((g for g, _, _, _ in segs), default=0) + 1, 1
        elif committed == 0:  # first appends may run at the same time and share a generation
            gen, seg = max((g for g, _, path, _ in segs if not _SEGMENT.match(path.rpartition("/")[2])[3]),
                           default=0) + 1, 1
        else:  # never the generation of a replace that was stopped: it would hide the table
            gen = committed
            seg = max(s for g, s, _, _ in segs if g == gen) + 1
        return f"{self._table_dir(table)}/g{gen:06d}-s{seg:06d}"

    def generation(self, table: str) -> int:
        """Number of the generation that readers see; 0 if nothing was ever committed."""
        return max((g for g, _, _, done in self._segments(table) if done), default=0)

    def exists(self, table: str) -> bool:
        return any(done for *_, done in self._segments(table))

    def current_paths(self, table: str) -> list[str]:
        segs = [s for s in self._segments(table) if s[3]]
        if not segs:
            return []
        gen = max(g for g, _, _, _ in segs)
        return [p for g, _, p, _ in segs if g == gen]

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Current contents of ``table`` (empty with ``schema`` if never written)."""
        paths = self.current_paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, table: str, df: DataFrame) -> str:
        # loads may append at the same time and take the same number
        path = f"{self._next(table, new_generation=False)}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, table: str, df: DataFrame) -> str:
        path = self._next(table, new_generation=True)
        df.write.mode("errorifexists").parquet(path)
        return path

    def truncate(self, table: str, schema: T.StructType) -> str:
        return self.replace(table, self.spark.createDataFrame([], schema))
