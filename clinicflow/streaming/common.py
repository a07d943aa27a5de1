"""Stream sources and exactly-once batch outputs.

A micro-batch may be replayed after a restart (its offsets are logged
before it runs, its commit after). Outputs written from ``foreachBatch``
therefore go to ``<root>/batch_id=<n>/attempt=<id>``; readers take one
committed attempt per batch, so a replay adds no rows and a half-written
attempt is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinicflow.sources.schema import spec


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` with its declared schema.

    ``<base_dir>/<name>.parquet`` may be a folder that new files land in, or
    a single file (then the base folder is watched for that file name).
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spec(name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Path of the first committed attempt of one batch."""
    p, fs = _fs(spark, f"{root}/batch_id={batch_id}")
    if not fs.exists(p):
        return None
    attempts = sorted(a.getPath().getName() for a in fs.listStatus(p) if a.isDirectory())
    found = [f"{root}/batch_id={batch_id}/{a}" for a in attempts if a.startswith("attempt=")]
    return next((a for a in found if fs.exists(_fs(spark, f"{a}/_SUCCESS")[0])), None)


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """batch id -> path of its first committed attempt."""
    p, fs = _fs(spark, root)
    names = [b.getPath().getName() for b in fs.listStatus(p)] if fs.exists(p) else []
    ids = [int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")]
    found = {i: committed_attempt(spark, root, i) for i in ids}
    return {i: path for i, path in found.items() if path}


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write an attempt of batch ``batch_id``.

    A replayed batch is written again: only running it commits the stream's
    state, without which the next batch can't start.
    """
    df.write.mode("errorifexists").parquet(
        f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Union of the committed batches (optionally only those before a batch id)."""
    paths = [p for b, p in sorted(committed_batches(spark, root).items())
             if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
