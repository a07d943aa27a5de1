"""Typed reads of the clinic tables.

A base directory holds one Parquet dataset per table, ``<name>.parquet``.
Tables are always read with their declared schema so that a stray file
cannot change a column's type, and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.schema import spec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(spec(name).schema).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).appointment`` reads on use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Give ``df`` the declared columns of table ``name``, in order and typed.

    Missing columns become null; values are converted strictly (see
    ``functions.coerce``); extra columns are dropped.
    """
    from clinicflow.functions.coerce import coerce

    t = spec(name)
    present = set(df.columns)
    return df.select(*[
        (coerce(F.col(f.name), f.dataType, f.name) if f.name in present
         else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in t.schema.fields])


def values(spark: SparkSession, name: str, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A batch for table ``name`` from literal rows over ``columns`` (as text or typed)."""
    raw = spark.createDataFrame(
        [tuple(None if v is None else str(v) for v in r) for r in rows],
        ", ".join(f"`{c}` string" for c in columns))
    return conform(raw, name)
