"""Tables stored in date order, so that a range of dates reads only the files that hold it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MONTH = "_month"


def write_by_date(df: DataFrame, path: str, column: str, key: str) -> None:
    """Write ``df`` in a folder for each month of ``column``, sorted by date and ``key``.

    Rows are dealt out by ranges of dates, so a busy month is written by several tasks and
    each file holds a stretch of days. Rows without a date have a folder of their own.
    """
    order = [_MONTH, column, key]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.withColumn(_MONTH, F.trunc(column, "month")).repartitionByRange(tasks, *order)
     .sortWithinPartitions(*order).write.partitionBy(_MONTH).parquet(path))


def read_dates(spark: SparkSession, path: str, schema: T.StructType, column: str, first: dt.date,
               last: dt.date) -> DataFrame:
    """Rows of a table written by ``write_by_date`` whose ``column`` is from ``first`` to ``last``."""
    stored = T.StructType([*schema.fields, T.StructField(_MONTH, T.DateType())])
    return (spark.read.schema(stored).parquet(path)
            .filter(F.col(_MONTH).between(first.replace(day=1), last.replace(day=1)))
            .filter(F.col(column).between(first, last)).drop(_MONTH))
