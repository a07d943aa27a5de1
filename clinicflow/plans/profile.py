"""A profile of a delivery: what each column holds, before anything is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.time import utc_date
from clinicflow.sources.schema import TABLES
from clinicflow.sources.tables import Tables


def as_text(value: Column, data_type: T.DataType) -> Column:
    """``value`` as text; timestamps in UTC with six decimals, whatever the session's time zone."""
    if not isinstance(data_type, T.TimestampType):
        return value.cast("string")
    micros = F.pmod(F.unix_micros(value), F.lit(86_400_000_000))
    second = F.floor(micros / 1_000_000)
    clock = F.format_string(" %02d:%02d:%02d.%06d", F.floor(second / 3600), F.floor(second / 60) % 60,
                            second % 60, micros % 1_000_000)
    return F.concat(utc_date(value).cast("string"), clock)


def profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row about ``column``.

    Rows are counted per value first, combined before the shuffle, so a value that most rows
    have is no burden. The scan reads this column alone.
    """
    data_type = df.schema[column].dataType
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    some = F.col("value").isNotNull()
    found = counts.agg(
        F.sum("n").alias("rows"), F.sum(F.when(~some, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").alias("smallest"), F.max("value").alias("largest"),
        F.min(F.when(some, F.struct((-F.col("n")).alias("less"), "value"))).alias("top"))
    zero = F.lit(0).cast("long")
    return found.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.coalesce("rows", zero).alias("row_count"), F.coalesce("nulls", zero).alias("nulls"), "distinct_values",
        as_text(F.col("smallest"), data_type).alias("smallest"), as_text(F.col("largest"), data_type).alias("largest"),
        as_text(F.col("top.value"), data_type).alias("most_frequent"),
        F.coalesce(-F.col("top.less"), zero).alias("frequency"))


def profile_clinic_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each column: rows, nulls, distinct values, range and the most frequent value.

    Of equally frequent values the smallest is named.
    """
    t = Tables(spark, base_dir)
    return reduce(DataFrame.unionByName, [profile_column(getattr(t, name), name, column)
                                          for name, table in TABLES.items() for column in table.columns])


# Reference SQL (DuckDB) over the raw tables, used by the tests.
def _profile_sql(table: str, column: str, data_type: T.DataType) -> str:
    text = ("strftime({} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if isinstance(data_type, T.TimestampType)
            else "CAST({} AS VARCHAR)")
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
       {text.format(f"min({column})")} AS smallest, {text.format(f"max({column})")} AS largest,
       (SELECT {text.format(column)} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS most_frequent,
       coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL
                 GROUP BY {column} ORDER BY count(*) DESC LIMIT 1), 0) AS frequency
FROM {table}"""


PROFILE_CLINIC_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, field.name, field.dataType) for name, table in TABLES.items() for field in table.schema)
