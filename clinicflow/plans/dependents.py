"""What depends on a row, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.integrity import union_all
from clinicflow.session import materialize
from clinicflow.sources.schema import LOAD_ORDER
from clinicflow.sources.tables import Tables

REACH_DDL = ("target_table string, target_id bigint, dependent_table string, dependent_id bigint, "
             "level int, dependent_rows bigint")


def dependents(tables: Tables, targets: DataFrame) -> DataFrame:
    """All rows that refer to ``targets`` (target_table, target_id), through any number of references.

    One row per target and dependent key (the dependents without a key share one): level,
    the smallest number of references between them, and dependent_rows. Tables are
    followed in the order in which they are loaded, so a row that is reached in several
    ways is met once, with all of them.
    """
    spark, target = targets.sparkSession, ["target_table", "target_id"]
    reached = {t.name: [] for t in LOAD_ORDER}  # by parent: key and level of what depends on each target
    found = []
    for table in LOAD_ORDER:
        columns = list(table.references)
        direct = targets.filter(F.col("target_table") == table.name).select(
            *target, F.col("target_id").alias("_parent"), F.lit(0).alias("level"))
        if columns:
            # rows with the same key and references have the same fate
            rows = materialize(getattr(tables, table.name).groupBy(table.key, *columns)
                               .agg(F.count(F.lit(1)).alias("n")), f"{table.name}_references")
            ways = [rows.join(way, F.col(column) == F.col("_parent")).select(
                *target, table.key, *columns, "n", (F.col("level") + 1).alias("level"))
                for column, (parent, _) in table.references.items() for way in reached[parent]]
            mine = (union_all(ways).groupBy(*target, table.key, *columns)
                    .agg(F.min("level").alias("level"), F.first("n").alias("n"))
                    .groupBy(*target, F.col(table.key).alias("dependent_id"))
                    .agg(F.min("level").alias("level"), F.sum("n").alias("dependent_rows")))
            mine = materialize(mine, f"dependent_{table.name}")
            found.append(mine.select(*target, F.lit(table.name).alias("dependent_table"), "dependent_id", "level",
                                     "dependent_rows"))
            reached[table.name].append(mine.filter("dependent_id IS NOT NULL").select(
                *target, F.col("dependent_id").alias("_parent"), "level"))
        reached[table.name].append(materialize(direct, f"{table.name}_targets"))
    return union_all(found) if found else spark.createDataFrame([], REACH_DDL)


def preview_delete_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """What depends on the rows that the change feed asks to delete. Nothing is changed."""
    tables = Tables(spark, base_dir)
    asked = tables.change_request.filter(F.lower(F.trim("action")) == "delete")
    return dependents(tables, asked.select(F.lower(F.trim("target_table")).alias("target_table"), "target_id").distinct())


# Reference SQL (DuckDB): every path of references, then the shortest to each row.
PREVIEW_DELETE_REACH_SQL = """
WITH RECURSIVE doctor_rows AS (SELECT *, row_number() OVER () AS rowid FROM doctor),
patient_rows AS (SELECT *, row_number() OVER () AS rowid FROM patient),
appointment_rows AS (SELECT *, row_number() OVER () AS rowid FROM appointment),
bill_rows AS (SELECT *, row_number() OVER () AS rowid FROM bill),
refs AS (
  SELECT 'doctor' AS tab, rowid AS r, doctor_id AS id, 'department' AS parent, dept_id AS ref FROM doctor_rows
  UNION ALL SELECT 'patient', rowid, patient_id, 'doctor', doctor_id FROM patient_rows
  UNION ALL SELECT 'appointment', rowid, app_id, 'doctor', doctor_id FROM appointment_rows
  UNION ALL SELECT 'appointment', rowid, app_id, 'patient', patient_id FROM appointment_rows
  UNION ALL SELECT 'bill', rowid, bill_id, 'appointment', app_id FROM bill_rows),
targets AS (SELECT DISTINCT lower(trim(target_table)) AS target_table, target_id FROM change_request
            WHERE lower(trim(action)) = 'delete'),
paths AS (
  SELECT target_table, target_id, tab, r, id, 1 AS level
  FROM refs JOIN targets ON parent = target_table AND ref = target_id
  UNION ALL
  SELECT target_table, target_id, refs.tab, refs.r, refs.id, level + 1
  FROM refs JOIN paths ON refs.parent = paths.tab AND refs.ref = paths.id)
SELECT target_table, target_id, tab AS dependent_table, id AS dependent_id,
       min(level) AS level, count(DISTINCT r) AS dependent_rows
FROM paths GROUP BY ALL
"""
