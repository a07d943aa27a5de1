"""Watching the appointment stream for repeated keys and missing patients and doctors.

A visit may arrive before its patient. So a reference is broken only if the patient or
doctor hasn't arrived some days after the visit. What is needed to tell is kept as
streaming state: how often each appointment key came, and for each patient and doctor
the first arrival and the first visit that names them. It doesn't matter how late or in
which order rows come, which a join of streams with a watermark couldn't promise: it
drops late rows and forgets patients after a while.

No batch reads what earlier ones wrote. Each writes the state of the keys it touched; a
reader takes the last state of each key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.session import materialize, run_folder
from clinicflow.sources.schema import APPOINTMENT
from clinicflow.streaming.appointments import KEYS_SCHEMA, _start, key_counts
from clinicflow.streaming.common import read_batches, read_table_stream, run_to_end, write_batch

REFERENCES_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("arrived", T.TimestampType()), T.StructField("first_use", T.TimestampType())])
VISITS_SCHEMA = T.StructType([APPOINTMENT.schema[c] for c in ("app_id", "patient_id", "doctor_id", "entered_at")])

_DAY = 86_400_000_000


def uses(appointments: DataFrame) -> DataFrame:
    """``column``, ``value``, ``app_id`` and ``entered_at`` of every reference that isn't null."""
    named = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in APPOINTMENT.references]
    return (appointments.select("app_id", "entered_at", F.explode(F.array(*named)).alias("r"))
            .select("r.column", "r.value", "app_id", "entered_at").filter("value IS NOT NULL"))


def run_appointment_violations(spark: SparkSession, base_dir: str, root: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Take in what has arrived of appointments, patients and doctors; go on from saved progress."""
    def stream(name: str) -> DataFrame:
        return read_table_stream(spark, base_dir, name, max_files_per_trigger)

    visits, none = stream("appointment"), F.lit(None).cast("timestamp")
    events = uses(visits).select("column", "value", none.alias("arrived"), F.col("entered_at").alias("used"))
    for column, (parent, key) in APPOINTMENT.references.items():
        events = events.union(stream(parent).filter(F.col(key).isNotNull()).select(
            F.lit(column), F.col(key), F.col("entered_at"), none))
    # both are added up before the shuffle, so a doctor with a third of the visits is no burden
    references = events.groupBy("column", "value").agg(F.min("arrived").alias("arrived"),
                                                       F.min("used").alias("first_use"))
    queries = [
        _start(references, root, "references", mode="update",
               process=lambda df, bid: write_batch(df, f"{root}/references", bid)),
        _start(key_counts(visits), root, "keys", mode="update",
               process=lambda df, bid: write_batch(df.filter("n > 1"), f"{root}/keys", bid)),
        _start(visits.select(*VISITS_SCHEMA.names), root, "visits", path=f"{root}/visits")]
    for query in queries:
        run_to_end(query)


def appointment_violations(spark: SparkSession, root: str, wait_days: int = 30,
                           now: dt.datetime | None = None) -> DataFrame:
    """Violations so far: rule, app_id and detail.

    ``reference``: one for each visit whose patient or doctor didn't arrive within
    ``wait_days`` after it. While the stream goes on, pass ``now``: visits that still wait
    then aren't listed. Without it the input is taken to have ended. ``key_repeated``: one
    for each key that came more than once; detail is the number of its rows.
    """
    def late(used: str) -> Column:
        deadline = F.unix_micros(used) + wait_days * _DAY
        over = F.lit(True) if now is None else deadline < F.unix_micros(F.lit(now))
        return (F.col("arrived").isNull() & over) | (F.unix_micros("arrived") > deadline)

    last = (read_batches(spark, f"{root}/references", REFERENCES_SCHEMA).groupBy("column", "value")
            .agg(F.min("arrived").alias("arrived"), F.min("first_use").alias("first_use")))
    # if the first visit that names someone isn't too early, none is
    missing = materialize(last.filter(F.col("first_use").isNotNull() & late("first_use")), "missing_parents")
    visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{root}/visits")
    broken = uses(visits).join(missing, ["column", "value"]).filter(late("entered_at")).select(
        F.lit("reference").alias("rule"), "app_id", F.concat_ws("=", "column", "value").alias("detail"))
    repeated = read_batches(spark, f"{root}/keys", KEYS_SCHEMA).groupBy("app_id").agg(F.max("n").alias("n"))
    return broken.unionByName(repeated.select(F.lit("key_repeated").alias("rule"), "app_id",
                                              F.col("n").cast("string").alias("detail")))


def stream_appointment_violations(spark: SparkSession, base_dir: str, wait_days: int = 30,
                                  root: str | None = None) -> DataFrame:
    """Repeated keys and references still broken after the waiting time, at the end of the input."""
    root = root or run_folder(spark, "appointment_violations")
    run_appointment_violations(spark, base_dir, root)
    return appointment_violations(spark, root, wait_days)


# Reference SQL (DuckDB) over the whole tables.
APPOINTMENT_VIOLATIONS_SQL = """
WITH uses AS (
  SELECT app_id, entered_at, 'patient_id' AS col, patient_id AS value FROM appointment
  UNION ALL SELECT app_id, entered_at, 'doctor_id', doctor_id FROM appointment),
parents AS (
  SELECT 'patient_id' AS col, patient_id AS value, min(entered_at) AS arrived FROM patient GROUP BY ALL
  UNION ALL SELECT 'doctor_id', doctor_id, min(entered_at) FROM doctor GROUP BY ALL)
SELECT 'reference' AS rule, app_id, u.col || '=' || u.value AS detail
FROM uses u LEFT JOIN parents p ON u.col = p.col AND u.value = p.value
WHERE u.value IS NOT NULL AND (arrived IS NULL OR arrived > entered_at + INTERVAL 720 HOUR)
UNION ALL
SELECT 'key_repeated', app_id, CAST(count(*) AS VARCHAR) FROM appointment
WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) > 1
"""
