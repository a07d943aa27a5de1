"""Streaming jobs over the appointment and change feeds.

Each job reads its table as a stream with the declared schema, keeps its
progress in a checkpoint folder below its output root, and runs with an
available-now trigger (process what has arrived, then stop); run on a
schedule, with the same ``root``, to go on where the last run stopped. The
``final_*`` readers give the job's result from what it has written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.time import utc_date
from clinicflow.operators.current import unpack_version, version_order
from clinicflow.operators.integrity import VIOLATION_DDL
from clinicflow.plans import ingest
from clinicflow.plans.change_feed import merge_requests, normalized_requests, referenced_keys
from clinicflow.session import materialize, run_folder, side_by_side
from clinicflow.sources.buckets import BucketTable
from clinicflow.sources.schema import APPOINTMENT, CHANGE_REQUEST
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables
from clinicflow.streaming.common import (committed_attempt, committed_batches, read_batches,
                                         read_table_stream, run_to_end, write_batch)

BOOKINGS_SCHEMA = T.StructType([T.StructField("doctor_id", T.LongType()),
                               T.StructField("day", T.DateType()),
                               T.StructField("bookings", T.LongType())])


def _start(stream: DataFrame, root: str, name: str, process=None, mode: str = "append",
           path: str | None = None):
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", f"{root}/_checkpoints/{name}")
              .trigger(availableNow=True))
    if process is not None:
        return writer.foreachBatch(process).start()
    return writer.format("parquet").start(path)


# -- bookings per doctor and day ---------------------------------------------------------

def run_doctor_daily_bookings(spark: SparkSession, base_dir: str, root: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Keep per-(doctor, UTC arrival day) booking counts up to date.

    A stateful streaming aggregation without a watermark: every late row
    still updates its day (state is one small row per doctor and day).
    Each batch writes the counts it changed; counts only grow, so the final
    count of a key is the largest one written, and a replayed batch changes
    nothing.
    """
    src = read_table_stream(spark, base_dir, "appointment", max_files_per_trigger)
    counts = (src.filter(F.col("doctor_id").isNotNull())
              .groupBy("doctor_id", utc_date("entered_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    q = _start(counts, root, "bookings", mode="update",
               process=lambda df, bid: write_batch(df, f"{root}/bookings", bid))
    run_to_end(q)


def final_doctor_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    updates = read_batches(spark, f"{root}/bookings", BOOKINGS_SCHEMA)
    return updates.groupBy("doctor_id", "day").agg(F.max("bookings").alias("bookings"))


def stream_doctor_daily_bookings(spark: SparkSession, base_dir: str,
        root: str | None = None) -> DataFrame:
    """Bookings per doctor and day from the appointment feed read as a stream."""
    root = root or run_folder(spark, "stream_doctor_daily_bookings")
    run_doctor_daily_bookings(spark, base_dir, root)
    return final_doctor_daily_bookings(spark, root)


# -- first version of every appointment --------------------------------------------------

def run_dedupe_appointments(spark: SparkSession, base_dir: str, root: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep the earliest entered version of every appointment key.

    Keyed rows go through a streaming ``min`` over the version-order struct
    (state per key survives restarts in the checkpoint); a version arriving
    later with an earlier entered_at replaces the kept one. Rows without a
    key pass straight through to an exactly-once file sink.
    """
    src = read_table_stream(spark, base_dir, "appointment", max_files_per_trigger)
    cols = APPOINTMENT.columns
    kept = (src.filter(F.col("app_id").isNotNull()).groupBy("app_id")
            .agg(F.min(version_order(cols, "app_id", "entered_at", newest=False)).alias("_m")))
    q1 = _start(kept, root, "keyed", mode="update",
                process=lambda df, bid: write_batch(df, f"{root}/keyed", bid))
    q2 = _start(src.filter(F.col("app_id").isNull()), root, "unkeyed",
                path=f"{root}/unkeyed")
    run_to_end(q1)
    run_to_end(q2)


def final_dedupe_appointments(spark: SparkSession, root: str) -> DataFrame:
    cols = APPOINTMENT.columns
    probe = spark.createDataFrame([], APPOINTMENT.schema)
    struct_type = probe.select(version_order(cols, "app_id", "entered_at", False)
                               .alias("_m")).schema["_m"].dataType
    schema = T.StructType([T.StructField("app_id", T.LongType()),
                           T.StructField("_m", struct_type)])
    keyed = read_batches(spark, f"{root}/keyed", schema).groupBy("app_id").agg(
        F.min("_m").alias("_m"))
    unkeyed = spark.read.schema(APPOINTMENT.schema).parquet(f"{root}/unkeyed")
    return unpack_version(keyed, cols, "app_id", "entered_at").unionByName(unkeyed)


def stream_dedupe_appointments(spark: SparkSession, base_dir: str,
        root: str | None = None) -> DataFrame:
    """The appointment stream without repeated deliveries (first version kept)."""
    root = root or run_folder(spark, "stream_dedupe_appointments")
    run_dedupe_appointments(spark, base_dir, root)
    return final_dedupe_appointments(spark, root)


# -- loading appointments as they arrive -------------------------------------------------

SEQUENCE_SCHEMA = T.StructType([T.StructField("keys_used", T.LongType())])
KEYS_SCHEMA = T.StructType([T.StructField("app_id", T.LongType()), T.StructField("n", T.LongType())])


def run_appointment_ingest(spark: SparkSession, base_dir: str, root: str, start: int = 11,
                           as_of: dt.date | str | None = None,
                           max_files_per_trigger: int | None = None) -> None:
    """Fill keys, defaults and times of each arriving batch and append it.

    Keys for keyless rows continue the sequence across batches: each batch notes
    how many keys were used up to its end, and the next goes on from there, so a
    replayed batch gets the same keys and none is reused. Rows are written even
    when they break a rule; violations go to their own output. How often each
    supplied key came is kept as streaming state, so no batch reads what earlier
    ones wrote (see ``ingest_violations``).
    """
    tables = Tables(spark, base_dir)
    parents = {"patient_id": tables.patient, "doctor_id": tables.doctor}
    as_of_col = F.lit(_first_as_of(spark, base_dir, root, as_of))

    def process(batch: DataFrame, batch_id: int) -> None:
        before = keys_used(spark, root, batch_id - 1)
        used = before + batch.filter(F.col("app_id").isNull()).count()
        write_batch(spark.createDataFrame([(used,)], SEQUENCE_SCHEMA), f"{root}/sequence", batch_id)
        filled = materialize(ingest.prepare(batch, APPOINTMENT, start + before, as_of_col),
                             "stream_filled")
        violations = ingest.batch_violations(filled, APPOINTMENT, parents, keys_too=False)
        write_batch(filled.select(*APPOINTMENT.stored_columns), f"{root}/rows", batch_id)
        write_batch(violations, f"{root}/violations", batch_id)

    src = read_table_stream(spark, base_dir, "appointment", max_files_per_trigger)
    queries = [_start(src, root, "ingest", process=process),
               _start(key_counts(src), root, "keys", mode="update",
                      process=lambda df, bid: write_batch(df, f"{root}/keys", bid))]
    for query in queries:
        run_to_end(query)


def key_counts(appointments: DataFrame) -> DataFrame:
    """``n``, the number of rows so far, of every key; a stream gives the keys of each batch."""
    return (appointments.filter("app_id IS NOT NULL").groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n")))


def keys_used(spark: SparkSession, root: str, batch_id: int) -> int:
    """How many keys were drawn from the sequence up to the end of a batch."""
    path = committed_attempt(spark, f"{root}/sequence", batch_id)
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(path).first()[0] if path else 0


def ingest_violations(spark: SparkSession, root: str, start: int = 11) -> DataFrame:
    """All violations so far of the rows that the stream has loaded into ``root``.

    A key counts as repeated with all rows that came with it, and with the row that was
    given it from the sequence.
    """
    last = max(committed_batches(spark, f"{root}/sequence"), default=-1)
    drawn = F.col("app_id").between(start, start + keys_used(spark, root, last) - 1)
    repeated = (read_batches(spark, f"{root}/keys", KEYS_SCHEMA).groupBy("app_id")
                .agg((F.max("n") + drawn.cast("long")).alias("n")).filter("n > 1"))
    others = read_batches(spark, f"{root}/violations", spark.createDataFrame([], VIOLATION_DDL).schema)
    return others.unionByName(repeated.select(
        F.lit("appointment").alias("table_name"), F.lit("key_repeated").alias("rule"),
        F.col("app_id").alias("row_key"), F.col("n").cast("string").alias("detail")))


def _first_as_of(spark: SparkSession, base_dir: str, root: str,
                 as_of: dt.date | str | None) -> dt.date:
    """The date that defaults count from: fixed at the first start and kept with the progress."""
    store = TableStore(spark, f"{root}/settings")
    if not store.exists("as_of"):
        day = (F.lit(as_of).cast("date") if as_of is not None
               else ingest.default_as_of(Tables(spark, base_dir).appointment))
        store.replace("as_of", spark.range(1).select(day.alias("as_of")))
    return store.read("as_of", T.StructType([T.StructField("as_of", T.DateType())])).first()[0]


def final_appointment_ingest(spark: SparkSession, root: str) -> DataFrame:
    stored = APPOINTMENT.schema[:-1]  # all but the time of arrival
    return read_batches(spark, f"{root}/rows", stored)


def stream_appointment_ingest(spark: SparkSession, base_dir: str, start: int = 11,
                              as_of: dt.date | str | None = None,
                              root: str | None = None) -> DataFrame:
    """Appointments loaded from the feed read as a stream (keys, defaults, times)."""
    root = root or run_folder(spark, "stream_appointment_ingest")
    run_appointment_ingest(spark, base_dir, root, start, as_of)
    return final_appointment_ingest(spark, root)


# -- applying the change feed as it arrives ----------------------------------------------

def run_change_requests(spark: SparkSession, base_dir: str, root: str,
                        max_files_per_trigger: int | None = None, buckets: int = 16) -> None:
    """Merge each arriving batch of change requests into the appointment table.

    The table lies in buckets by key, and so do the requests, kept as they arrive. A
    batch reads and rewrites only the buckets with a row that it names: they are built
    anew from the rows as they first were and every request for them so far. So an
    older request arriving late never overrides a newer one, and a replayed batch
    produces the same table.
    """
    tables = Tables(spark, base_dir)
    table, requests, parents, refused = (BucketTable(spark, f"{root}/{name}", schema, key, buckets)
                                         for name, (schema, key) in CHANGE_TABLES.items())
    side_by_side(lambda: table.write(0, tables.appointment),
                 lambda: parents.write(0, referenced_keys(tables, "appointment")))

    def process(batch: DataFrame, batch_id: int) -> None:
        load = batch_id + 1
        new = normalized_requests(batch).filter("target_table = 'appointment'")
        requests.write(load, new)
        touched = table.touched(new.select("target_id"))
        if not touched:
            return
        seen = materialize(requests.read(touched).dropDuplicates(["change_id"]), "requests_of_buckets")
        rows, bad = merge_requests(table.read(touched, through=0), "appointment", seen, parents.read(touched))
        side_by_side(lambda: table.write(load, changed=rows, touched=touched),
                     lambda: refused.write(load, changed=bad, touched=touched))

    src = read_table_stream(spark, base_dir, "change_request", max_files_per_trigger)
    run_to_end(_start(src, root, "changes", process=process))


#: What the merge keeps below its root: schema and key of each table.
CHANGE_TABLES = {
    "appointment": (APPOINTMENT.schema, "app_id"),
    "requests": (CHANGE_REQUEST.schema, "target_id"),
    "referenced": (T.StructType([T.StructField("ref", T.LongType())]), "ref"),
    "refused_requests": (T.StructType([T.StructField("change_id", T.LongType()),
                                       T.StructField("target_table", T.StringType()),
                                       T.StructField("target_id", T.LongType()),
                                       T.StructField("reason", T.StringType())]), "target_id"),
}


def final_change_requests(spark: SparkSession, root: str) -> DataFrame:
    return BucketTable(spark, f"{root}/appointment", *CHANGE_TABLES["appointment"]).read()


def stream_change_requests(spark: SparkSession, base_dir: str,
        root: str | None = None) -> DataFrame:
    """The appointment table after applying the change feed read as a stream."""
    root = root or run_folder(spark, "stream_change_requests")
    run_change_requests(spark, base_dir, root)
    return final_change_requests(spark, root)


# Reference SQL (DuckDB) for the final results, over the raw tables.
STREAM_DOCTOR_DAILY_BOOKINGS_SQL = """
SELECT doctor_id, CAST(entered_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS bookings
FROM appointment WHERE doctor_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_DEDUPE_APPOINTMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY entered_at, app_date NULLS LAST,
    app_time NULLS LAST, visit_reason NULLS LAST, status NULLS LAST, payment NULLS LAST,
    patient_id NULLS LAST, doctor_id NULLS LAST) AS rn
  FROM appointment WHERE app_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM appointment WHERE app_id IS NULL
"""
