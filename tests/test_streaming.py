"""Streaming jobs: equal to their batch definitions, and restart-safe."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import change_feed, ingest
from clinicflow.session import run_folder
from clinicflow.sources.tables import read_table
from clinicflow.streaming import appointments as st
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

ONE_SHOT = [
    (st.stream_doctor_daily_bookings, st.STREAM_DOCTOR_DAILY_BOOKINGS_SQL),
    (st.stream_dedupe_appointments, st.STREAM_DEDUPE_APPOINTMENTS_SQL),
    (st.stream_appointment_ingest, ingest.INGEST_APPOINTMENTS_SQL),
    (st.stream_change_requests, change_feed.APPLY_CHANGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", ONE_SHOT, ids=[j[0].__name__ for j in ONE_SHOT])
def test_stream_equals_batch_definition(spark, job, sql):
    base = data_dir("odd")
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


@pytest.fixture()
def landing(spark, tmp_path):
    """A folder the appointment feed lands in, file by file (six files)."""
    src = data_dir("odd")
    staged = tmp_path / "staged"
    (read_table(spark, src, "appointment").repartition(6, "entered_at")
     .write.parquet(str(staged)))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    base = tmp_path / "base"
    (base / "appointment.parquet").mkdir(parents=True)
    for name in ("patient", "doctor", "bill", "change_request"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), base / f"{name}.parquet")

    def land(names):
        for f in names:
            shutil.copy(staged / f, base / "appointment.parquet" / f)
    return str(base), files, land, src


def test_restart_neither_loses_nor_repeats(spark, landing):
    base, files, land, src = landing
    root = run_folder(spark, "test_stream_restart")
    land(files[:2])
    st.run_appointment_ingest(spark, base, root, as_of="2026-01-01", max_files_per_trigger=1)
    st.run_doctor_daily_bookings(spark, base, root, max_files_per_trigger=1)
    st.run_dedupe_appointments(spark, base, root, max_files_per_trigger=1)
    land(files[2:])  # the rest arrives while the jobs are stopped
    st.run_appointment_ingest(spark, base, root, as_of="2026-01-01", max_files_per_trigger=1)
    st.run_doctor_daily_bookings(spark, base, root, max_files_per_trigger=1)
    st.run_dedupe_appointments(spark, base, root, max_files_per_trigger=1)
    con = duck(src)
    assert_same_rows(spark_rows(st.final_doctor_daily_bookings(spark, root)),
                     duck_rows(con, st.STREAM_DOCTOR_DAILY_BOOKINGS_SQL))
    assert_same_rows(spark_rows(st.final_dedupe_appointments(spark, root)),
                     duck_rows(con, st.STREAM_DEDUPE_APPOINTMENTS_SQL))
    rows = st.final_appointment_ingest(spark, root)
    raw = read_table(spark, src, "appointment")
    missing = raw.filter(F.col("app_id").isNull()).count()
    assert rows.count() == raw.count()
    supplied = [r[0] for r in raw.filter("app_id IS NOT NULL").select("app_id").collect()]
    assert sorted(r[0] for r in rows.select("app_id").collect()) == \
        sorted(supplied + list(range(11, 11 + missing)))
    batch = ingest.prepare(raw, ingest.spec("appointment"),
                           as_of=F.lit("2026-01-01").cast("date")).drop("app_id", "_raw_time",
                                                                         "entered_at")
    assert_same_rows(spark_rows(rows.drop("app_id")), spark_rows(batch))


def test_change_feed_stream_restart_equals_batch_merge(spark, tmp_path):
    src = data_dir("odd")
    staged = tmp_path / "staged"
    # late and repeated deliveries land in separate files, in arrival order
    (read_table(spark, src, "change_request").repartition(5, "change_id")
     .write.parquet(str(staged)))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    # the first file is delivered again later, as exact copies
    shutil.copy(staged / files[0], staged / "zz-redelivered.parquet")
    files.append("zz-redelivered.parquet")
    base = tmp_path / "base"
    (base / "change_request.parquet").mkdir(parents=True)
    for name in ("appointment", "bill", "patient", "doctor"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), base / f"{name}.parquet")
    root = run_folder(spark, "test_change_stream")
    for chunk in (files[:2], files[2:]):
        for f in chunk:
            shutil.copy(staged / f, base / "change_request.parquet" / f)
        st.run_change_requests(spark, str(base), root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(st.final_change_requests(spark, root)),
                     duck_rows(duck(src), change_feed.APPLY_CHANGE_REQUESTS_SQL))
