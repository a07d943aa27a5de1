"""Loads into tables that already hold rows, and streams stopped inside a batch."""

from __future__ import annotations

import datetime as dt

import pytest

from clinicflow.operators.components import components_of_edges
from clinicflow.plans import approx, ingest
from clinicflow.session import run_folder
from clinicflow.sources.buckets import BucketTable
from clinicflow.sources.schema import DEPARTMENT
from clinicflow.sources.store import TableStore
from clinicflow.streaming import appointments as streams
from tests.conftest import data_dir, spark_rows

NOON = dt.datetime(2025, 1, 5, 12)


def departments(spark, *keys):
    return spark.createDataFrame([(k, "Ward", None, None, None, None, NOON) for k in keys],
                                 DEPARTMENT.schema)


def test_append_after_a_stopped_replace_keeps_the_table(spark):
    store = TableStore(spark, run_folder(spark, "test_stopped_replace"))
    rows = spark.range(5)
    store.append("t", rows)
    stopped = store._next("t", new_generation=True)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    store.append("t", spark.range(1))
    assert store.read("t", rows.schema).count() == 6


def test_second_load_goes_on_with_the_sequence_and_checks_stored_keys(spark):
    store = TableStore(spark, run_folder(spark, "test_two_loads"))
    assert ingest.ingest(spark, "department", departments(spark, None, None), store).written
    assert ingest.ingest(spark, "department", departments(spark, None), store).written
    schema = departments(spark).drop("entered_at").schema
    assert sorted(r[0] for r in store.read("department", schema).collect()) == [101, 102, 103]
    again = ingest.ingest(spark, "department", departments(spark, 102), store)
    assert not again.written
    assert [tuple(r)[1:3] for r in again.violations.collect()] == [("key_repeated", 102)]


def test_chain_settles(spark):
    edges = spark.range(300).selectExpr("id as u", "id + 1 as v")
    assert {r["component"] for r in components_of_edges(edges).collect()} == {0}


def test_sample_does_not_depend_on_file_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(map(repr, spark_rows(
                approx.stratified_bill_sample(spark, data_dir("sf0.01"), fraction=0.1)))))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


@pytest.mark.parametrize("name", ["doctor_daily_bookings", "dedupe_appointments",
                                  "appointment_ingest", "change_requests"])
def test_stream_restarts_after_a_stop_inside_a_batch(spark, monkeypatch, name):
    base = data_dir("odd")
    run, job = getattr(streams, f"run_{name}"), getattr(streams, f"stream_{name}")
    place = (BucketTable, "write") if name == "change_requests" else (streams, "write_batch")
    root, write = run_folder(spark, f"test_stop_{name}"), getattr(*place)

    def write_and_stop(*args, **more):
        write(*args, **more)
        if args[1:2] != (0,):  # the tables to be changed are copied as load 0, before the first batch
            raise RuntimeError("stopped after writing")

    monkeypatch.setattr(*place, write_and_stop)
    with pytest.raises(Exception, match="stopped after writing"):
        run(spark, base, root)
    monkeypatch.setattr(*place, write)
    assert sorted(map(repr, spark_rows(job(spark, base, root=root)))) == sorted(
        map(repr, spark_rows(job(spark, base))))
