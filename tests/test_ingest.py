"""Key filling, defaults, batch checks and reloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.operators.sequence import fill_missing_keys, number_rows
from clinicflow.plans import ingest
from clinicflow.session import run_folder
from clinicflow.sources.schema import APPOINTMENT, DEPARTMENT
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

JOBS = [
    (ingest.ingest_departments, ingest.INGEST_DEPARTMENTS_SQL),
    (ingest.ingest_doctors, ingest.INGEST_DOCTORS_SQL),
    (ingest.ingest_patients, ingest.INGEST_PATIENTS_SQL),
    (ingest.ingest_appointments, ingest.INGEST_APPOINTMENTS_SQL),
    (ingest.ingest_bills, ingest.INGEST_BILLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_filled_rows_match_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_numbering_is_consecutive_and_partition_independent(spark, partitions):
    rows = [(i % 5, f"v{i % 7}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = number_rows(df, ["a", "b"], 11, "k", partitions=partitions).toPandas()
    assert sorted(got["k"]) == list(range(11, 211))
    ordered = [(int(a), b) for a, b in got.sort_values("k")[["a", "b"]].itertuples(index=False)]
    assert ordered == sorted(rows)


def test_supplied_keys_are_kept_and_never_skipped(spark):
    df = spark.createDataFrame([(None, "x"), (102, "y"), (None, "z"), (None, None)],
                               "dept_id bigint, dept_name string")
    got = {r["dept_name"]: r["dept_id"] for r in fill_missing_keys(df, "dept_id", 101, ["dept_name"]).collect()}
    assert got == {"x": 101, "y": 102, "z": 102, None: 103}


def test_appointment_defaults_and_times(spark):
    ts = dt.datetime(2025, 3, 1, 10, 0)
    rows = [
        (None, None, None, None, None, None, 1, 1, ts),
        (5, dt.date(2025, 3, 2), " 9:05 ", "Flu", "Completed", "Pending", 1, 1, ts),
        (6, dt.date(2025, 3, 2), "24:00", "Flu", "Completed", "Pending", 1, 1, ts),
        (7, dt.date(2025, 3, 2), "9.30", "Flu", "Done", "Paid", 1, 1, ts),
        (8, dt.date(2025, 3, 2), "23:59:59", "Flu" + " " * 300, "Completed", "Paid", 1, 1, ts),
    ]
    df = spark.createDataFrame(rows, APPOINTMENT.schema)
    out = ingest.prepare(df, APPOINTMENT, as_of=F.lit("2025-03-10").cast("date"))
    got = {r["app_id"]: r for r in out.collect()}
    assert got[11]["app_date"] == dt.date(2025, 3, 17)
    assert (got[11]["app_time"], got[11]["payment"], got[11]["status"], got[11]["visit_reason"]) \
        == ("14:00:00", "Paid", "Scheduled", "Consultation")
    assert got[5]["app_time"] == "09:05:00"
    assert got[6]["app_time"] == "24:00:00"
    assert got[7]["app_time"] is None
    assert len(got[8]["visit_reason"]) == 255
    bad = ingest.batch_violations(out, APPOINTMENT, {}).collect()
    assert sorted((r["rule"], r["row_key"]) for r in bad) == [("status_value", 7), ("time_value", 7)]
    # filling a clean row twice changes nothing (row 7's unparsable time is
    # refused, so its null time is not a stored value)
    clean = out.drop("_raw_time").filter("app_id <> 7")
    again = ingest.prepare(clean, APPOINTMENT,
                           as_of=F.lit("2025-03-10").cast("date")).drop("_raw_time")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_bad_batch_writes_nothing_and_clean_batch_appends(spark):
    store = TableStore(spark, run_folder(spark, "test_ingest"))
    ts = dt.datetime(2025, 1, 1)
    bad = spark.createDataFrame([(101, "A", None, None, "1" * 16, None, ts),
                                 (101, "B", None, None, "1", None, ts)], DEPARTMENT.schema)
    result = ingest.ingest(spark, "department", bad, store)
    assert not result.written and result.violation_count == 2
    assert not store.exists("department")
    rules = sorted(r["rule"] for r in store.read("department_violations",
                                                  result.violations.schema).collect())
    assert rules == ["dept_phone_length", "key_repeated"]
    good = spark.createDataFrame([(None, "C", None, None, "12 ", None, ts)], DEPARTMENT.schema)
    assert ingest.ingest(spark, "department", good, store).written
    assert [r["dept_id"] for r in store.read("department", result.rows.schema).collect()] == [101]


def test_reload_is_repeatable(spark):
    base = data_dir("odd")
    root = run_folder(spark, "test_reload")
    first = sorted(map(tuple, ingest.reload_tables(spark, Tables(spark, base), root).collect()))
    assert [r[0] for r in first] == sorted(["department", "doctor", "patient", "appointment", "bill"])
    for name, n_in, n_bad, written in first:
        assert written == (n_bad == 0)
    again = sorted(map(tuple, ingest.reload_tables(spark, Tables(spark, base), root).collect()))
    assert again == first


def test_reload_checks_children_against_reloaded_parents(spark):
    base = data_dir("sf0.01")
    summary = {r["table_name"]: r for r in ingest.reload_all_tables(spark, base).collect()}
    t = Tables(spark, base)
    for table in ("department", "doctor", "patient", "appointment", "bill"):
        assert summary[table]["input_rows"] == getattr(t, table).count()
        assert summary[table]["written"] == (summary[table]["violations"] == 0)
    # the department batch repeats a key, so it is refused and left empty:
    # every doctor naming a department then has a dangling reference
    assert not summary["department"]["written"]
    spec = ingest.spec("doctor")
    empty = spark.createDataFrame([], "dept_id bigint")
    alone = ingest.batch_violations(ingest.prepare(t.doctor, spec), spec,
                                    {"dept_id": empty}).count()
    assert summary["doctor"]["violations"] == alone


def test_reload_resumes_after_a_stop(spark, monkeypatch):
    from clinicflow.sources.schema import LOAD_ORDER

    base = data_dir("odd")
    fresh_root = run_folder(spark, "test_reload_fresh")
    fresh = sorted(map(tuple, ingest.reload_tables(spark, Tables(spark, base), fresh_root)
                       .collect()))
    root = run_folder(spark, "test_reload_stopped")
    real_commit = ingest.commit_batch
    calls = []

    def stop_on_second(result, store, mode="append"):
        calls.append(result.table)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        real_commit(result, store, mode)

    monkeypatch.setattr(ingest, "commit_batch", stop_on_second)
    with pytest.raises(RuntimeError):
        ingest.reload_tables(spark, Tables(spark, base), root)
    monkeypatch.setattr(ingest, "commit_batch", real_commit)
    resumed = sorted(map(tuple, ingest.reload_tables(spark, Tables(spark, base), root).collect()))
    assert resumed == fresh
    fresh_store, store = TableStore(spark, fresh_root), TableStore(spark, root)
    for t in LOAD_ORDER:
        for name in (t.name, t.name + ingest.VIOLATIONS_SUFFIX):
            schema = spark.read.parquet(fresh_store.current_paths(name)[0]).schema
            assert sorted(map(tuple, store.read(name, schema).collect())) == \
                sorted(map(tuple, fresh_store.read(name, schema).collect()))


def test_reload_of_clean_batches_writes_every_table(spark, tmp_path):
    from decimal import Decimal

    from clinicflow.sources.schema import BILL, DOCTOR, PATIENT

    ts = dt.datetime(2025, 1, 1)
    batches = {
        "department": ([(None, "Heart", "A", "x", "1", None, ts),
                        (None, "Brain", "B", "y", "2", None, ts + dt.timedelta(hours=1))],
                       DEPARTMENT.schema),
        "doctor": ([(None, "Ann", "Lee", "Heart", "D1", None, 101, None, ts),
                    (None, "Bo", "Ng", "Brain", "D2", None, 102, None, ts)], DOCTOR.schema),
        "patient": ([(None, "Cy", "Ro", None, None, "ER1", 1, None, ts),
                     (None, "Di", "Su", None, None, "ER1", None, None, ts)], PATIENT.schema),
        "appointment": ([(None, None, None, None, None, None, 1001, 2, ts)], APPOINTMENT.schema),
        "bill": ([(None, Decimal("10.00"), None, None, "Paid", "Cash", 11, None, ts)],
                 BILL.schema),
    }
    for name, (rows, schema) in batches.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = run_folder(spark, "test_reload_clean")
    summary = {r[0]: tuple(r[1:]) for r in
               ingest.reload_tables(spark, Tables(spark, str(tmp_path)), root,
                                    as_of="2025-01-01").collect()}
    assert summary == {"department": (2, 0, True), "doctor": (2, 0, True),
                       "patient": (2, 0, True), "appointment": (1, 0, True),
                       "bill": (1, 0, True)}
    store = TableStore(spark, root)
    appt = store.read("appointment", ingest.prepare(
        spark.createDataFrame([], APPOINTMENT.schema), APPOINTMENT).drop(
        "_raw_time", "entered_at").schema).collect()
    assert [tuple(r) for r in appt] == [(11, dt.date(2025, 1, 8), "14:00:00", "Consultation",
                                         "Scheduled", "Paid", 1001, 2)]
    depts = sorted((r["dept_id"], r["dept_name"]) for r in store.read(
        "department", spark.read.parquet(store.current_paths("department")[0]).schema).collect())
    assert depts == [(101, "Heart"), (102, "Brain")]
