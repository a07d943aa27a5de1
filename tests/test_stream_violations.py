"""Keys and references watched over several batches, in any order of arrival."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from clinicflow.sources.schema import spec
from clinicflow.streaming import appointments as st
from clinicflow.streaming import violations
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

DAY = dt.datetime(2025, 1, 1, 8)


@pytest.fixture()
def land(spark, tmp_path):
    """Adds rows, given as some columns and days after the first, to the folder of a table."""
    def add(name: str, *rows: dict) -> None:
        table = spec(name)
        full = [tuple({**r, "entered_at": DAY + dt.timedelta(days=r["day"])}.get(c) for c in table.columns) for r in rows]
        (spark.createDataFrame(full, table.schema).coalesce(1).write.mode("append")
         .parquet(f"{tmp_path}/{name}.parquet"))

    for name in ("appointment", "patient", "doctor"):
        add(name)
    return add


def test_equals_reference_sql(spark):
    base = data_dir("odd")
    assert_same_rows(spark_rows(violations.stream_appointment_violations(spark, base)),
                     duck_rows(duck(base), violations.APPOINTMENT_VIOLATIONS_SQL))


def test_late_parents_and_keys_over_three_runs(spark, land, tmp_path):
    base, root = str(tmp_path), f"{tmp_path}/root"

    def after(**more) -> set[tuple]:
        violations.run_appointment_violations(spark, base, root)
        return set(map(tuple, violations.appointment_violations(spark, root, 30, **more).collect()))

    land("appointment", {"app_id": 1, "patient_id": 5, "day": 10}, {"app_id": 2, "patient_id": 6, "day": 10},
         {"app_id": None, "doctor_id": 9, "day": 0})
    waiting = {("reference", 1, "patient_id=5"), ("reference", 2, "patient_id=6"), ("reference", None, "doctor_id=9")}
    assert after() == waiting
    assert after(now=DAY + dt.timedelta(days=35)) == {("reference", None, "doctor_id=9")}
    # one patient comes in time, the other too late, and a visit comes again
    land("patient", {"patient_id": 5, "day": 40}, {"patient_id": 6, "day": 41})
    land("appointment", {"app_id": 1, "patient_id": 6, "day": 11})
    late = {("reference", 2, "patient_id=6"), ("reference", None, "doctor_id=9")}
    assert after() == late | {("key_repeated", 1, "2")}
    # the doctor was entered long ago, but arrives last
    land("doctor", {"doctor_id": 9, "day": -400})
    land("appointment", {"app_id": 1, "day": 300}, {"app_id": 7, "doctor_id": 9, "day": 300})
    assert after() == {("reference", 2, "patient_id=6"), ("key_repeated", 1, "3")} == after()


def test_no_batch_reads_earlier_output(spark, land, tmp_path, monkeypatch):
    base, root = str(tmp_path), f"{tmp_path}/root"
    for n in range(3):  # key 4 comes in all batches; keys 11 to 13 are drawn, and 12 is also supplied
        land("appointment", {"app_id": 4, "day": n}, {"app_id": None, "day": n}, {"app_id": 12 if n == 2 else 50 + n, "day": n})
        with monkeypatch.context() as patch:
            patch.setattr(st, "read_batches", None)
            st.run_appointment_ingest(spark, base, root, as_of="2025-02-01")
    found = {(r.rule, r.row_key, r.detail) for r in st.ingest_violations(spark, root).collect()}
    assert found == {("key_repeated", 4, "3"), ("key_repeated", 12, "2")}
    assert sorted(r.app_id for r in st.final_appointment_ingest(spark, root).collect()) == [4, 4, 4, 11, 12, 12, 13, 50, 51]


def test_a_request_rewrites_one_bucket(spark, land, tmp_path):
    base, root = str(tmp_path), f"{tmp_path}/root"
    land("appointment", *[{"app_id": n, "status": "Scheduled", "day": 0} for n in range(200)])
    land("bill")
    for change, (key, value) in enumerate([(3, "Completed"), (3, "Cancelled"), (8, "x")]):
        rows = [(change, "appointment", key, "update", "status", value, DAY + dt.timedelta(days=9 - change))]
        (spark.createDataFrame(rows, spec("change_request").schema).coalesce(1).write.mode("append")
         .parquet(f"{base}/change_request.parquet"))
        st.run_change_requests(spark, base, root)
        written = {p.parent.name for p in Path(root, "appointment").rglob(f"load={change + 1}/*/*/*/*.parquet")}
        assert len(written) == 1
    got = {r.app_id: r.status for r in st.final_change_requests(spark, root).collect()}
    # the second request is older than the first
    assert len(got) == 200 and got[3] == "Completed" and got[8] == "Scheduled"
