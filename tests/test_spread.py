"""Large tables: what is written and shuffled stays narrow, and rows without a key are spread. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import closing, row_loads
from clinicflow.plans.change_feed import merge_requests
from clinicflow.sources.schema import APPOINTMENT, BILL, CHANGE_REQUEST, LOAD_ORDER

NOW = dt.datetime(2024, 3, 1, 9)


@pytest.fixture
def shuffled(spark):
    """Joins as between large tables."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def clinic(spark, tmp_path):
    rows = {
        "department": [(101, "Ward", None, None, None, None, NOW)],
        "doctor": [(1, "A", "B", None, "L1", None, 101, None, NOW), (2, "C", "D", None, "L1", None, 101, None, NOW)],
        "patient": [(5, "E", "F", None, None, None, 1, None, NOW)],
        "appointment": [(n, None, None, None, None, None, 5, 1 + n % 3, NOW) for n in (20, 21, 21, 22)]
        + [(None, None, None, None, None, None, 5, 1, NOW)],
        "bill": [(30, None, None, None, None, None, 20, None, NOW)],
    }
    for table in LOAD_ORDER:
        spark.createDataFrame(rows[table.name], table.schema).write.parquet(f"{tmp_path}/{table.name}.parquet")
    return str(tmp_path)


@pytest.fixture
def written(monkeypatch):
    """Every set of rows that a load writes down on its way."""
    seen, write = {}, row_loads.materialize

    def keep(df, label="stage"):
        seen[label] = write(df, label)
        return seen[label]

    monkeypatch.setattr(row_loads, "materialize", keep)
    return seen


def test_monthly_load_keeps_the_order_of_rows_without_a_key_only(spark, clinic, written):
    stored = row_loads.append_monthly_appointments(spark, clinic).collect()
    assert sorted((r.app_id, r.doctor_id) for r in stored) == [(21, 1), (22, 2), (23, 1)]
    assert written["monthly_checked"].filter("app_id IS NOT NULL AND _order IS NOT NULL").count() == 0
    assert sorted(r[0] for r in written["refused_values"].collect()) == [3]


def test_clean_load_writes_no_row_twice_over(spark, clinic, written):
    refused = row_loads.load_clean_clinic(spark, clinic).collect()
    assert sorted((r.table_name, r.row_key, r.rule) for r in refused) == [
        ("appointment", 20, "reference"), ("appointment", 22, "reference"), ("bill", 30, "reference"),
        ("doctor", 2, "doctor_num")]
    wide = {label for label, df in written.items() if "_order" in df.columns}
    assert wide <= {"before_repeats", "repeats"}  # doctors alone are put in order


def test_requests_leave_rows_without_a_key_where_they_are(shuffled):
    rows = shuffled.createDataFrame(
        [(None if n % 2 else n, None, None, "x", None, None, None, None, NOW) for n in range(80)],
        APPOINTMENT.schema).repartition(4)
    requests = shuffled.createDataFrame(
        [(1, "appointment", 2, "update", "visit_reason", "y", NOW), (2, "appointment", 4, "delete", None, None, NOW),
         (3, "appointment", 6, "delete", None, None, NOW), (4, "appointment", 99, "delete", None, None, NOW)],
        CHANGE_REQUEST.schema)
    out, refused = merge_requests(rows, "appointment", requests, shuffled.createDataFrame([(6,), (8,)], "ref long"))
    assert out.count() == 79
    assert [r.app_id for r in out.filter("visit_reason = 'y'").collect()] == [2]
    assert sorted((r.change_id, r.reason) for r in refused.collect()) == [
        (3, "referenced by child rows"), (4, "no such row")]
    assert out.filter("app_id IS NULL").select(F.spark_partition_id()).distinct().count() == 4


def test_archive_leaves_bills_without_a_visit_where_they_are(shuffled, tmp_path):
    bills = shuffled.createDataFrame([(n, None, None, None, "Paid", None, None if n % 2 else n, None, NOW)
                                      for n in range(80)], BILL.schema).repartition(4)
    archive = closing.VisitArchive(shuffled, str(tmp_path))
    moved = archive.move({"bill": bills}, shuffled.createDataFrame([(2,), (4,)], "app_id long"))
    assert sorted(r.bill_id for r in moved["bill"].collect()) == [2, 4]
    left = archive.read("bill")
    assert left.count() == 78
    assert left.filter("app_id IS NULL").select(F.input_file_name()).distinct().count() == 4
