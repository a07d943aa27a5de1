"""Typed reads, strict conversion of incoming values, and the table store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clinicflow.operators.integrity import type_mismatches
from clinicflow.session import run_folder
from clinicflow.sources.schema import APPOINTMENT, BILL
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import read_table, values
from tests.conftest import data_dir


def test_read_uses_declared_schema_and_prunes(spark):
    df = read_table(spark, data_dir("sf0.001"), "bill").select("bill_id", "bill_amt")
    assert df.schema.fieldNames() == ["bill_id", "bill_amt"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<bill_id:bigint,bill_amt:decimal(10,2)>" in plan


def test_values_convert_strictly(spark):
    rows = [("11", "2024-12-01", "9:00", "Flu", "Scheduled", "Paid", "1001", "1"),
            ("12", "2020", "25:00", None, None, None, "x", "2")]
    cols = ["app_id", "app_date", "app_time", "visit_reason", "status", "payment",
            "patient_id", "doctor_id"]
    df = values(spark, "appointment", rows, cols)
    assert df.schema == APPOINTMENT.schema
    got = {r["app_id"]: r for r in df.collect()}
    assert got[11]["app_date"] == dt.date(2024, 12, 1) and got[11]["app_time"] == "09:00:00"
    assert got[12]["app_date"] is None and got[12]["app_time"] is None
    assert got[12]["patient_id"] is None and got[12]["entered_at"] is None
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    bad = sorted((r["row_key"], r["detail"]) for r in type_mismatches(
        raw, "appointment", "app_id", APPOINTMENT.schema.fields).collect())
    assert bad == [(12, "app_date"), (12, "app_time"), (12, "patient_id")]


def test_amounts_round_to_two_decimals_and_refuse_overflow(spark):
    rows = [("1", "1.005"), ("2", "99999999.99"), ("3", "100000000.00"),
            ("4", "99999999.995"), ("5", "12"), ("6", "1e3")]
    df = values(spark, "bill", rows, ["bill_id", "bill_amt"])
    got = {r["bill_id"]: r["bill_amt"] for r in df.collect()}
    assert got == {1: Decimal("1.01"), 2: Decimal("99999999.99"), 3: None, 4: None,
                   5: Decimal("12.00"), 6: None}
    assert df.schema == BILL.schema


def test_store_replace_append_and_truncate(spark):
    store = TableStore(spark, run_folder(spark, "test_store"))
    a = spark.createDataFrame([(1,)], "k long")
    store.append("t", a)
    store.append("t", spark.createDataFrame([(2,)], "k long"))
    assert sorted(r[0] for r in store.read("t", a.schema).collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(3,)], "k long"))
    assert [r[0] for r in store.read("t", a.schema).collect()] == [3]
    store.truncate("t", a.schema)
    assert store.read("t", a.schema).count() == 0
    assert store.read("never", a.schema).count() == 0


def test_cluster_conf_sizes_partitions():
    from clinicflow.session import cluster_conf

    conf = cluster_conf(total_cores=4000, input_bytes=100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 819200
    assert int(cluster_conf(8, 10)["spark.sql.shuffle.partitions"]) == 16
