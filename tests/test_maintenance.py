"""Deletes, updates, previews, schema changes, upserts and the change feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import changes
from clinicflow.plans import change_feed, maintenance
from clinicflow.session import run_folder
from clinicflow.sources.schema import APPOINTMENT, BILL, CHANGE_REQUEST
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (maintenance.delete_where, maintenance.DELETE_WHERE_SQL),
    (maintenance.update_where, maintenance.UPDATE_WHERE_SQL),
    (maintenance.preview_bill_delete, maintenance.PREVIEW_BILL_DELETE_SQL),
    (maintenance.preview_doctor_specialty_update, maintenance.PREVIEW_DOCTOR_SPECIALTY_UPDATE_SQL),
    (maintenance.schema_add_column, maintenance.SCHEMA_ADD_COLUMN_SQL),
    (maintenance.schema_drop_column, maintenance.SCHEMA_DROP_COLUMN_SQL),
    (maintenance.current_appointments, maintenance.CURRENT_APPOINTMENTS_SQL),
    (maintenance.current_patients, maintenance.CURRENT_PATIENTS_SQL),
    (change_feed.apply_change_requests, change_feed.APPLY_CHANGE_REQUESTS_SQL),
    (change_feed.check_delete_restrict, change_feed.CHECK_DELETE_RESTRICT_SQL),
    (change_feed.doctor_specialty_history, change_feed.DOCTOR_SPECIALTY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    got = spark_rows(job(spark, base))
    assert got
    assert_same_rows(got, duck_rows(duck(base), sql))


def test_delete_keeps_unknown_and_adds_up(spark):
    df = spark.createDataFrame([(1, 0.5), (2, None), (3, 9.0), (3, 9.0)], "k int, v double")
    kept = changes.delete_where(df, F.col("v") < 1)
    removed = df.filter(F.coalesce(F.col("v") < 1, F.lit(False)))
    assert kept.count() + removed.count() == df.count()
    assert sorted(r["k"] for r in kept.collect()) == [2, 3, 3]


def test_add_existing_column_is_refused(spark):
    df = spark.createDataFrame([(1,)], "Dept_Floor int")
    with pytest.raises(changes.SchemaChangeRefused):
        changes.add_column(df, "dept_floor", "string")
    assert changes.drop_column(df, "nope") is df


def test_update_breaking_a_rule_is_not_written(spark):
    base = data_dir("sf0.01")
    root = run_folder(spark, "test_update")
    maintenance.update_where(spark, base, "doctor", "doctor_id = 2",
                             {"dept_id": "CAST(999999 AS BIGINT)"}, out_root=root)
    store = TableStore(spark, root)
    assert not store.exists("doctor")
    assert store.exists("doctor_violations")


def test_feed_rules_on_small_rows(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1)

    def later(hours):
        return t0 + dt.timedelta(hours=hours)
    appts = [(1, dt.date(2025, 2, 1), "09:00", "Flu", "Scheduled", "Paid", 10, 5, t0),
             (1, dt.date(2025, 2, 1), "09:00", "Flu", "Scheduled", "Paid", 10, 5, t0),
             (2, dt.date(2025, 2, 2), "10:00", "Cough", "Scheduled", "Paid", 11, 5, t0),
             (3, dt.date(2025, 2, 3), "11:00", "Rash", "Scheduled", "Paid", 12, 5, t0),
             (None, dt.date(2025, 2, 4), "12:00", "Rash", "Scheduled", "Paid", 12, 5, t0)]
    bills = [(1, None, None, None, "Paid", "Cash", 2, None, t0)]
    # made-up requests: a late-arriving older update must not win; a newer
    # invalid status keeps the old value; a billed appointment cannot be deleted
    reqs = [(1, "Appointment ", 1, "UPDATE", "status", "Completed", later(5)),
            (2, "appointment", 1, "update", "status", "Cancelled", later(3)),
            (3, "appointment", 1, "update", "payment", "Unpaid", later(1)),
            (4, "appointment", 1, "update", "payment", "bogus", later(2)),
            (5, "appointment", 2, "delete", None, None, later(1)),
            (6, "appointment", 3, "delete", None, None, later(1)),
            (6, "appointment", 3, "delete", None, None, later(1)),
            (7, "appointment", 1, "update", "app_date", "2025-3-1", later(1)),
            (8, "appointment", 1, "update", "visit_reason", None, later(1)),
            (9, "appointment", 1, "update", "no_such", "x", later(1)),
            (10, "appointment", 99, "update", "status", "Completed", later(1))]
    for name, rows, schema in (("appointment", appts, APPOINTMENT.schema),
                               ("bill", bills, BILL.schema),
                               ("change_request", reqs, CHANGE_REQUEST.schema)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("doctor", "patient"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0) \
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    store = TableStore(spark, run_folder(spark, "test_feed"))
    out = change_feed.apply_change_feed(spark, Tables(spark, str(tmp_path)), store)
    got = sorted((r["app_id"] if r["app_id"] is not None else -1, r["status"], r["payment"],
                  r["visit_reason"], r["app_date"]) for r in out["appointment"].collect())
    assert got == [(-1, "Scheduled", "Paid", "Rash", dt.date(2025, 2, 4)),
                   (1, "Completed", "Paid", None, dt.date(2025, 2, 1)),
                   (1, "Completed", "Paid", None, dt.date(2025, 2, 1)),
                   (2, "Scheduled", "Paid", "Cough", dt.date(2025, 2, 2))]
    refused = {(r["change_id"], r["reason"]) for r in spark.read.parquet(
        *store.current_paths("refused_requests")).collect()}
    assert {(4, "invalid value"), (5, "referenced by child rows"), (7, "invalid value"),
            (9, "unknown column"), (10, "no such row")} <= refused


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_merges_all_four_tables(spark, folder):
    base = data_dir(folder)
    store = TableStore(spark, run_folder(spark, "test_feed_all"))
    out = change_feed.apply_change_feed(spark, Tables(spark, base), store)
    con = duck(base)
    for table in change_feed.FEED_TABLES:
        assert_same_rows(spark_rows(out[table]),
                         duck_rows(con, change_feed.merged_table_sql(table)))
