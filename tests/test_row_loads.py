"""Loads that keep the good rows: a small made-up clinic, and the given tables as a whole."""

from __future__ import annotations

import datetime as dt

from clinicflow.plans import ingest, row_loads
from clinicflow.session import run_folder
from clinicflow.sources.schema import LOAD_ORDER
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables, values
from tests.conftest import data_dir


def clinic(spark, **rows) -> str:
    """A folder with the given rows; every row arrives on the day of its last value."""
    base = run_folder(spark, "made_up_clinic")
    for table in LOAD_ORDER:
        columns, given = rows.get(table.name, ([table.key], []))
        values(spark, table.name, given, columns).write.parquet(f"{base}/{table.name}.parquet")
    return base


def test_each_refused_row_has_its_first_reason(spark):
    base = clinic(
        spark,
        department=(["dept_id", "dept_phone", "entered_at"],
                    [(1, "12", "2025-01-01"), (2, "1" * 16, "2025-01-01")]),
        doctor=(["doctor_id", "doctor_num", "dept_id", "entered_at"],
                [(1, "A", 2, "2025-01-01"), (2, "A", 1, "2025-01-03"), (3, "A", None, "2025-01-02"),
                 (None, None, 1, "2025-01-01"), (None, None, 1, "2025-01-01")]),
        patient=(["patient_id", "doctor_id", "entered_at"],
                 [(1, 3, "2025-01-01"), (2, 2, "2025-01-01"), (3, 4, "2025-01-01")]),
        appointment=(["app_id", "status", "patient_id", "entered_at"],
                     [(1, "Done", 2, "2025-01-01"), (2, None, 2, "2025-01-01"),
                      (3, "Done", 1, "2025-01-01"), (3, None, 1, "2025-01-02")]))
    root = run_folder(spark, "clean")
    refused = row_loads.load_clean_clinic(spark, base, root=root)
    assert sorted((r.table_name, r.row_key, r.rule) for r in refused.collect()) == [
        ("appointment", 1, "value"), ("appointment", 2, "reference"), ("department", 2, "value"),
        ("doctor", 1, "reference"), ("doctor", 2, "doctor_num"),
        ("patient", 2, "reference"), ("patient", 3, "reference")]
    store = TableStore(spark, root)
    doctors = spark.read.parquet(*store.current_paths("doctor"))
    assert sorted(r.doctor_id for r in doctors.collect()) == [3, 5]  # 4 is named by a patient


def test_stored_tables_keep_all_rules(spark):
    root = run_folder(spark, "clean")
    row_loads.load_clean_clinic(spark, data_dir("sf0.001"), root=root)
    store = TableStore(spark, root)
    stored = {t.name: store.read(t.name, t.schema) for t in LOAD_ORDER}
    for table in LOAD_ORDER:
        rows = stored[table.name]
        if table.name == "appointment":
            rows = rows.withColumn("_raw_time", rows.app_time)
        parents = {column: stored[parent] for column, (parent, _) in table.references.items()}
        assert ingest.batch_violations(rows, table, parents).isEmpty()
        assert rows.filter(rows[table.key].isNull()).isEmpty()


def test_months_give_the_same_rows_at_once_and_one_by_one(spark):
    columns = ["app_id", "visit_reason", "status", "entered_at"]
    base = clinic(spark, appointment=(columns, [
        (7, "a", "Done", "2025-01-05"), (7, "b", None, "2025-01-06"), (7, "b", None, "2025-01-06"),
        (7, "c", None, "2025-02-01"), (None, "e", None, "2025-02-02"), (None, "d", None, "2025-02-02"),
        (None, "f", "Done", "2025-01-02"), (None, "g", None, "2025-01-31"), (9, "h", None, "2025-04-01")]))
    want = [(1, 7, "b"), (1, 10, "g"), (2, 11, "d"), (2, 12, "e"), (4, 9, "h")]
    root = run_folder(spark, "monthly")
    for month, stored in ((1, 2), (4, 5), (4, 5)):
        rows = row_loads.append_monthly_appointments(spark, base, through=dt.date(2025, month, 1), root=root)
        assert rows.count() == stored
    for rows in (rows, row_loads.append_monthly_appointments(spark, base)):
        assert sorted((r.month.month, r.app_id, r.visit_reason) for r in rows.collect()) == want
        assert {r.app_date for r in rows.filter("app_id = 10").collect()} == {dt.date(2025, 2, 8)}


def test_text_comes_back_exactly_and_unfit_values_are_named(spark):
    # made-up texts that are hard to keep apart or to quote
    texts = [None, "", " a ", '"', 'a"b', "a,b", "x\ny", "x\r\ny", "x\ry", "\\", '\\"', "a\\", "é", "#", "null"]
    frame = Tables(spark, data_dir("sf0.001")).appointment.limit(0)
    rows = [(str(i), "2025-02-30" if i == 3 else None, "9:05" if i else "25:00", text, None, None,
             "12x" if i == 3 else "12", None, "2025-01-01 00:00:00.000001Z") for i, text in enumerate(texts)]
    path = run_folder(spark, "delivery")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in frame.columns)).write.csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = row_loads.import_text_appointments(spark, path)
    assert got.drop("bad_columns").dtypes == frame.dtypes
    by_id = {r.app_id: r for r in got.collect()}
    assert [by_id[i].visit_reason for i in range(len(texts))] == texts
    assert {i: r.bad_columns for i, r in by_id.items() if r.bad_columns} == {
        0: ["app_time"], 3: ["app_date", "patient_id"]}
    assert by_id[1].app_time == "09:05:00" and by_id[1].entered_at.microsecond == 1
