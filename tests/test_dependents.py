"""What depends on a row, through any number of references."""

from __future__ import annotations

import datetime as dt

from clinicflow.plans.dependents import PREVIEW_DELETE_REACH_SQL, dependents, preview_delete_reach
from clinicflow.sources.schema import LOAD_ORDER
from clinicflow.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def test_equals_reference_sql(spark):
    base = data_dir("odd")
    assert_same_rows(spark_rows(preview_delete_reach(spark, base)), duck_rows(duck(base), PREVIEW_DELETE_REACH_SQL))


def test_a_department_reaches_to_the_bills(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    keys = {"department": [{"dept_id": 101}], "doctor": [{"doctor_id": 1, "dept_id": 101}, {"doctor_id": 2}],
            "patient": [{"patient_id": 7, "doctor_id": 1}, {"patient_id": 7, "doctor_id": 1}, {"patient_id": 8}],
            # one visit to the doctor of the patient, one to another, one without key
            "appointment": [{"app_id": 20, "patient_id": 7, "doctor_id": 1}, {"app_id": 21, "patient_id": 7, "doctor_id": 2},
                            {"patient_id": 8, "doctor_id": 1}, {"app_id": 22, "patient_id": 8}],
            "bill": [{"bill_id": 30, "app_id": 21}, {"bill_id": 31, "app_id": 22}, {"bill_id": 32}]}
    for table in LOAD_ORDER:
        rows = [tuple({"entered_at": at, **row}.get(c) for c in table.columns) for row in keys[table.name]]
        spark.createDataFrame(rows, table.schema).write.parquet(f"{tmp_path}/{table.name}.parquet")
    asked = spark.createDataFrame([("department", 101), ("bill", 30), ("doctor", 99)], "target_table string, target_id long")
    got = {tuple(r)[2:] for r in dependents(Tables(spark, str(tmp_path)), asked).collect()}
    assert got == {("doctor", 1, 1, 1), ("patient", 7, 2, 2), ("appointment", 20, 2, 1), ("appointment", 21, 3, 1),
                   ("appointment", None, 2, 1), ("bill", 30, 4, 1)}
