"""Patient records, research extracts, refused requests, and joins on a hot key."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from clinicflow.plans import billing, change_feed, ingest, records
from clinicflow.sources.schema import APPOINTMENT, BILL, DOCTOR, PATIENT
from tests.conftest import data_dir

DAY = dt.datetime(2025, 1, 1)


def write(spark, folder, **tables):
    for spec in (APPOINTMENT, BILL, DOCTOR, PATIENT):
        rows = [tuple(r.get(c) for c in spec.columns) for r in tables.get(spec.name, [])]
        spark.createDataFrame(rows, spec.schema).write.parquet(f"{folder}/{spec.name}.parquet")
    return str(folder)


def test_patient_record_lists_visits_and_bills_in_order(spark, tmp_path):
    base = write(
        spark, tmp_path,
        patient=[dict(patient_id=1, patient_fname="Ada", patient_lname="Moss", doctor_id=5,
                      entered_at=DAY), dict(patient_id=2, entered_at=DAY)],
        doctor=[dict(doctor_id=5, doctor_fname="Ben", doctor_lname="Reed", entered_at=DAY)],
        appointment=[dict(app_id=11, patient_id=1, entered_at=DAY),
                     dict(app_id=12, patient_id=1, app_date=dt.date(2025, 2, 2), entered_at=DAY),
                     dict(app_id=13, patient_id=1, app_date=dt.date(2025, 2, 1), entered_at=DAY)],
        bill=[dict(bill_id=None, app_id=12, entered_at=DAY), dict(bill_id=8, app_id=12, entered_at=DAY),
              dict(bill_id=8, app_id=12, entered_at=DAY), dict(bill_id=9, entered_at=DAY)])
    got = {r["patient_id"]: r for r in records.patient_records(spark, base).collect()}
    assert (got[1]["patient_name"], got[1]["doctor_name"]) == ("Ada Moss", "Ben Reed")
    assert [v["app_id"] for v in got[1]["visits"]] == [13, 12, 11]
    assert [[b["bill_id"] for b in v["bills"]] for v in got[1]["visits"]] == [[], [8, 8, None], []]
    assert (got[2]["patient_name"], got[2]["visits"]) == (None, [])


def test_research_codes_are_keyed_and_stable(spark):
    base = data_dir("sf0.001")
    one = records.research_extract(spark, base, "made-up secret")
    assert sorted(map(str, one.collect())) == sorted(
        map(str, records.research_extract(spark, base, "made-up secret").collect()))
    ids = spark.createDataFrame([(1001,), (None,)], "patient_id long")
    codes = [r[0] for r in ids.select(
        records.keyed_code("made-up secret", "patient", "patient_id")).collect()]
    assert codes == [hmac.new(b"made-up secret", b"patient:1001", hashlib.sha256).hexdigest(), None]
    other = records.research_extract(spark, base)
    assert one.join(other, "patient_code", "left_semi").count() == 0


def test_merging_patients_again_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.01")
    first = records.merge_duplicate_patients(spark, base, str(tmp_path / "store"))
    from clinicflow.sources.store import TableStore
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read("replaced_patient", spark.createDataFrame(
        [], "patient_id long, stays long").schema).count() > 0
    again = tmp_path / "again"
    first.write.parquet(f"{again}/appointment.parquet")
    store.read("patient", PATIENT.schema).write.parquet(f"{again}/patient.parquet")
    second = records.merge_duplicate_patients(spark, str(again))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_load_violations_are_those_of_each_load(spark):
    base = data_dir("sf0.001")
    got = {r["table_name"]: r["count"]
           for r in ingest.load_violations(spark, base).groupBy("table_name").count().collect()}
    for table in ("department", "doctor", "patient", "appointment", "bill"):
        assert got.get(table, 0) == ingest.ingest_violations(spark, base, table).count()


def test_refused_requests_give_the_first_reason(spark, tmp_path):
    base = write(spark, tmp_path, appointment=[dict(app_id=11, patient_id=1, entered_at=DAY)],
                 bill=[dict(bill_id=8, app_id=11, entered_at=DAY)])
    at = [DAY + dt.timedelta(hours=h) for h in range(3)]
    rows = [(1, "visit", 11, "update", "status", "Completed", at[0]),
            (2, "bill", 8, "merge", None, None, at[0]),
            (3, "appointment", 99, "update", "nothing", "x", at[0]),  # no such row: not listed
            (4, "appointment", 11, "update", "app_id", "5", at[0]),
            (5, " Appointment", 11, "DELETE", None, None, at[0]),
            (6, "appointment", 11, "update", "status", "Gone", at[0]),  # superseded by 7
            (7, "appointment", 11, "update", "status", "Completed", at[1]),
            (8, "appointment", 11, "update", "app_date", "2025-02-30", at[2]),
            (8, "appointment", 11, "update", "app_date", "2025-02-30", at[2]),
            (9, "bill", 8, "update", "bill_amt", "12.345", at[0]),
            (10, "bill", 8, "update", "tax", "much", at[0]),
            (11, "bill", 8, "delete", None, None, at[0]),
            (12, "appointment", 11, "update", None, "x", at[0])]
    spark.createDataFrame(rows, "change_id long, target_table string, target_id long, action string, "
                          "column_name string, new_value string, requested_at timestamp"
                          ).write.parquet(f"{base}/change_request.parquet")
    got = {r["change_id"]: r["reason"]
           for r in change_feed.refused_change_requests(spark, base).collect()}
    assert got == {1: "table", 2: "action", 4: "column", 5: "referenced", 8: "value",
                   10: "value", 12: "column"}


def test_hot_key_is_split(spark, tmp_path):
    n = 60_000
    hot = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))

    def table(spec, **columns):
        spark.range(n).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                for f in spec.schema]).write.parquet(f"{tmp_path}/{spec.name}.parquet")

    now = F.lit("2025-01-01").cast("timestamp")
    table(APPOINTMENT, app_id=F.col("id"), payment=F.lit("Paid"), entered_at=now)
    table(BILL, bill_id=F.col("id"), app_id=hot, pay_status=F.lit("Unpaid"), entered_at=now)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = billing.payment_state_mismatch(spark, str(tmp_path))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
