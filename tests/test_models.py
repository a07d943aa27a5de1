"""Model jobs: held-out quality on rows with a known pattern, and shapes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clinicflow.plans import models
from tests.conftest import data_dir


def _rows(n, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        lead = rnd.randint(0, 90)
        reason = rnd.choice(["checkup", "flu", "scan"])
        # made-up pattern: far-ahead bookings and scans get cancelled
        p = 0.85 if (lead > 45 or reason == "scan") else 0.1
        out.append((i, reason, "d1", "s1", float(rnd.randint(0, 6)), 10.0, float(lead),
                    40.0, 0.0, 0.0, 1.0 if rnd.random() < p else 0.0))
    return out


def test_cancellation_model_beats_chance_on_held_out_rows(spark):
    cols = ("app_id reason dept specialty weekday hour lead_days age prior_cancel_rate "
            "prior_visits cancelled").split()
    df = spark.createDataFrame(_rows(3000), cols)
    assert models.cancellation_auc(df) > 0.8


def test_bill_model_learns_reason_prices(spark):
    rnd = random.Random(5)
    price = {"checkup": 100.0, "flu": 150.0, "scan": 400.0}
    rows = [(i, r, "d1", "s1", float(rnd.randint(1, 90)), price[r] + rnd.gauss(0, 5))
            for i, r in ((i, rnd.choice(list(price))) for i in range(2000))]
    df = spark.createDataFrame(rows, "bill_id long, reason string, dept string, "
                                     "specialty string, age double, amount double")
    assert models.bill_model_r2(df) > 0.95


def test_forecast_repeats_a_weekly_pattern(spark):
    start = dt.date(2025, 1, 6)  # a Monday
    rows = [(1, start + dt.timedelta(days=d), 10 if (start + dt.timedelta(days=d)).weekday() < 5
             else 2) for d in range(70)]
    counts = spark.createDataFrame(rows, "dept_id long, app_date date, n long")
    got = models.forecast_from_counts(counts, horizon_days=14).collect()
    assert len(got) == 14
    for r in got:
        assert r["forecast"] == (10.0 if r["day"].weekday() < 5 else 2.0)


def test_registered_models_run_on_tables(spark):
    base = data_dir("sf0.001")
    scores = models.cancellation_risk_model(spark, base)
    assert scores.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)) \
        .count() == 0
    bills = models.bill_amount_model(spark, base)
    assert bills.count() == spark.read.parquet(f"{base}/bill.parquet").count()
    fc = models.appointment_volume_forecast(spark, base)
    assert fc.count() > 0 and fc.filter("forecast < 0").count() == 0


def test_features_hold_only_what_was_known_at_the_booking(spark, tmp_path):
    from clinicflow.sources.schema import APPOINTMENT, DOCTOR, PATIENT
    from clinicflow.sources.tables import Tables

    def visit(key, day, status, booked):
        return (key, dt.date(2025, *day), "09:00", "flu", status, "Paid", 7, 1,
                dt.datetime(2025, *booked, tzinfo=dt.timezone.utc))

    appts = [visit(1, (2, 1), "Cancelled", (1, 1)), visit(2, (2, 2), "Completed", (1, 1)),
             visit(3, (3, 3), "Scheduled", (2, 10)),
             # corrected late: still booked on 10 February, and its outcome is known on 20 March
             visit(4, (3, 10), "Scheduled", (2, 10)), visit(4, (3, 10), "Cancelled", (3, 20)),
             visit(5, (4, 1), "Scheduled", (3, 20)), visit(6, (4, 1), "Scheduled", (3, 21))]
    spark.createDataFrame(appts, APPOINTMENT.schema).write.parquet(
        str(tmp_path / "appointment.parquet"))
    spark.createDataFrame([], PATIENT.schema).write.parquet(str(tmp_path / "patient.parquet"))
    spark.createDataFrame([], DOCTOR.schema).write.parquet(str(tmp_path / "doctor.parquet"))
    feats = {r["app_id"]: (round(r["prior_cancel_rate"], 3), r["prior_visits"], r["lead_days"])
             for r in models.appointment_features(Tables(spark, str(tmp_path))).collect()}
    assert feats == {1: (0.0, 0.0, 31.0), 2: (0.0, 0.0, 32.0), 3: (0.5, 2.0, 21.0),
                     4: (0.5, 2.0, 28.0), 5: (0.5, 2.0, 12.0), 6: (0.667, 3.0, 11.0)}
