"""Views, lookups and previews on a clinic small enough to answer by hand.

All people, visits and bills are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.plans import maintenance, views
from clinicflow.sources.schema import APPOINTMENT, BILL, DEPARTMENT, DOCTOR, PATIENT

SEEN = dt.datetime(2025, 2, 20, 8, 30)


def march(day: int) -> dt.date:
    return dt.date(2025, 3, day)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("clinic")
    rows = [
        (DEPARTMENT, [(101, "Eyes", "North", None, "100", None, SEEN),
                     (102, "Bones", "South", "casts", None, "Sole", SEEN)]),
        (DOCTOR, [(1, "Ana", "Roth", "Optics", "L-1", march(1), 101, None, SEEN),
                 (2, "Ben", "Sole", "Joints", "L-2", None, 102, None, SEEN),
                 (6, "Cleo", "Tarn", None, "L-6", march(2), 102, None, SEEN)]),
        (PATIENT, [(2001, "Mo", "Ash", None, None, "E1", 6, None, SEEN),
                  (2002, "Nia", "Birch", march(3), None, "E1", 6, None, SEEN),
                  (2003, "Oskar", "Cedar", None, None, None, 6, None, SEEN),
                  (2004, "Pia", "Dogwood", None, None, "E2", 1, None, SEEN),
                  (2005, None, "Elm", None, None, None, None, None, SEEN)]),
        (APPOINTMENT, [(51, march(4), "09:15", "cough", "Completed", "Paid", 2001, 6, SEEN),
                      (52, march(2), "10:00", "eyes", "Scheduled", "Pending", 2001, 1, SEEN),
                      (53, None, None, None, "Completed", "Unpaid", 2002, 6, SEEN),
                      (54, march(9), "11:00", "knee", "Cancelled", "Paid", 2003, 6, SEEN),
                      (55, march(1), "12:00", "eyes", "Scheduled", "Paid", 2004, 1, SEEN),
                      (56, march(5), "13:00", "knee", "Scheduled", None, 2005, 2, SEEN)]),
        (BILL, [(71, Decimal("40.00"), None, None, "Paid", "Cash", 51, None, SEEN),
               (72, Decimal("60.50"), None, None, "Pending", "Card", 51, march(20), SEEN),
               (73, None, None, None, "Pending", "Cash", 53, None, SEEN),
               (74, Decimal("10.00"), None, None, "Unpaid", None, 54, None, SEEN)]),
    ]
    for table, content in rows:
        spark.createDataFrame(content, table.schema).write.parquet(str(base / f"{table.name}.parquet"))
    return str(base)


def values(df, column: str) -> list:
    return [r[column] for r in df.collect()]


def test_views(spark, clinic):
    assert views.view_patient_doctors(spark, clinic).count() == 5
    assert sorted(values(views.view_upcoming_appointments(spark, clinic), "app_id")) == [52, 55, 56]
    assert sorted(values(views.view_unpaid_bills(spark, clinic), "bill_id")) == [72, 73]
    assert sorted(values(views.view_patient_history(spark, clinic), "app_id")) == [51, 53]


def test_previews(spark, clinic):
    counts = maintenance.preview_bill_delete(spark, clinic, bill_id=72).groupBy("phase").count()
    assert dict(map(tuple, counts.collect())) == {"before": 4, "changed": 3, "restored": 4}
    changed = maintenance.preview_doctor_specialty_update(spark, clinic).filter(
        "doctor_id = 1 and phase = 'changed'")
    assert values(changed, "specialty") == ["Neurology"]
