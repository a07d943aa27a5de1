"""Per-patient sequences with one patient holding most visits, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from clinicflow.plans import patients
from clinicflow.sources.schema import APPOINTMENT


def _write(spark, tmp_path):
    rnd = random.Random(11)
    rows, key = [], 1
    for pid, n in ((1, 1500), (2, 40), (3, 7), (4, 1)):
        for _ in range(n):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
            status = rnd.choice(["Completed", "Cancelled", "Cancelled", None, "Scheduled"])
            rows.append((key, day, "09:00", None, status, None, pid, 1, dt.datetime(2024, 1, 1)))
            key += 1
    spark.createDataFrame(rows, APPOINTMENT.schema).write.parquet(
        str(tmp_path / "appointment.parquet"))
    return rows


def test_revisits_and_runs_match_brute_force(spark, tmp_path):
    rows = _write(spark, tmp_path)
    base = str(tmp_path)
    by_patient = {}
    for r in sorted(rows, key=lambda r: (r[6], r[1], r[0])):
        by_patient.setdefault(r[6], []).append(r)
    want_revisits, want_runs = set(), set()
    for pid, visits in by_patient.items():
        done = [v for v in visits if v[4] == "Completed"]
        for prev, cur in zip([None] + done[:-1], done):
            want_revisits.add((cur[0], pid, cur[1], prev[0] if prev else None,
                               (cur[1] - prev[1]).days if prev else None))
        runs, length = [], 0
        for v in visits + [None]:
            if v is not None and v[4] == "Cancelled":
                length += 1
            elif length:
                runs.append(length)
                length = 0
        if runs and max(runs) >= 3:
            want_runs.add((pid, max(runs), sum(1 for x in runs if x >= 3)))
    got = {tuple(r) for r in patients.patient_revisit_intervals(spark, base).collect()}
    assert got == want_revisits
    got_runs = {tuple(r) for r in patients.repeat_cancellers(spark, base).collect()}
    assert got_runs == want_runs
