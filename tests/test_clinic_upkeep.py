"""Episodes, archive, missing bills, erasure, handovers, rescheduling and column profiles."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clinicflow.plans import closing, episodes, erasure, profile, staffing
from clinicflow.sources.schema import APPOINTMENT, BILL, CHANGE_REQUEST, DOCTOR, PATIENT
from clinicflow.sources.store import TableStore
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

JOBS = [
    (episodes.care_episodes, episodes.CARE_EPISODES_SQL),
    (closing.archive_closed_visits, closing.ARCHIVE_CLOSED_VISITS_SQL),
    (closing.generate_missing_bills, closing.GENERATE_MISSING_BILLS_SQL),
    (erasure.erase_patient_identities, erasure.ERASE_PATIENT_IDENTITIES_SQL),
    (profile.profile_clinic_tables, profile.PROFILE_CLINIC_TABLES_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_equal_their_sql(spark, job, sql, tables):
    base = data_dir(tables)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def write(spark, folder, spec, rows):
    spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], spec.schema) \
        .write.parquet(f"{folder}/{spec.name}.parquet")


def test_archive_and_working_tables_hold_every_row_once(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path / "archive")
    moved = closing.archive_closed_visits(spark, base, dt.date(2024, 6, 1), root)
    assert moved.count() > 0
    assert closing.archive_closed_visits(spark, base, dt.date(2024, 6, 1), root).count() == 0
    assert closing.archive_closed_visits(spark, base, dt.date(2025, 1, 1), root).count() > 0
    archive = closing.VisitArchive(spark, root)
    for spec in (APPOINTMENT, BILL):
        given = spark.read.schema(spec.schema).parquet(f"{base}/{spec.name}.parquet")
        both = archive.read(spec.name).union(archive.read(spec.name, archived=True))
        assert_same_rows(spark_rows(both), spark_rows(given))


def test_an_archive_move_that_stops_changes_nothing(spark, tmp_path, monkeypatch):
    base, root = data_dir("sf0.001"), str(tmp_path / "archive")
    closing.archive_closed_visits(spark, base, dt.date(2024, 6, 1), root)
    before = spark_rows(closing.VisitArchive(spark, root).read("bill"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TableStore, "replace", stop)
        closing.archive_closed_visits(spark, base, dt.date(2025, 1, 1), root)
    assert_same_rows(spark_rows(closing.VisitArchive(spark, root).read("bill")), before)


def test_missing_bills_are_made_once(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path)
    new = closing.generate_missing_bills(spark, base, root)
    given = spark.read.parquet(f"{base}/bill.parquet").count()
    assert new.count() > 0
    assert closing.generate_missing_bills(spark, base, root).count() == 0
    assert TableStore(spark, root).read("bill", BILL.schema).count() == given + new.count()


def test_erased_identities_leave_the_change_feed(spark, tmp_path):
    # the people are made up for this test
    now = dt.datetime(2025, 1, 1)
    who = dict(patient_fname="Ida", patient_lname="Moor", dob=dt.date(1990, 1, 1), entered_at=now)
    write(spark, tmp_path, PATIENT, [dict(patient_id=1, **who), dict(patient_id=2, **{**who, "patient_fname": " IDA "}),
                                     dict(**who), dict(patient_id=3, patient_fname="Ida", entered_at=now),
                                     dict(patient_id=2, patient_phone="1", entered_at=now)])
    ask = dict(target_table=" Patient", requested_at=now, action="update")
    write(spark, tmp_path, CHANGE_REQUEST, [
        dict(change_id=1, target_id=1, **{**ask, "action": "DELETE "}),
        dict(change_id=2, target_id=2, column_name="address", new_value="Here 1", **ask),
        dict(change_id=3, target_id=2, column_name="doctor_id", new_value="5", **ask),
        dict(change_id=4, target_id=3, column_name="address", new_value="There 2", **ask),
        dict(change_id=5, target_id=2, column_name="specialty", new_value="x", **{**ask, "target_table": "doctor"})])
    root = str(tmp_path / "store")
    got = erasure.erase_patient_identities(spark, str(tmp_path), root).collect()
    assert sorted((r.patient_id or 0, r.patient_fname, r.patient_phone) for r in got) == [
        (0, None, None), (1, None, None), (2, None, None), (2, None, None), (3, "Ida", None)]
    feed = TableStore(spark, root).read("change_request", CHANGE_REQUEST.schema).collect()
    assert {r.change_id: r.new_value for r in feed} == {1: None, 2: None, 3: "5", 4: "There 2", 5: "x"}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_patients_are_handed_over_evenly(spark, tables, tmp_path):
    base, root = data_dir(tables), str(tmp_path)
    handed = staffing.hand_over_patients(spark, base, root).collect()
    con = duck(base)
    leaving = {r[0] for r in con.execute("""SELECT target_id FROM change_request WHERE lower(trim(target_table)) = 'doctor'
        AND lower(trim(action)) = 'delete'""").fetchall()}
    from clinicflow.plans.common import CUR_DOCTOR, CUR_PATIENT
    dept = dict(con.execute(f"SELECT doctor_id, dept_id FROM {CUR_DOCTOR}").fetchall())
    patients = dict(con.execute(f"SELECT patient_id, doctor_id FROM {CUR_PATIENT}").fetchall())
    assert {r.patient_id: r.old_doctor_id for r in handed} == {p: d for p, d in patients.items() if d in leaving}
    assert len({r.patient_id for r in handed}) == len(handed)
    staff = defaultdict(list)
    for doctor, where in dept.items():
        if doctor not in leaving and where is not None:
            staff[where].append(doctor)
    share = Counter(r.new_doctor_id for r in handed)
    for r in handed:
        assert r.dept_id == dept.get(r.old_doctor_id)
        assert r.new_doctor_id in staff[r.dept_id] if staff.get(r.dept_id) else r.new_doctor_id is None
    for doctors in staff.values():
        assert max(share[d] for d in doctors) - min(share[d] for d in doctors) <= 1
    stored = TableStore(spark, root).read("patient", PATIENT.schema)
    assert stored.count() == con.execute("SELECT count(*) FROM patient").fetchone()[0]
    again = staffing.hand_over_patients(spark, base).collect()
    assert sorted(map(str, again)) == sorted(map(str, handed))


def rescheduled(visits: list[dict]) -> dict[int, tuple[dt.date, str]]:
    """Where each visit ends, slot by slot."""
    wishes = defaultdict(list)
    for v in visits:
        hour, minute, second = map(int, v["app_time"].split(":"))
        slot = min(max(-(-(hour * 3600 + minute * 60 + second - 28800) // 900), 0), 40)
        wishes[v["doctor_id"], v["app_date"].toordinal() * 40 + slot].append(v)
    out = {}
    for doctor in {d for d, _ in wishes}:
        waiting, at = [], min(s for d, s in wishes if d == doctor)
        last = max(s for d, s in wishes if d == doctor)
        while at <= last or waiting:
            here = sorted(wishes.get((doctor, at), []), key=lambda v: (v["entered_at"], v["app_id"]))
            if here:
                waiting += here[1:]
            taken = here[:1] or waiting[:1]
            if not here:
                waiting = waiting[1:]
            for v in taken:
                minute = 480 + at % 40 * 15
                out[v["app_id"]] = (dt.date.fromordinal(at // 40), f"{minute // 60:02d}:{minute % 60:02d}:00")
            at += 1
    return out


@pytest.mark.parametrize("stretch", [3, staffing.STRETCH])
def test_rescheduling_equals_a_walk_over_the_slots(spark, tmp_path, monkeypatch, stretch):
    monkeypatch.setattr(staffing, "STRETCH", stretch)
    rng, day = random.Random(5), dt.date(2025, 3, 1)
    times = ["08:00:00", "08:07:00", "08:15:00", "09:00:00", "17:45:00", "17:46:00", "23:00:00", "00:10:00", "24:00:00"]
    visits = [dict(app_id=i, doctor_id=rng.choice([1, 1, 1, 2, 3]), app_time=rng.choice(times), status="Scheduled",
                   app_date=day + dt.timedelta(days=rng.choice([0, 0, 0, 1, 2, 9])),
                   entered_at=dt.datetime(2025, 1, rng.randint(1, 9))) for i in range(400)]
    other = [dict(visits[0], app_id=900, status="Completed"), dict(visits[0], app_id=901, app_time="noon"),
             dict(visits[0], app_id=902, doctor_id=None), dict(visits[0], app_id=None)]
    write(spark, tmp_path, APPOINTMENT, visits + other)
    got = {r.app_id: (r.new_date, r.new_time)
           for r in staffing.reschedule_double_bookings(spark, str(tmp_path)).collect()}
    want = {i: to for i, to in rescheduled(visits).items()
            if to != (visits[i]["app_date"], visits[i]["app_time"])}
    assert got == want and len(set(rescheduled(visits).items())) == 400


def test_empty_tables(spark, tmp_path):
    for spec in (APPOINTMENT, BILL, CHANGE_REQUEST, DOCTOR, PATIENT):
        write(spark, tmp_path, spec, [])
    for job in (episodes.care_episodes, closing.archive_closed_visits, closing.generate_missing_bills,
                erasure.erase_patient_identities, staffing.hand_over_patients, staffing.reschedule_double_bookings):
        assert job(spark, str(tmp_path)).collect() == []
