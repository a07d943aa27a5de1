"""Patient records, doctor and department lists, research extracts and key changes.

"Current" rows are the latest entered version of each key. Lists that a job
builds per patient or doctor hold one entry per visit; everything before that
is reduced per key first.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.text import digits_only, full_name
from clinicflow.functions.time import month_start, visit_time
from clinicflow.plans.common import (CUR_APPOINTMENT, CUR_DEPARTMENT, CUR_DOCTOR,
                                     current_appointments, current_departments, current_doctors,
                                     current_patients, lookup)
from clinicflow.plans.ingest import _VALID_TIME
from clinicflow.plans.quality import _NORMALIZED, normalized_patients
from clinicflow.session import materialize, run_folder
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables


def department_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each department with its head, phone and number of current doctors."""
    t = Tables(spark, base_dir)
    doctors = (current_doctors(t).groupBy("dept_id").agg(F.count("*").alias("doctors")))
    return current_departments(t).join(doctors, "dept_id", "left").select(
        "dept_id", "dept_name", "dept_head", "dept_phone",
        F.coalesce("doctors", F.lit(0)).alias("doctors"))


def _clock(seconds: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600),
                           F.floor(seconds / 60) % 60, seconds % 60)


def doctor_schedule_gaps(spark: SparkSession, base_dir: str,
                         visit_minutes: int = 30) -> DataFrame:
    """Free time between consecutive visits of a doctor on a day.

    Every visit takes ``visit_minutes``. Visits that start together count as
    one, so a doctor's day has at most one row per second.
    """
    time = visit_time("app_time")
    starts = (current_appointments(Tables(spark, base_dir))
              .filter(~F.col("status").eqNullSafe("Cancelled") & F.col("doctor_id").isNotNull()
                      & F.col("app_date").isNotNull() & time.isNotNull())
              .select("doctor_id", "app_date", (
                  F.substring(time, 1, 2).cast("int") * 3600
                  + F.substring(time, 4, 2).cast("int") * 60
                  + F.substring(time, 7, 2).cast("int")).alias("start")).distinct())
    day = Window.partitionBy("doctor_id", "app_date").orderBy("start")
    end = F.col("start") + visit_minutes * 60
    return (starts.select("doctor_id", "app_date", end.alias("end"),
                          F.lead("start").over(day).alias("next"))
            .filter("end < next")
            .select("doctor_id", "app_date", _clock(F.col("end")).alias("free_from"),
                    _clock(F.col("next")).alias("free_to"),
                    F.floor((F.col("next") - F.col("end")) / 60).cast("int")
                    .alias("free_minutes")))


def patient_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the patients first seen in a month, how many come back in each later month.

    Visits are reduced to a patient's months first, so the window over a
    patient is as long as the calendar at most.
    """
    months = (current_appointments(Tables(spark, base_dir))
              .filter((F.col("status") == "Completed") & F.col("patient_id").isNotNull()
                      & F.col("app_date").isNotNull())
              .select("patient_id", month_start("app_date").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("patient_id"))
    counts = (months.select("month", first.alias("cohort_month"))
              .groupBy("cohort_month", F.round(F.months_between("month", "cohort_month"))
                       .cast("int").alias("months_since"))
              .agg(F.count("*").alias("patients")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("patients"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("share", F.col("patients") / F.col("cohort_size")))


def check_key_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules broken if every doctor got the digits of the licence number as key.

    ``key_missing``: there is no such number. ``key_repeated``: another doctor
    would get the same one. ``reference``: patients or appointments name the
    old key, and no doctor would have it any more. Nothing is changed.
    """
    t = Tables(spark, base_dir)
    doctors = lookup(current_doctors(t).select(
        "doctor_id", digits_only("doctor_num").try_cast("long").alias("new_doctor_id")),
        "new_doctor_keys")
    taken = doctors.groupBy(F.col("new_doctor_id").alias("k")).agg(F.count("*").alias("n"))
    named = (t.patient.select("doctor_id").distinct()
             .union(t.appointment.select("doctor_id").distinct()).distinct())
    broken = {
        "key_missing": doctors.filter(F.col("new_doctor_id").isNull()),
        "key_repeated": doctors.join(taken.filter("n > 1"), F.col("new_doctor_id") == F.col("k"),
                                     "left_semi"),
        "reference": doctors.join(named, "doctor_id", "left_semi")
                            .join(taken, F.col("doctor_id") == F.col("k"), "left_anti"),
    }
    first, *rest = [rows.withColumn("rule", F.lit(rule)) for rule, rows in broken.items()]
    for more in rest:
        first = first.unionByName(more)
    return first


def keyed_code(secret: str, kind: str, key: str) -> Column:
    """HMAC-SHA256 of ``kind`` and a key column, as hex; null for a null key."""
    pad = secret.encode()
    if len(pad) > 64:
        raise ValueError("the secret may have up to 64 bytes")
    pad = pad.ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ x for b in pad)) for x in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), F.col(key).cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def research_extract(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """One row per current appointment without identities.

    Keys become codes that stay the same for the same ``secret`` and can't be
    traced without it, not even by trying all keys. Without a secret a fresh
    one is drawn and forgotten, so such an extract can't be linked to others.
    """
    t, secret = Tables(spark, base_dir), secret or secrets.token_hex(32)
    born = lookup(current_patients(t).select("patient_id", F.year("dob").alias("birth_year")),
                  "birth_years")
    specialties = lookup(current_doctors(t).select("doctor_id", "specialty"), "specialties")
    visits = current_appointments(t).select("patient_id", "doctor_id", "app_date", "status")
    return (visits.join(born, "patient_id", "left").join(specialties, "doctor_id", "left")
            .select(keyed_code(secret, "patient", "patient_id").alias("patient_code"),
                    keyed_code(secret, "doctor", "doctor_id").alias("doctor_code"),
                    "birth_year", "specialty", month_start("app_date").alias("visit_month"),
                    "status"))


def merge_duplicate_patients(spark: SparkSession, base_dir: str,
                             root: str | None = None) -> DataFrame:
    """The appointments after records of the same person were merged into one.

    Same names (but for case, spacing and Unicode form) and birth date mean the
    same person; the record with the smallest key stays. ``root`` (or a fresh
    folder) gets the tables ``patient`` without the removed records,
    ``appointment`` pointing to those that stay, and ``replaced_patient``.
    """
    t = Tables(spark, base_dir)
    store = TableStore(spark, root or run_folder(spark, "merge_duplicate_patients"))
    people = materialize(normalized_patients(t), "people")
    person = ["nf", "nl", "dob"]
    stays = materialize(people.groupBy(*person).agg(
        F.min("patient_id").alias("stays"), F.count("*").alias("n")).filter("n > 1"), "stays")
    replaced = people.join(stays, person).filter("patient_id != stays").select(
        "patient_id", "stays")
    store.replace("replaced_patient", replaced)
    replaced = store.read("replaced_patient", replaced.schema)
    store.replace("patient", t.patient.join(replaced, "patient_id", "left_anti")
                  .select(t.patient.columns))
    moved = t.appointment.join(replaced, "patient_id", "left").withColumn(
        "patient_id", F.coalesce("stays", "patient_id")).select(t.appointment.columns)
    store.replace("appointment", moved)
    return store.read("appointment", moved.schema)


def _sorted_list(order: list[str], columns: list[str]) -> Column:
    """All rows of a group as structs of ``columns``, by ``order`` ascending, nulls last."""
    keys = [x for i, c in enumerate(order)
            for x in (F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(f"_key{i}"))]
    rows = F.array_sort(F.collect_list(F.struct(*keys, F.struct(*columns).alias("row"))))
    return F.transform(rows, lambda r: r["row"])


def patient_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current patient with the assigned doctor, visits in order and their bills."""
    t = Tables(spark, base_dir)
    bills = t.bill.filter(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        _sorted_list(["bill_id", "bill_amt", "pay_status"],
                     ["bill_id", "bill_amt", "pay_status"]).alias("bills"))
    visits = (current_appointments(t).filter(F.col("patient_id").isNotNull())
              .join(bills, "app_id", "left")
              .withColumn("bills", F.coalesce("bills", F.array().cast(bills.schema["bills"].dataType)))
              .groupBy("patient_id").agg(_sorted_list(
                  ["app_date", "app_id"],
                  ["app_id", "app_date", "visit_reason", "status", "doctor_id", "bills"])
                  .alias("visits")))
    names = lookup(current_doctors(t).select(
        "doctor_id", full_name("doctor_fname", "doctor_lname").alias("doctor_name")),
        "doctor_names")
    return (current_patients(t).select("patient_id", "doctor_id", full_name(
                "patient_fname", "patient_lname").alias("patient_name"))
            .join(names, "doctor_id", "left").join(visits, "patient_id", "left")
            .select("patient_id", "patient_name", "doctor_name", F.coalesce(
                "visits", F.array().cast(visits.schema["visits"].dataType)).alias("visits")))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
DEPARTMENT_DIRECTORY_SQL = f"""
SELECT dept_id, dept_name, dept_head, dept_phone,
       (SELECT count(*) FROM {CUR_DOCTOR} d WHERE d.dept_id = p.dept_id) AS doctors
FROM {CUR_DEPARTMENT} p
"""

DOCTOR_SCHEDULE_GAPS_SQL = f"""
WITH v AS (SELECT DISTINCT doctor_id, app_date,
                  CAST(split_part(trim(app_time), ':', 1) AS INTEGER) * 3600
                  + CAST(split_part(trim(app_time), ':', 2) AS INTEGER) * 60
                  + coalesce(TRY_CAST(split_part(trim(app_time), ':', 3) AS INTEGER), 0) AS s
           FROM {CUR_APPOINTMENT} a
           WHERE status IS DISTINCT FROM 'Cancelled' AND doctor_id IS NOT NULL
             AND app_date IS NOT NULL AND {_VALID_TIME}),
g AS (SELECT doctor_id, app_date, s + 1800 AS e,
             lead(s) OVER (PARTITION BY doctor_id, app_date ORDER BY s) AS n FROM v)
SELECT doctor_id, app_date,
       printf('%02d:%02d:%02d', e // 3600, e // 60 % 60, e % 60) AS free_from,
       printf('%02d:%02d:%02d', n // 3600, n // 60 % 60, n % 60) AS free_to,
       CAST((n - e) // 60 AS INTEGER) AS free_minutes
FROM g WHERE e < n
"""

PATIENT_RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', app_date) AS DATE) AS m
           FROM {CUR_APPOINTMENT} a
           WHERE status = 'Completed' AND patient_id IS NOT NULL AND app_date IS NOT NULL),
c AS (SELECT patient_id, min(m) AS cohort_month FROM v GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       count(*) AS patients, cohort_size, count(*) / cohort_size AS share
FROM v JOIN c USING (patient_id) JOIN s USING (cohort_month) GROUP BY cohort_month, m, cohort_size
"""

CHECK_KEY_CHANGE_SQL = f"""
WITH d AS (SELECT doctor_id, TRY_CAST(regexp_replace(doctor_num, '[^0-9]', '', 'g') AS BIGINT)
                             AS new_doctor_id FROM {CUR_DOCTOR} x)
SELECT *, 'key_missing' AS rule FROM d WHERE new_doctor_id IS NULL
UNION ALL
SELECT *, 'key_repeated' FROM d WHERE new_doctor_id IN
    (SELECT new_doctor_id FROM d GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT *, 'reference' FROM d
WHERE (doctor_id IN (SELECT doctor_id FROM patient) OR doctor_id IN (SELECT doctor_id FROM appointment))
  AND NOT EXISTS (SELECT 1 FROM d o WHERE o.new_doctor_id = d.doctor_id)
"""

MERGE_DUPLICATE_PATIENTS_SQL = f"""
WITH n AS {_NORMALIZED},
r AS (SELECT patient_id, min(patient_id) OVER (PARTITION BY nf, nl, dob) AS stays FROM n)
SELECT a.* REPLACE (coalesce(r.stays, a.patient_id) AS patient_id)
FROM appointment a LEFT JOIN r ON a.patient_id = r.patient_id
"""
