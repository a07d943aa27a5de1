"""Patient reports: visit histories, revisits, cancellations, households.

Per-patient sequences (revisit intervals, cancellation runs) use a global
visit order numbered in parallel, so a patient with a huge history is split
across tasks; everything else is a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.time import age_in_years, month_start
from clinicflow.operators.sequence import number_rows
from clinicflow.plans.common import (CUR_APPOINTMENT, CUR_DOCTOR, CUR_PATIENT,
                                     current_appointments, current_doctors,
                                     current_patients, lookup)
from clinicflow.sources.tables import Tables


def _completed() -> F.Column:
    return F.col("status").eqNullSafe("Completed")


def patient_visit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient: visits by outcome, first/last completed visit, doctors seen."""
    a = current_appointments(Tables(spark, base_dir)).filter(F.col("patient_id").isNotNull())
    done = _completed()
    return a.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(F.col("status").eqNullSafe("Cancelled"), 1)).alias("cancelled"),
        F.min(F.when(done, F.col("app_date"))).alias("first_visit"),
        F.max(F.when(done, F.col("app_date"))).alias("last_visit"),
        F.countDistinct(F.when(done, F.col("doctor_id"))).alias("doctors_seen"))


def _ordered_visits(a: DataFrame) -> DataFrame:
    """Visits with ``g``: their position in (patient, visit date, key) order.

    The order is global and built by range partitioning, so one patient's
    visits may span several tasks: no patient is ever processed in one task,
    however many visits it has.
    """
    return number_rows(a, ["patient_id", "app_date", "app_id"], 0, "g")


def patient_revisit_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each completed visit, days since the patient's previous completed visit.

    The previous visit is the one at position ``g - 1`` in the global visit
    order, if it belongs to the same patient: an equi-join on a unique
    position instead of a window per patient.
    """
    a = current_appointments(Tables(spark, base_dir)).filter(
        _completed() & F.col("patient_id").isNotNull() & F.col("app_date").isNotNull()
    ).select("app_id", "patient_id", "app_date")
    visits = _ordered_visits(a)
    before = visits.select((F.col("g") + 1).alias("g"), F.col("patient_id").alias("p_prev"),
                           F.col("app_id").alias("id_prev"), F.col("app_date").alias("d_prev"))
    joined = visits.join(before, "g", "left")
    same = F.col("p_prev") == F.col("patient_id")
    return joined.select(
        "app_id", "patient_id", "app_date",
        F.when(same, F.col("id_prev")).alias("prev_app_id"),
        F.when(same, F.datediff("app_date", "d_prev")).cast("int").alias("days_since_prev"))


def repeat_cancellers(spark: SparkSession, base_dir: str, min_run: int = 3) -> DataFrame:
    """Patients with a run of at least ``min_run`` consecutive cancellations.

    Gaps and islands on global positions: along a run of cancellations both
    the position among all visits and the position among cancelled visits
    grow by one, so their difference names the run; runs and patients are
    then plain aggregates (combined map-side), never a window per patient.
    """
    a = current_appointments(Tables(spark, base_dir)).filter(
        F.col("patient_id").isNotNull() & F.col("app_date").isNotNull()
    ).select("app_id", "patient_id", "app_date", "status")
    visits = _ordered_visits(a)
    cancelled = visits.filter(F.col("status").eqNullSafe("Cancelled")).select("patient_id", "g")
    runs = (number_rows(cancelled, ["g"], 0, "c")
            .groupBy("patient_id", (F.col("g") - F.col("c")).alias("island"))
            .agg(F.count(F.lit(1)).alias("run")))
    return (runs.groupBy("patient_id")
            .agg(F.max("run").cast("int").alias("longest_run"),
                 F.count(F.when(F.col("run") >= min_run, 1)).cast("int").alias("runs"))
            .filter(F.col("longest_run") >= min_run))


def monthly_active_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct patients with a completed visit, and visits, per month."""
    a = current_appointments(Tables(spark, base_dir)).filter(
        _completed() & F.col("patient_id").isNotNull() & F.col("app_date").isNotNull())
    return (a.groupBy(month_start("app_date").alias("month"))
             .agg(F.countDistinct("patient_id").alias("patients"),
                  F.count(F.lit(1)).alias("visits")))


def shared_er_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emergency contact numbers held by two or more current patients."""
    p = current_patients(Tables(spark, base_dir)).filter(F.col("er_number").isNotNull())
    return (p.groupBy("er_number")
             .agg(F.count(F.lit(1)).alias("patients"),
                  F.array_sort(F.collect_list("patient_id")).alias("patient_ids"))
             .filter(F.col("patients") >= 2))


AGE_BANDS = ((17, "0-17"), (39, "18-39"), (64, "40-64"))


def patient_age_at_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed visits per department and patient age band at the visit.

    Visits are counted per patient, doctor and day before they are joined, so a
    patient (or a missing one) with very many visits doesn't fill one task.
    """
    t = Tables(spark, base_dir)
    a = (current_appointments(t).filter(_completed())
         .groupBy("patient_id", "doctor_id", "app_date").agg(F.count(F.lit(1)).alias("n")))
    p = current_patients(t).select("patient_id", "dob")
    d = lookup(current_doctors(t).select("doctor_id", "dept_id"), "doctor_departments")
    age = age_in_years("dob", "app_date")
    band = F.when(F.col("dob").isNull() | F.col("app_date").isNull()
                  | (F.col("dob") > F.col("app_date")), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age <= upper, label)
    band = band.otherwise("65+")
    return (a.join(p, "patient_id", "left").join(d, "doctor_id", "left")
             .groupBy("dept_id", band.alias("age_band"))
             .agg(F.sum("n").alias("visits")))


def visits_outside_own_doctor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits to a doctor other than the assigned one, per (own, visiting) pair.

    Visits are counted per patient and doctor before they are joined, so a
    patient takes part once for each doctor seen.
    """
    t = Tables(spark, base_dir)
    a = (current_appointments(t)
         .filter(F.col("patient_id").isNotNull() & F.col("doctor_id").isNotNull())
         .groupBy("patient_id", F.col("doctor_id").alias("visiting_doctor_id"))
         .agg(F.count(F.lit(1)).alias("n")))
    p = current_patients(t).filter(F.col("doctor_id").isNotNull()).select(
        "patient_id", F.col("doctor_id").alias("own_doctor_id"))
    return (a.join(p, "patient_id")
             .filter(F.col("own_doctor_id") != F.col("visiting_doctor_id"))
             .groupBy("own_doctor_id", "visiting_doctor_id")
             .agg(F.sum("n").alias("visits"), F.count(F.lit(1)).alias("patients")))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
_A = f"WITH a AS {CUR_APPOINTMENT}"

PATIENT_VISIT_HISTORY_SQL = _A + """
SELECT patient_id, count(*) AS appointments,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       min(app_date) FILTER (WHERE status = 'Completed') AS first_visit,
       max(app_date) FILTER (WHERE status = 'Completed') AS last_visit,
       count(DISTINCT doctor_id) FILTER (WHERE status = 'Completed') AS doctors_seen
FROM a WHERE patient_id IS NOT NULL GROUP BY 1
"""

PATIENT_REVISIT_INTERVALS_SQL = _A + """
SELECT app_id, patient_id, app_date,
       lag(app_id) OVER w AS prev_app_id,
       CAST(app_date - lag(app_date) OVER w AS INTEGER) AS days_since_prev
FROM a WHERE status = 'Completed' AND patient_id IS NOT NULL AND app_date IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY app_date, app_id)
"""

REPEAT_CANCELLERS_SQL = _A + """,
m AS (SELECT patient_id, status = 'Cancelled' AND status IS NOT NULL AS c,
             row_number() OVER (PARTITION BY patient_id ORDER BY app_date, app_id) AS pos
      FROM a WHERE patient_id IS NOT NULL AND app_date IS NOT NULL),
r AS (SELECT patient_id, pos - row_number() OVER (PARTITION BY patient_id ORDER BY pos) AS island
      FROM m WHERE c),
l AS (SELECT patient_id, island, count(*) AS run FROM r GROUP BY 1, 2)
SELECT patient_id, CAST(max(run) AS INTEGER) AS longest_run,
       CAST(count(*) FILTER (WHERE run >= 3) AS INTEGER) AS runs
FROM l GROUP BY 1 HAVING max(run) >= 3
"""

MONTHLY_ACTIVE_PATIENTS_SQL = _A + """
SELECT CAST(date_trunc('month', app_date) AS DATE) AS month,
       count(DISTINCT patient_id) AS patients, count(*) AS visits
FROM a WHERE status = 'Completed' AND patient_id IS NOT NULL AND app_date IS NOT NULL
GROUP BY 1
"""

SHARED_ER_NUMBERS_SQL = f"""
SELECT er_number, count(*) AS patients, list_sort(list(patient_id)) AS patient_ids
FROM {CUR_PATIENT} p WHERE er_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

PATIENT_AGE_AT_VISIT_SQL = _A + f""", p AS {CUR_PATIENT}, d AS {CUR_DOCTOR},
j AS (SELECT d.dept_id, p.dob, a.app_date,
             date_part('year', a.app_date) - date_part('year', p.dob)
             - CASE WHEN (date_part('month', a.app_date), date_part('day', a.app_date))
                       < (date_part('month', p.dob), date_part('day', p.dob)) THEN 1 ELSE 0 END AS age
      FROM a LEFT JOIN p ON a.patient_id = p.patient_id LEFT JOIN d ON a.doctor_id = d.doctor_id
      WHERE a.status = 'Completed')
SELECT dept_id, CASE WHEN dob IS NULL OR app_date IS NULL OR dob > app_date THEN 'unknown'
                     WHEN age <= 17 THEN '0-17' WHEN age <= 39 THEN '18-39'
                     WHEN age <= 64 THEN '40-64' ELSE '65+' END AS age_band,
       count(*) AS visits
FROM j GROUP BY 1, 2
"""

VISITS_OUTSIDE_OWN_DOCTOR_SQL = _A + f""", p AS {CUR_PATIENT}
SELECT p.doctor_id AS own_doctor_id, a.doctor_id AS visiting_doctor_id, count(*) AS visits,
       count(DISTINCT a.patient_id) AS patients
FROM a JOIN p ON a.patient_id = p.patient_id
WHERE a.doctor_id IS NOT NULL AND p.doctor_id IS NOT NULL AND a.doctor_id <> p.doctor_id
GROUP BY 1, 2
"""
