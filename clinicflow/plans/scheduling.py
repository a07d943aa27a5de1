"""Appointment reports: doctor workload, schedules, slots and visit mix.

All of them start from the current appointments (latest entered version per
key). Counts are hash aggregates with map-side combining, so doctor 1, who
holds about a tenth of all rows, is reduced before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.text import normalized_words
from clinicflow.functions.time import month_start, utc_date, visit_hour, visit_time
from clinicflow.plans.common import (CUR_APPOINTMENT, CUR_DOCTOR, current_appointments,
                                     current_doctors, lookup)
from clinicflow.session import run_folder
from clinicflow.sources.dated import read_dates, write_by_date
from clinicflow.sources.tables import Tables


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _is(col: str, value: str) -> F.Column:
    return F.col(col).eqNullSafe(value)


def doctor_monthly_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appointments per doctor and visit month, split by status."""
    a = current_appointments(Tables(spark, base_dir)).filter(
        F.col("doctor_id").isNotNull() & F.col("app_date").isNotNull())
    agg = (a.groupBy("doctor_id", month_start("app_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total"),
                 _count_if(_is("status", "Scheduled")).alias("scheduled"),
                 _count_if(_is("status", "Completed")).alias("completed"),
                 _count_if(_is("status", "Cancelled")).alias("cancelled")))
    return agg.withColumn("other", F.col("total") - F.col("scheduled")
                          - F.col("completed") - F.col("cancelled"))


def appointment_status_rates_by_doctor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each doctor's appointments that were completed or cancelled."""
    a = current_appointments(Tables(spark, base_dir)).filter(F.col("doctor_id").isNotNull())
    agg = a.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        _count_if(_is("status", "Completed")).alias("c"),
        _count_if(_is("status", "Cancelled")).alias("x"))
    return agg.select("doctor_id", "appointments",
                      F.try_divide(F.col("c"), F.col("appointments")).alias("completed_share"),
                      F.try_divide(F.col("x"), F.col("appointments")).alias("cancelled_share"))


def doctor_load_vs_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each doctor's appointment count against the mean of the department."""
    t = Tables(spark, base_dir)
    per_doc = (current_appointments(t).filter(F.col("doctor_id").isNotNull())
               .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("appointments")))
    with_dept = per_doc.join(current_doctors(t).select("doctor_id", "dept_id"),
                             "doctor_id", "left")
    # per-department means: an aggregate (one row per department) joined
    # back, so no department's doctors meet in one task; adaptive execution
    # broadcasts it from its measured size
    means = (with_dept.groupBy(F.col("dept_id").alias("d"))
             .agg(F.avg("appointments").alias("dept_average")))
    joined = with_dept.join(means, F.col("dept_id").eqNullSafe(F.col("d")))
    return joined.select("doctor_id", "dept_id", "appointments", "dept_average",
                         F.try_divide(F.col("appointments"), F.col("dept_average"))
                         .alias("ratio"))


def doctor_rolling_7day_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per doctor and visit date: that day's and the trailing seven days' count.

    The range window runs over the per-(doctor, day) aggregate.
    """
    a = current_appointments(Tables(spark, base_dir)).filter(
        ~_is("status", "Cancelled") & F.col("doctor_id").isNotNull()
        & F.col("app_date").isNotNull())
    daily = a.groupBy("doctor_id", "app_date").agg(F.count(F.lit(1)).alias("day_count"))
    w = (Window.partitionBy("doctor_id").orderBy(F.unix_date("app_date"))
         .rangeBetween(-6, 0))
    return daily.select("doctor_id", "app_date", "day_count",
                        F.sum("day_count").over(w).alias("week_count"))


def department_daily_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appointments and distinct patients per department and visit date."""
    t = Tables(spark, base_dir)
    a = current_appointments(t).filter(F.col("app_date").isNotNull())
    docs = lookup(current_doctors(t).select("doctor_id", "dept_id"), "doctor_departments")
    return (a.select("doctor_id", "app_date", "patient_id")
             .join(docs, "doctor_id", "left")
             .groupBy("dept_id", "app_date")
             .agg(F.count(F.lit(1)).alias("appointments"),
                  F.countDistinct("patient_id").alias("patients")))


def status_payment_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current appointments by status (rows) and payment state (columns)."""
    a = current_appointments(Tables(spark, base_dir))
    agg = a.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(_is("payment", "Paid")).alias("paid"),
        _count_if(_is("payment", "Pending")).alias("pending"),
        _count_if(_is("payment", "Unpaid")).alias("unpaid"))
    return agg.select("status", "paid", "pending", "unpaid",
                      (F.col("n") - F.col("paid") - F.col("pending") - F.col("unpaid"))
                      .alias("other"))


def appointments_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appointment counts by weekday (1 = Monday) and hour of the visit time."""
    a = current_appointments(Tables(spark, base_dir)).filter(F.col("app_date").isNotNull())
    hour = visit_hour("app_time")
    return (a.select((F.weekday("app_date") + 1).cast("int").alias("weekday"),
                     hour.alias("hour"))
             .filter(F.col("hour").isNotNull())
             .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("appointments")))


def top_visit_reasons(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised visit reasons, ties kept.

    Counts are first reduced per stored spelling, so the Python
    normalisation runs once per distinct spelling rather than per row. The
    cut-off is the k-th largest count, found by a distributed top-k, and the
    rank window only sees reasons at or above it.
    """
    a = current_appointments(Tables(spark, base_dir)).filter(F.col("visit_reason").isNotNull())
    per_spelling = a.groupBy("visit_reason").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_spelling.select(normalized_words("visit_reason").alias("reason"), "n")
              .filter(F.col("reason") != "")
              .groupBy("reason").agg(F.sum("n").alias("appointments")))
    cutoff = counts.orderBy(F.desc("appointments")).limit(k).agg(
        F.min("appointments").alias("cutoff"))
    top = counts.filter(F.col("appointments") >= cutoff.scalar())
    return top.select("reason", "appointments",
                      F.rank().over(Window.orderBy(F.desc("appointments"))).cast("int")
                      .alias("rank"))


def double_booked_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doctor time slots holding more than one live (not cancelled) appointment."""
    a = current_appointments(Tables(spark, base_dir))
    slots = a.select("doctor_id", "app_date", visit_time("app_time").alias("app_time"),
                     "app_id", "status").filter(
        ~_is("status", "Cancelled") & F.col("doctor_id").isNotNull()
        & F.col("app_date").isNotNull() & F.col("app_time").isNotNull())
    return (slots.groupBy("doctor_id", "app_date", "app_time")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.array_sort(F.collect_list("app_id")).alias("app_ids"))
            .filter(F.col("bookings") >= 2))


def same_day_multi_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients booked more than once on the same day."""
    a = current_appointments(Tables(spark, base_dir)).filter(
        F.col("patient_id").isNotNull() & F.col("app_date").isNotNull())
    return (a.groupBy("patient_id", "app_date")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.countDistinct("doctor_id").alias("doctors"))
             .filter(F.col("visits") >= 2))


def month_schedule(spark: SparkSession, base_dir: str, month: dt.date | None = None,
                   path: str | None = None) -> DataFrame:
    """Appointments of one month (default: that of the last arrival), by date.

    They are read from a copy in date order, of which only that month's files are opened.
    ``path`` names the copy; without it, one is written first. Reading several months this
    way pays off from the second on.
    """
    rows = Tables(spark, base_dir).appointment
    month = month or rows.agg(F.max(utc_date("entered_at"))).first()[0]
    if path is None:
        path = run_folder(spark, "appointments_by_date")
        write_by_date(rows, path, "app_date", "app_id")
    first = (month or dt.date.min).replace(day=1)
    last = first.replace(day=monthrange(first.year, first.month)[1])
    return read_dates(spark, path, rows.schema, "app_date", first, last).orderBy("app_date", "app_id")


# Reference SQL (DuckDB) over the raw tables, used by the tests.
MONTH_SCHEDULE_SQL = """
SELECT * FROM appointment
WHERE date_trunc('month', app_date) = (
  SELECT date_trunc('month', max(CAST(entered_at AT TIME ZONE 'UTC' AS DATE))) FROM appointment)
"""

_A = f"WITH a AS {CUR_APPOINTMENT}"

DOCTOR_MONTHLY_WORKLOAD_SQL = _A + """
SELECT doctor_id, CAST(date_trunc('month', app_date) AS DATE) AS month, count(*) AS total,
       count(*) FILTER (WHERE status = 'Scheduled') AS scheduled,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Scheduled', 'Completed', 'Cancelled')) AS other
FROM a WHERE doctor_id IS NOT NULL AND app_date IS NOT NULL GROUP BY 1, 2
"""

APPOINTMENT_STATUS_RATES_BY_DOCTOR_SQL = _A + """
SELECT doctor_id, count(*) AS appointments,
       count(*) FILTER (WHERE status = 'Completed') / count(*) AS completed_share,
       count(*) FILTER (WHERE status = 'Cancelled') / count(*) AS cancelled_share
FROM a WHERE doctor_id IS NOT NULL GROUP BY 1
"""

DOCTOR_LOAD_VS_DEPARTMENT_SQL = _A + f""", d AS {CUR_DOCTOR},
c AS (SELECT doctor_id, count(*) AS appointments FROM a WHERE doctor_id IS NOT NULL GROUP BY 1),
j AS (SELECT c.doctor_id, d.dept_id, c.appointments FROM c LEFT JOIN d USING (doctor_id))
SELECT doctor_id, dept_id, appointments,
       avg(appointments) OVER (PARTITION BY dept_id) AS dept_average,
       appointments / avg(appointments) OVER (PARTITION BY dept_id) AS ratio
FROM j
"""

DOCTOR_ROLLING_7DAY_LOAD_SQL = _A + """,
dly AS (SELECT doctor_id, app_date, count(*) AS day_count FROM a
        WHERE status IS DISTINCT FROM 'Cancelled' AND doctor_id IS NOT NULL AND app_date IS NOT NULL
        GROUP BY 1, 2)
SELECT x.doctor_id, x.app_date, x.day_count,
       (SELECT sum(y.day_count) FROM dly y WHERE y.doctor_id = x.doctor_id
          AND y.app_date BETWEEN x.app_date - 6 AND x.app_date) AS week_count
FROM dly x
"""

DEPARTMENT_DAILY_SCHEDULE_SQL = _A + f""", d AS {CUR_DOCTOR}
SELECT d.dept_id, a.app_date, count(*) AS appointments, count(DISTINCT a.patient_id) AS patients
FROM a LEFT JOIN d ON a.doctor_id = d.doctor_id
WHERE a.app_date IS NOT NULL GROUP BY 1, 2
"""

STATUS_PAYMENT_CROSSTAB_SQL = _A + """
SELECT status, count(*) FILTER (WHERE payment = 'Paid') AS paid,
       count(*) FILTER (WHERE payment = 'Pending') AS pending,
       count(*) FILTER (WHERE payment = 'Unpaid') AS unpaid,
       count(*) FILTER (WHERE payment IS NULL OR payment NOT IN ('Paid', 'Pending', 'Unpaid')) AS other
FROM a GROUP BY status
"""

# A valid visit time by the loading rule, as DuckDB SQL over app_time.
VALID_TIME_SQL = """(
  (regexp_full_match(trim(app_time), '[0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2}')
   AND TRY_CAST(split_part(trim(app_time), ':', 1) AS INTEGER) <= 23
   AND TRY_CAST(split_part(trim(app_time), ':', 2) AS INTEGER) <= 59
   AND coalesce(TRY_CAST(split_part(trim(app_time), ':', 3) AS INTEGER), 0) <= 59)
  OR trim(app_time) IN ('24:00', '24:00:00'))"""

NORMALIZED_TIME_SQL = """CASE WHEN trim(app_time) IN ('24:00', '24:00:00') THEN '24:00:00'
  ELSE lpad(split_part(trim(app_time), ':', 1), 2, '0') || ':' || split_part(trim(app_time), ':', 2)
       || ':' || coalesce(nullif(split_part(trim(app_time), ':', 3), ''), '00') END"""

APPOINTMENTS_BY_WEEKDAY_HOUR_SQL = _A + f"""
SELECT CAST(isodow(app_date) AS INTEGER) AS weekday,
       TRY_CAST(split_part(trim(app_time), ':', 1) AS INTEGER) AS hour, count(*) AS appointments
FROM a WHERE app_date IS NOT NULL AND {VALID_TIME_SQL}
  AND trim(app_time) NOT IN ('24:00', '24:00:00')
GROUP BY 1, 2
"""

TOP_VISIT_REASONS_SQL = _A + r""",
r AS (SELECT lower(trim(regexp_replace(nfc_normalize(visit_reason), '\s+', ' ', 'g'))) AS reason
      FROM a WHERE visit_reason IS NOT NULL),
c AS (SELECT reason, count(*) AS appointments FROM r WHERE reason <> '' GROUP BY 1)
SELECT * FROM (SELECT reason, appointments,
                      CAST(rank() OVER (ORDER BY appointments DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 20
"""

DOUBLE_BOOKED_SLOTS_SQL = _A + f"""
SELECT doctor_id, app_date, {NORMALIZED_TIME_SQL} AS app_time, count(*) AS bookings,
       list_sort(list(app_id)) AS app_ids
FROM a WHERE status IS DISTINCT FROM 'Cancelled' AND doctor_id IS NOT NULL
  AND app_date IS NOT NULL AND app_time IS NOT NULL AND {VALID_TIME_SQL}
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

SAME_DAY_MULTI_VISITS_SQL = _A + """
SELECT patient_id, app_date, count(*) AS visits, count(DISTINCT doctor_id) AS doctors
FROM a WHERE patient_id IS NOT NULL AND app_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""
