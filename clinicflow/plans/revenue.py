"""Revenue reports: billed amounts by department, specialty, doctor, time.

Revenue is the gross amount billed (paid or not; tax and discount are not
applied). Every report that follows bill -> appointment -> doctor first
reduces bills to one row per (app_id, grouping period), joins that to the
current appointments, reduces again per doctor, and only then joins the
doctor and department lookups. The heavy join therefore moves one row per
appointment, and the hot doctor is pre-aggregated before any shuffle on
doctor_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.time import month_start, utc_date
from clinicflow.operators.ranking import top_k_with_ties
from clinicflow.plans.common import (CUR_APPOINTMENT, CUR_DEPARTMENT, CUR_DOCTOR,
                                     current_appointments, current_departments,
                                     current_doctors)
from clinicflow.sources.tables import Tables


def _per_doctor(t: Tables, *extra_keys: str, nulls_as_zero: bool = False,
                bill_extra: dict | None = None) -> DataFrame:
    """Bills reduced per (appointment's doctor_id, *extra_keys).

    doctor_id is null when the bill's app_id is null or unknown. Yields
    bills (row count) and revenue (sum of bill_amt).
    """
    amount = F.coalesce("bill_amt", F.lit(0).cast("decimal(10,2)")) if nulls_as_zero \
        else F.col("bill_amt")
    bills = t.bill.select("app_id", amount.alias("amt"),
                          *[e.alias(n) for n, e in (bill_extra or {}).items()])
    per_app = (bills.groupBy("app_id", *extra_keys)
               .agg(F.count(F.lit(1)).alias("bills"), F.sum("amt").alias("revenue")))
    apps = current_appointments(t).select("app_id", "doctor_id")
    return (per_app.join(apps, "app_id", "left")
            .groupBy("doctor_id", *extra_keys)
            .agg(F.sum("bills").alias("bills"), F.sum("revenue").alias("revenue")))


def _with_doctor(per_doctor: DataFrame, t: Tables, *cols: str) -> DataFrame:
    docs = current_doctors(t).select("doctor_id", *cols)
    return per_doctor.join(docs, "doctor_id", "left")


def _dec(col: str) -> F.Column:
    return F.col(col).cast("decimal(20,2)")


def revenue_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed amount per department; broken links form the null group."""
    t = Tables(spark, base_dir)
    per_doc = _with_doctor(_per_doctor(t), t, "dept_id")
    depts = current_departments(t).select("dept_id", "dept_name",
                                          F.lit(True).alias("known"))
    per_dept = (per_doc.join(depts, "dept_id", "left")
                .select(F.when(F.col("known"), F.col("dept_id")).alias("dept_id_known"),
                        "dept_name", "bills", "revenue"))
    # dept_name depends on dept_id (one current row per department), so it
    # can be a grouping column and the aggregate stays hash-based
    return (per_dept.groupBy(F.col("dept_id_known").alias("dept_id"), "dept_name")
            .agg(F.sum("bills").alias("bills"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def revenue_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed amount per doctor specialty as stored; broken links form the null group."""
    t = Tables(spark, base_dir)
    per_doc = _with_doctor(_per_doctor(t), t, "specialty")
    return (per_doc.groupBy("specialty")
            .agg(F.sum("bills").alias("bills"), _dec_sum("revenue")))


def _dec_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(20,2)").alias(col)


def monthly_revenue_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed amount per UTC arrival month and payment method."""
    b = Tables(spark, base_dir).bill
    return (b.groupBy(month_start(utc_date("entered_at")).alias("month"), "pay_method")
             .agg(F.count(F.lit(1)).alias("bills"), F.sum("bill_amt").alias("revenue")))


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed amount at four levels: department > specialty > doctor, and total.

    ``grouping_id`` tells a rolled-up null from a real null group.
    """
    t = Tables(spark, base_dir)
    per_doc = _with_doctor(_per_doctor(t), t, "dept_id", "specialty")
    gid = F.grouping_id("dept_id", "specialty", "doctor_id")
    level = (F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0))
    return (per_doc.rollup("dept_id", "specialty", "doctor_id")
            .agg(level.alias("level"), F.sum("bills").alias("bills"), _dec_sum("revenue"))
            .select(F.col("level").cast("int"), "dept_id", "specialty", "doctor_id",
                    "bills", "revenue"))


def cumulative_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily billed amount (UTC arrival day) and its running total.

    The running total is a window over the daily aggregate, one row per
    calendar day, so its single ordered partition is bounded by the number
    of days, not by the number of bills.
    """
    b = Tables(spark, base_dir).bill
    daily = (b.groupBy(utc_date("entered_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("bills"),
                   F.sum(F.coalesce("bill_amt", F.lit(0).cast("decimal(10,2)")))
                   .alias("revenue")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "bills", _dec("revenue").alias("revenue"),
                        F.sum("revenue").over(running).cast("decimal(20,2)")
                        .alias("cumulative_revenue"))


def revenue_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per department, the month before, and the relative change."""
    t = Tables(spark, base_dir)
    month = month_start(utc_date("entered_at"))
    per_doc = _per_doctor(t, "month", nulls_as_zero=True, bill_extra={"month": month})
    monthly = (_with_doctor(per_doc, t, "dept_id")
               .groupBy("dept_id", "month").agg(_dec_sum("revenue")))
    prev = monthly.select(F.col("dept_id").alias("p_dept"),
                          F.add_months("month", 1).alias("p_month"),
                          F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, monthly["dept_id"].eqNullSafe(prev["p_dept"])
                          & (monthly["month"] == prev["p_month"]), "left")
    change = F.when(F.col("prev_revenue") != 0,
                    F.try_divide((F.col("revenue") - F.col("prev_revenue")).cast("double"),
                                 F.col("prev_revenue").cast("double")))
    return joined.select("dept_id", "month", "revenue", "prev_revenue",
                         change.alias("change"))


def top_doctors_by_revenue(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` doctors with the most billed amount per department, ties kept.

    Ranks come from a two-level top-k over the per-doctor aggregate, so a
    department's doctors are never sorted in one task.
    """
    t = Tables(spark, base_dir)
    per_doc = (_with_doctor(_per_doctor(t), t, "dept_id")
               .filter(F.col("doctor_id").isNotNull() & F.col("revenue").isNotNull())
               .select("dept_id", "doctor_id", _dec("revenue").alias("revenue")))
    return top_k_with_ties(per_doc, ["dept_id"], "revenue", "doctor_id", k)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
_CHAIN = f"""
WITH a AS {CUR_APPOINTMENT}, d AS {CUR_DOCTOR}, dp AS {CUR_DEPARTMENT},
chain AS (
  SELECT b.*, a.doctor_id AS a_doctor_id, d.doctor_id AS d_doctor_id, d.dept_id AS d_dept_id,
         d.specialty AS d_specialty, dp.dept_id AS dp_dept_id, dp.dept_name AS dp_dept_name
  FROM bill b LEFT JOIN a ON b.app_id = a.app_id
  LEFT JOIN d ON a.doctor_id = d.doctor_id
  LEFT JOIN dp ON d.dept_id = dp.dept_id)
"""

REVENUE_BY_DEPARTMENT_SQL = _CHAIN + """
SELECT dp_dept_id AS dept_id, max(dp_dept_name) AS dept_name, count(*) AS bills,
       CAST(sum(bill_amt) AS DECIMAL(20,2)) AS revenue
FROM chain GROUP BY dp_dept_id
"""

REVENUE_BY_SPECIALTY_SQL = _CHAIN + """
SELECT d_specialty AS specialty, count(*) AS bills, CAST(sum(bill_amt) AS DECIMAL(20,2)) AS revenue
FROM chain GROUP BY d_specialty
"""

MONTHLY_REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT CAST(date_trunc('month', CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       pay_method, count(*) AS bills, CAST(sum(bill_amt) AS DECIMAL(20,2)) AS revenue
FROM bill GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = _CHAIN + """
SELECT CAST(CASE grouping(d_dept_id, d_specialty, a_doctor_id) WHEN 0 THEN 3 WHEN 1 THEN 2
            WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       d_dept_id AS dept_id, d_specialty AS specialty, a_doctor_id AS doctor_id,
       count(*) AS bills, CAST(sum(bill_amt) AS DECIMAL(20,2)) AS revenue
FROM chain GROUP BY ROLLUP (d_dept_id, d_specialty, a_doctor_id)
"""

CUMULATIVE_DAILY_REVENUE_SQL = """
WITH d AS (SELECT CAST(entered_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS bills,
                  CAST(sum(coalesce(bill_amt, 0)) AS DECIMAL(20,2)) AS revenue
           FROM bill GROUP BY 1)
SELECT day, bills, revenue,
       CAST(sum(revenue) OVER (ORDER BY day) AS DECIMAL(20,2)) AS cumulative_revenue
FROM d
"""

REVENUE_MONTH_OVER_MONTH_SQL = _CHAIN + """
, m AS (SELECT d_dept_id AS dept_id,
               CAST(date_trunc('month', CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
               CAST(sum(coalesce(bill_amt, 0)) AS DECIMAL(20,2)) AS revenue
        FROM chain GROUP BY 1, 2)
SELECT m.dept_id, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE)
            / CAST(p.revenue AS DOUBLE) END AS change
FROM m LEFT JOIN m p ON m.dept_id IS NOT DISTINCT FROM p.dept_id
  AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

TOP_DOCTORS_BY_REVENUE_SQL = _CHAIN + """
, r AS (SELECT a_doctor_id AS doctor_id, d_dept_id AS dept_id,
               CAST(sum(bill_amt) AS DECIMAL(20,2)) AS revenue
        FROM chain WHERE a_doctor_id IS NOT NULL GROUP BY 1, 2)
SELECT dept_id, doctor_id, revenue, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY dept_id ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM r WHERE revenue IS NOT NULL) WHERE rank <= 5
"""
