"""Bill-centred reports: totals, open balances, overdue bills and audits.

Bill rows are counted as stored (repeated rows count each time). Where a
bill follows its appointment, bills are first reduced to one row per
``app_id`` and only then joined, so the join moves one row per appointment
instead of one per bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.time import utc_date
from clinicflow.plans.common import CUR_APPOINTMENT, current_appointments, lookup
from clinicflow.sources.tables import Tables

OPEN_STATES = ("Pending", "Unpaid")


def default_as_of(bill: DataFrame) -> DataFrame:
    """One-row frame: the day after the last bill arrived (UTC)."""
    return bill.agg(F.date_add(F.max(utc_date("entered_at")), 1).alias("as_of"))


def _as_of_column(bill: DataFrame, as_of: dt.date | str | None):
    if as_of is None:
        return default_as_of(bill).scalar()
    return F.lit(as_of).cast("date")


def bill_totals_per_appointment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per billed appointment key: bill rows and summed amount, tax, discount."""
    b = Tables(spark, base_dir).bill
    return (b.filter(F.col("app_id").isNotNull()).groupBy("app_id")
             .agg(F.count(F.lit(1)).alias("bills"), F.sum("bill_amt").alias("amount"),
                  F.sum("tax").alias("tax"), F.sum("discount").alias("discount")))


def bills_per_appointment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current appointments have 0, 1, 2, ... bills."""
    t = Tables(spark, base_dir)
    per_app = (t.bill.filter(F.col("app_id").isNotNull()).groupBy("app_id")
                .agg(F.count(F.lit(1)).alias("n")))
    apps = current_appointments(t).select("app_id")
    return (apps.join(per_app, "app_id", "left")
                .select(F.coalesce("n", F.lit(0)).cast("long").alias("bills_per_appointment"))
                .groupBy("bills_per_appointment").agg(F.count(F.lit(1)).alias("appointments")))


def unbilled_completed_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed current appointments that no bill refers to."""
    t = Tables(spark, base_dir)
    billed = t.bill.select("app_id").filter(F.col("app_id").isNotNull()).distinct()
    return (current_appointments(t).filter(F.col("status") == "Completed")
            .join(billed, "app_id", "left_anti")
            .select("app_id", "patient_id", "doctor_id", "app_date"))


def patient_outstanding_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient: number and amount of bills still Pending or Unpaid."""
    t = Tables(spark, base_dir)
    open_per_app = (t.bill.filter(F.col("pay_status").isin(*OPEN_STATES)
                                  & F.col("app_id").isNotNull())
                    .groupBy("app_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("bill_amt").alias("amt")))
    apps = current_appointments(t).select("app_id", "patient_id").filter(
        F.col("patient_id").isNotNull())
    return (open_per_app.join(apps, "app_id")
            .groupBy("patient_id")
            .agg(F.sum("n").alias("open_bills"), F.sum("amt").cast("decimal(20,2)")
                 .alias("open_amount")))


def _state(col: str):
    return F.lower(F.trim(F.col(col)))


def payment_state_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills whose pay status disagrees with their appointment's payment state."""
    t = Tables(spark, base_dir)
    apps = lookup(current_appointments(t).select("app_id", "payment").filter(
        F.col("payment").isNotNull()), "payment_states")
    return (t.bill.select("bill_id", "app_id", "pay_status")
            .filter(F.col("pay_status").isNotNull())
            .join(apps, "app_id")
            .filter(_state("pay_status") != _state("payment"))
            .select("bill_id", "app_id", "pay_status", "payment"))


def overdue_bills(spark: SparkSession, base_dir: str,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Bills past due on ``as_of`` and not marked exactly Paid, with days overdue.

    Without ``as_of`` the report is taken the day after the last bill arrived.
    """
    b = Tables(spark, base_dir).bill
    day = _as_of_column(b, as_of)
    return (b.filter(F.col("pay_due_date").isNotNull() & (F.col("pay_due_date") < day)
                     & ~F.col("pay_status").eqNullSafe("Paid"))
             .select("bill_id", "app_id", "bill_amt", "pay_status", "pay_due_date",
                     F.datediff(day, F.col("pay_due_date")).cast("int").alias("days_overdue")))


def receivables_aging(spark: SparkSession, base_dir: str,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Open bill amounts by how long they are past due on ``as_of``."""
    b = Tables(spark, base_dir).bill
    day = _as_of_column(b, as_of)
    days = F.datediff(day, F.col("pay_due_date"))
    bucket = (F.when(F.col("pay_due_date").isNull() | (days <= 0), "not due")
               .when(days <= 30, "1-30").when(days <= 60, "31-60")
               .when(days <= 90, "61-90").otherwise("over 90"))
    return (b.filter(F.col("pay_status").isin(*OPEN_STATES))
             .groupBy(bucket.alias("bucket"))
             .agg(F.count(F.lit(1)).alias("bills"), F.sum("bill_amt").alias("amount")))


def bill_amount_outliers(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Bills more than ``threshold`` population deviations above their method's mean.

    Statistics are a partial/final aggregate per payment method. They are
    tiny next to the bills, which adaptive execution sees when they are done;
    if they weren't, it would split the large methods instead.
    """
    b = Tables(spark, base_dir).bill
    amt = F.col("bill_amt").cast("double")
    stats = (b.groupBy(F.col("pay_method").alias("method"))
              .agg(F.avg(amt).alias("mean"), F.stddev_pop(amt).alias("sd"))
              .filter(F.col("sd") > 0))
    joined = b.select("bill_id", "pay_method", "bill_amt").join(
        stats, F.col("pay_method").eqNullSafe(F.col("method")))
    z = F.try_divide(F.col("bill_amt").cast("double") - F.col("mean"), F.col("sd"))
    return (joined.select("bill_id", "pay_method", "bill_amt", z.alias("z"))
                  .filter(F.col("z") > threshold))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
BILL_TOTALS_PER_APPOINTMENT_SQL = """
SELECT app_id, count(*) AS bills, CAST(sum(bill_amt) AS DECIMAL(20,2)) AS amount,
       CAST(sum(tax) AS DECIMAL(20,2)) AS tax, CAST(sum(discount) AS DECIMAL(20,2)) AS discount
FROM bill WHERE app_id IS NOT NULL GROUP BY app_id
"""

BILLS_PER_APPOINTMENT_DISTRIBUTION_SQL = f"""
WITH a AS {CUR_APPOINTMENT},
per AS (SELECT a.app_id, (SELECT count(*) FROM bill b WHERE b.app_id = a.app_id) AS n FROM a)
SELECT n AS bills_per_appointment, count(*) AS appointments FROM per GROUP BY n
"""

UNBILLED_COMPLETED_APPOINTMENTS_SQL = f"""
SELECT app_id, patient_id, doctor_id, app_date FROM {CUR_APPOINTMENT} a
WHERE status = 'Completed'
  AND NOT EXISTS (SELECT 1 FROM bill b WHERE b.app_id = a.app_id)
"""

PATIENT_OUTSTANDING_BALANCE_SQL = f"""
SELECT a.patient_id, count(*) AS open_bills,
       CAST(sum(b.bill_amt) AS DECIMAL(20,2)) AS open_amount
FROM bill b JOIN {CUR_APPOINTMENT} a ON b.app_id = a.app_id
WHERE b.pay_status IN ('Pending', 'Unpaid') AND a.patient_id IS NOT NULL
GROUP BY a.patient_id
"""

PAYMENT_STATE_MISMATCH_SQL = f"""
SELECT b.bill_id, b.app_id, b.pay_status, a.payment
FROM bill b JOIN {CUR_APPOINTMENT} a ON b.app_id = a.app_id
WHERE b.pay_status IS NOT NULL AND a.payment IS NOT NULL
  AND lower(trim(b.pay_status)) <> lower(trim(a.payment))
"""

_AS_OF_SQL = "(SELECT max(CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) + 1 FROM bill)"

OVERDUE_BILLS_SQL = f"""
SELECT bill_id, app_id, bill_amt, pay_status, pay_due_date,
       CAST({_AS_OF_SQL} - pay_due_date AS INTEGER) AS days_overdue
FROM bill
WHERE pay_due_date IS NOT NULL AND pay_due_date < {_AS_OF_SQL}
  AND pay_status IS DISTINCT FROM 'Paid'
"""

RECEIVABLES_AGING_SQL = f"""
WITH o AS (SELECT bill_amt, {_AS_OF_SQL} - pay_due_date AS days, pay_due_date FROM bill
           WHERE pay_status IN ('Pending', 'Unpaid'))
SELECT CASE WHEN pay_due_date IS NULL OR days <= 0 THEN 'not due'
            WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       count(*) AS bills, CAST(sum(bill_amt) AS DECIMAL(20,2)) AS amount
FROM o GROUP BY 1
"""

BILL_AMOUNT_OUTLIERS_SQL = """
WITH s AS (SELECT pay_method, avg(CAST(bill_amt AS DOUBLE)) AS mean,
                  stddev_pop(CAST(bill_amt AS DOUBLE)) AS sd
           FROM bill GROUP BY pay_method)
SELECT * FROM (
  SELECT b.bill_id, b.pay_method, b.bill_amt,
         (CAST(b.bill_amt AS DOUBLE) - s.mean) / s.sd AS z
  FROM bill b JOIN s ON b.pay_method IS NOT DISTINCT FROM s.pay_method
  WHERE s.sd > 0) WHERE z > 3
"""
