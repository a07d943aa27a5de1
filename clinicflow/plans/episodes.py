"""Episodes of care: a patient's completed visits that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.plans.common import CUR_APPOINTMENT, current_appointments
from clinicflow.session import materialize
from clinicflow.sources.tables import Tables


def care_episodes(spark: SparkSession, base_dir: str, gap_days: int = 90) -> DataFrame:
    """Each patient's episodes with first and last visit, visits, doctors and billed amount.

    A visit more than ``gap_days`` after the one before starts a new episode. Visits are
    reduced to a patient's days first, so the window over a patient is as long as the
    calendar at most, however many visits there are.
    """
    t = Tables(spark, base_dir)
    billed = t.bill.groupBy("app_id").agg(F.sum("bill_amt").alias("amount"))
    days = materialize(
        current_appointments(t).filter((F.col("status") == "Completed") & F.col("patient_id").isNotNull()
                                       & F.col("app_date").isNotNull())
        .join(billed, "app_id", "left").groupBy("patient_id", "app_date", "doctor_id")
        .agg(F.count("*").alias("visits"), F.sum("amount").alias("amount")), "visit_days")
    by_date = Window.partitionBy("patient_id").orderBy("app_date")
    since = F.datediff("app_date", F.lag("app_date").over(by_date))
    numbered = (days.select("patient_id", "app_date").distinct()
                .withColumn("new", F.coalesce(since > gap_days, F.lit(True)).cast("int"))
                .select("patient_id", "app_date", F.sum("new").over(by_date).cast("int").alias("episode")))
    return days.join(numbered, ["patient_id", "app_date"]).groupBy("patient_id", "episode").agg(
        F.min("app_date").alias("first_visit"), F.max("app_date").alias("last_visit"),
        F.sum("visits").alias("visits"), F.countDistinct("doctor_id").alias("doctors"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
CARE_EPISODES_SQL = f"""
WITH v AS (SELECT app_id, patient_id, app_date, doctor_id FROM {CUR_APPOINTMENT} a
           WHERE status = 'Completed' AND patient_id IS NOT NULL AND app_date IS NOT NULL),
s AS (SELECT *, coalesce(app_date - lag(app_date) OVER w > 90, true) AS starts FROM v
      WINDOW w AS (PARTITION BY patient_id ORDER BY app_date, app_id)),
e AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY patient_id ORDER BY app_date, app_id) AS episode
      FROM s)
SELECT patient_id, CAST(episode AS INTEGER) AS episode, min(app_date) AS first_visit,
       max(app_date) AS last_visit, count(*) AS visits, count(DISTINCT doctor_id) AS doctors,
       CAST(sum((SELECT sum(bill_amt) FROM bill b WHERE b.app_id = e.app_id)) AS DECIMAL(20,2)) AS amount
FROM e GROUP BY ALL
"""
