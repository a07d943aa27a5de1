"""Predictive jobs: cancellation risk, bill amounts and appointment volume.

Features are built with DataFrame expressions; models are Spark MLlib
pipelines (hashed categories, a linear model), trained
and applied as distributed jobs. The forecast is a seasonal average per
department and weekday in which recent weeks count more.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.time import age_in_years, utc_date, visit_hour
from clinicflow.plans.common import (current_appointments, current_doctors, current_patients,
                                     lookup)
from clinicflow.session import materialize
from clinicflow.sources.tables import Tables

CATEGORIES = ("reason", "dept", "specialty")
NUMERIC = ("weekday", "hour", "lead_days", "age", "prior_cancel_rate", "prior_visits")


#: Categories are hashed to this many features, so free text can't grow the model.
HASHED = 512


def earlier_outcomes(visits: DataFrame) -> DataFrame:
    """Per patient and booking day: visits ``resolved`` and ``cancelled`` before that day.

    An outcome counts from the day after the visit, or after its latest version
    arrived if that is later. Visits are reduced to a patient's days first, so the
    window over a patient is as long as the calendar at most.
    """
    known = F.date_add(F.greatest("app_date", utc_date("entered_at")), 1)
    seen = visits.filter(F.col("status").isin("Completed", "Cancelled")
                         & F.col("app_date").isNotNull()).select(
        "patient_id", known.alias("day"), F.lit(1).alias("r"),
        (F.col("status") == "Cancelled").cast("int").alias("c"))
    asked = visits.select("patient_id", F.col("booked_on").alias("day"), F.lit(0).alias("r"),
                          F.lit(0).alias("c"))
    days = (seen.unionByName(asked).filter(F.col("patient_id").isNotNull())
            .groupBy("patient_id", "day").agg(F.sum("r").alias("r"), F.sum("c").alias("c")))
    so_far = Window.partitionBy("patient_id").orderBy("day")
    return days.select("patient_id", F.col("day").alias("booked_on"),
                       F.sum("r").over(so_far).cast("double").alias("resolved"),
                       F.sum("c").over(so_far).cast("double").alias("cancelled"))


def appointment_features(t: Tables) -> DataFrame:
    """One row per current appointment with model features and ``cancelled``.

    Features hold only what was known at the booking, that is when the first
    version of the appointment arrived: a later correction changes none of them
    but those it corrects. ``prior_visits`` and ``prior_cancel_rate`` are the
    patient's visits with an outcome by then, and the share of them cancelled.
    """
    booked = (t.appointment.filter(F.col("app_id").isNotNull()).groupBy("app_id")
              .agg(F.min(utc_date("entered_at")).alias("booked_on")))
    a = materialize(current_appointments(t).join(booked, "app_id"), "booked_appointments")
    d = lookup(current_doctors(t).select("doctor_id", "dept_id", "specialty"), "specialties")
    p = lookup(current_patients(t).select("patient_id", "dob"), "birth_dates")
    before = lookup(earlier_outcomes(a).withColumnRenamed("cancelled", "c"), "earlier_outcomes")
    j = (a.join(d, "doctor_id", "left").join(p, "patient_id", "left")
          .join(before, ["patient_id", "booked_on"], "left"))
    return j.select(
        "app_id", "patient_id", "doctor_id", "app_date", "status",
        F.coalesce(F.lower(F.trim("visit_reason")), F.lit("none")).alias("reason"),
        F.coalesce(F.col("dept_id").cast("string"), F.lit("none")).alias("dept"),
        F.coalesce(F.lower(F.trim("specialty")), F.lit("none")).alias("specialty"),
        F.coalesce(F.weekday("app_date"), F.lit(-1)).cast("double").alias("weekday"),
        F.coalesce(visit_hour("app_time"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.datediff("app_date", "booked_on"), F.lit(0)).cast("double").alias("lead_days"),
        F.coalesce(age_in_years("dob", "app_date"), F.lit(-1)).cast("double").alias("age"),
        F.coalesce(F.try_divide("c", "resolved"), F.lit(0.0)).alias("prior_cancel_rate"),
        F.coalesce("resolved", F.lit(0.0)).alias("prior_visits"),
        F.col("status").eqNullSafe("Cancelled").cast("double").alias("cancelled"))


def _feature_stages(categories=CATEGORIES, numeric=NUMERIC):
    hashed = FeatureHasher(inputCols=list(categories), outputCol="hashed", numFeatures=HASHED)
    return [hashed, VectorAssembler(inputCols=["hashed", *numeric], outputCol="features")]


def fit_cancellation_model(rows: DataFrame) -> PipelineModel:
    """Logistic regression of ``cancelled`` on the appointment features."""
    lr = LogisticRegression(labelCol="cancelled", featuresCol="features", maxIter=25,
                            regParam=0.01, tol=1e-4)
    return Pipeline(stages=_feature_stages() + [lr]).fit(rows)


def cancellation_auc(rows: DataFrame, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out fifth of resolved appointments."""
    train, test = rows.randomSplit([0.8, 0.2], seed)
    scored = fit_cancellation_model(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="cancelled").evaluate(scored)


def cancellation_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation probability of every open (Scheduled) appointment.

    Trained on resolved appointments (Completed or Cancelled).
    """
    feats = materialize(appointment_features(Tables(spark, base_dir)), "features")
    resolved = feats.filter(F.col("status").isin("Completed", "Cancelled"))
    model = fit_cancellation_model(resolved)
    open_ = feats.filter(F.col("status").eqNullSafe("Scheduled"))
    return model.transform(open_).select(
        "app_id", "patient_id", "doctor_id", "app_date",
        vector_to_array("probability")[1].alias("cancel_probability"))


BILL_CATEGORIES = ("reason", "dept", "specialty")
BILL_NUMERIC = ("age",)


def bill_features(t: Tables) -> DataFrame:
    """Bill rows with the amount and features of their current appointment."""
    a = current_appointments(t).select("app_id", "patient_id", "doctor_id", "app_date",
                                       "visit_reason")
    d = lookup(current_doctors(t).select("doctor_id", "dept_id", "specialty"), "specialties")
    p = lookup(current_patients(t).select("patient_id", "dob"), "birth_dates")
    feats = (a.join(d, "doctor_id", "left").join(p, "patient_id", "left").select(
        "app_id",
        F.coalesce(F.lower(F.trim("visit_reason")), F.lit("none")).alias("reason"),
        F.coalesce(F.col("dept_id").cast("string"), F.lit("none")).alias("dept"),
        F.coalesce(F.lower(F.trim("specialty")), F.lit("none")).alias("specialty"),
        F.coalesce(age_in_years("dob", "app_date"), F.lit(-1)).cast("double").alias("age")))
    return (t.bill.select("bill_id", "app_id", "bill_amt")
            .join(lookup(feats, "billed_appointments"), "app_id", "left")
            .fillna({"reason": "none", "dept": "none", "specialty": "none", "age": -1.0})
            .withColumn("amount", F.col("bill_amt").cast("double")))


def fit_bill_model(rows: DataFrame) -> PipelineModel:
    lr = LinearRegression(labelCol="amount", featuresCol="features", regParam=0.01)
    return Pipeline(stages=_feature_stages(BILL_CATEGORIES, BILL_NUMERIC) + [lr]).fit(rows)


def bill_model_r2(rows: DataFrame, seed: int = 7) -> float:
    """R² of the amount model on a held-out fifth of bills with an amount."""
    train, test = rows.filter(F.col("amount").isNotNull()).randomSplit([0.8, 0.2], seed)
    scored = fit_bill_model(train).transform(test)
    return RegressionEvaluator(labelCol="amount", metricName="r2").evaluate(scored)


def bill_amount_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted amount of every bill from visit reason, specialty, department, age."""
    rows = materialize(bill_features(Tables(spark, base_dir)), "bill_features")
    model = fit_bill_model(rows.filter(F.col("amount").isNotNull()))
    return model.transform(rows).select(
        "bill_id", "app_id", "bill_amt",
        F.round("prediction", 2).cast("decimal(10,2)").alias("predicted_amount"))


def daily_department_counts(t: Tables) -> DataFrame:
    """Current appointments per department and visit date (null department a group)."""
    a = current_appointments(t).filter(F.col("app_date").isNotNull())
    d = lookup(current_doctors(t).select("doctor_id", "dept_id"), "doctor_departments")
    return (a.select("doctor_id", "app_date").join(d, "doctor_id", "left")
            .groupBy("dept_id", "app_date").agg(F.count(F.lit(1)).alias("n")))


def forecast_from_counts(counts: DataFrame, horizon_days: int = 28,
                         half_life_weeks: float = 8, last=None) -> DataFrame:
    """Seasonal-average forecast of daily counts per department.

    For each department, the expected count of a weekday is the weighted mean
    of all its counts up to ``last`` (days without visits count as zero); a
    week counts half as much as one ``half_life_weeks`` later. The forecast
    covers the ``horizon_days`` days after ``last``. ``last`` defaults to the latest visit
    date. The calendar grid is one row per department and day, so it is
    bounded by departments × days.
    """
    if last is None:
        last = counts.agg(F.max("app_date").alias("last")).scalar()
    first = counts.agg(F.min("app_date").alias("first")).scalar()
    depts = counts.select("dept_id").distinct()
    grid = depts.select("dept_id", F.explode(F.sequence(F.least(first, last), last))
                        .alias("app_date"))
    history = (grid.join(counts, grid["dept_id"].eqNullSafe(counts["dept_id"])
                         & (grid["app_date"] == counts["app_date"]), "left")
               .select(grid["dept_id"], grid["app_date"], F.coalesce("n", F.lit(0)).alias("n")))
    weight = F.pow(F.lit(0.5), F.floor(F.datediff(last, "app_date") / 7) / half_life_weeks)
    profile = (history.withColumn("weight", weight)
               .groupBy("dept_id", F.weekday("app_date").alias("wd"))
               .agg(F.round(F.sum(F.col("n") * F.col("weight")) / F.sum("weight"), 6)
                    .alias("forecast")))
    future = depts.select("dept_id", F.explode(F.sequence(F.date_add(last, 1),
                                                         F.date_add(last, horizon_days)))
                          .alias("day"))
    return (future.join(profile, future["dept_id"].eqNullSafe(profile["dept_id"])
                        & (F.weekday(future["day"]) == profile["wd"]), "left")
            .select(future["dept_id"], "day", F.coalesce("forecast", F.lit(0.0))
                    .alias("forecast")))


def appointment_volume_forecast(spark: SparkSession, base_dir: str,
                                horizon_days: int = 28) -> DataFrame:
    """Forecast daily appointments per department for the weeks after the data ends.

    The data ends on the day of the last booking's arrival: visits are
    booked ahead, so later visit dates are still filling in and are not used
    as history; the forecast covers the days after that arrival day.
    """
    t = Tables(spark, base_dir)
    last = t.appointment.agg(F.max(utc_date("entered_at"))).scalar()
    return forecast_from_counts(daily_department_counts(t), horizon_days, last=last)
