"""Approximate answers for very large histories, and audit sampling.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles the Greenwald-Khanna summary behind ``percentile_approx``; both are
aggregates whose partial sketches are merged after the shuffle, so memory
per group stays fixed however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.time import month_start
from clinicflow.sources.tables import Tables

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def bill_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bill amounts per method."""
    b = Tables(spark, base_dir).bill
    q = F.percentile_approx("bill_amt", list(QUANTILES), QUANTILE_ACCURACY)
    agg = (b.groupBy("pay_method")
            .agg(F.count("bill_amt").alias("n"), q.alias("q"))
            .filter(F.col("n") > 0))
    return agg.select("pay_method", "n", *[F.col("q")[i].cast("decimal(10,2)").alias(name)
                                           for i, name in enumerate(("p50", "p90", "p99"))])


def distinct_patients_per_doctor_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct patients per doctor over all appointment rows."""
    a = Tables(spark, base_dir).appointment.filter(F.col("doctor_id").isNotNull())
    return a.groupBy("doctor_id").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("patients_estimate"))


def monthly_active_patients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct patients with a completed visit per month (all versions)."""
    a = Tables(spark, base_dir).appointment.filter(
        F.col("status").eqNullSafe("Completed") & F.col("patient_id").isNotNull()
        & F.col("app_date").isNotNull())
    return a.groupBy(month_start("app_date").alias("month")).agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("patients_estimate"))


def heavy_hitter_doctors_approx(spark: SparkSession, base_dir: str,
                                share: float = 0.01) -> DataFrame:
    """Doctors holding at least ``share`` of all appointment rows with a doctor.

    Per-doctor counts are a map-side combined aggregate, so they are exact
    at the cost of one row per doctor; the total comes in as a scalar
    subquery. Exact counts meet any error bound an estimate would.
    """
    a = Tables(spark, base_dir).appointment.filter(F.col("doctor_id").isNotNull())
    total = a.agg(F.count(F.lit(1))).scalar()
    counts = a.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.filter(F.col("estimated_count") >= F.lit(share) * total)


def stratified_bill_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Each bill row kept independently with probability ``fraction``.

    This takes the same expected fraction of every payment method, the empty
    method included. A row is chosen by a seeded hash of its content and, among
    equal rows, its number, so the same seed and table give the same sample
    however the table is stored.
    """
    bill = Tables(spark, base_dir).bill
    counted = bill.groupBy(*bill.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    # nulls leave a hash as it is, so which columns are null goes in as well
    nulls = F.concat(*[F.isnull(c).cast("string") for c in bill.columns])
    draw = F.pmod(F.xxhash64(F.lit(seed), nulls, "_copy", *bill.columns), F.lit(1 << 53))
    return copies.filter(draw < fraction * (1 << 53)).select(*bill.columns)


# Reference SQL (DuckDB): the exact answer, which the per-doctor counts give.
HEAVY_HITTER_DOCTORS_APPROX_SQL = """
WITH c AS (SELECT doctor_id, count(*) AS estimated_count FROM appointment
           WHERE doctor_id IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE estimated_count >= 0.01 * (SELECT sum(estimated_count) FROM c)
"""
