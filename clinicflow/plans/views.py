"""The four standing views of the clinic schema.

Each view is a single-table filter and projection; registering it as a
temporary view lets SQL users read it by name, and Catalyst inlines it so
the filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.text import full_name
from clinicflow.sources.tables import Tables


def patient_doctors(patient: DataFrame) -> DataFrame:
    """Each patient's full name, assigned doctor id and emergency number."""
    return patient.select(
        "patient_id", full_name("patient_fname", "patient_lname").alias("patient_name"),
        "doctor_id", "er_number")


def upcoming_appointments(appointment: DataFrame) -> DataFrame:
    """Appointments whose status is exactly Scheduled; there is no date test."""
    return (appointment.filter(F.col("status") == "Scheduled")
            .select("app_id", "app_date", "app_time", "visit_reason",
                    "patient_id", "doctor_id", "status"))


def unpaid_bills(bill: DataFrame) -> DataFrame:
    """Bills whose pay status is exactly Pending (Unpaid bills are not in it)."""
    return (bill.filter(F.col("pay_status") == "Pending")
            .select("bill_id", "bill_amt", "tax", "discount", "pay_status", "app_id"))


def patient_history(appointment: DataFrame) -> DataFrame:
    """Completed appointments: each patient's visit history."""
    return (appointment.filter(F.col("status") == "Completed")
            .select("patient_id", "app_id", "app_date", "visit_reason", "status"))


VIEWS = {
    "view_patient_doctors": ("patient", patient_doctors),
    "view_upcoming_appointments": ("appointment", upcoming_appointments),
    "view_unpaid_bills": ("bill", unpaid_bills),
    "view_patient_history": ("appointment", patient_history),
}


def register_views(spark: SparkSession, base_dir: str) -> None:
    """Register the base tables and the four views as temporary views."""
    t = Tables(spark, base_dir)
    for table in ("department", "doctor", "patient", "appointment", "bill"):
        getattr(t, table).createOrReplaceTempView(table)
    for name, (table, build) in VIEWS.items():
        build(spark.table(table)).createOrReplaceTempView(name)


def view_patient_doctors(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_doctors(Tables(spark, base_dir).patient)


def view_upcoming_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    return upcoming_appointments(Tables(spark, base_dir).appointment)


def view_unpaid_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpaid_bills(Tables(spark, base_dir).bill)


def view_patient_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_history(Tables(spark, base_dir).appointment)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
VIEW_PATIENT_DOCTORS_SQL = """
SELECT patient_id, patient_fname || ' ' || patient_lname AS patient_name,
       doctor_id, er_number
FROM patient
"""

VIEW_UPCOMING_APPOINTMENTS_SQL = """
SELECT app_id, app_date, app_time, visit_reason, patient_id, doctor_id, status
FROM appointment WHERE status = 'Scheduled'
"""

VIEW_UNPAID_BILLS_SQL = """
SELECT bill_id, bill_amt, tax, discount, pay_status, app_id
FROM bill WHERE pay_status = 'Pending'
"""

VIEW_PATIENT_HISTORY_SQL = """
SELECT patient_id, app_id, app_date, visit_reason, status
FROM appointment WHERE status = 'Completed'
"""
