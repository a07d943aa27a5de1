"""Current versions of the clinic tables, shared by the reports.

Feeds carry repeated rows and later corrections; "current" means the latest
entered version of each key (see ``operators.current``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinicflow.operators.current import latest_per_key
from clinicflow.session import materialize
from clinicflow.sources.schema import spec
from clinicflow.sources.tables import Tables


def current(df: DataFrame, table: str) -> DataFrame:
    return latest_per_key(df, spec(table).key)


def current_appointments(t: Tables) -> DataFrame:
    return current(t.appointment, "appointment")


def current_patients(t: Tables) -> DataFrame:
    return current(t.patient, "patient")


def current_doctors(t: Tables) -> DataFrame:
    return current(t.doctor, "doctor")


def current_departments(t: Tables) -> DataFrame:
    return current(t.department, "department")


def lookup(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written down, to be joined by key.

    Adaptive execution splits a hot key only where both sides of a join come
    straight from a shuffle. Current rows come from an aggregate on that same
    key, so they'd be joined as they are, and the hot key would stay in one task.
    """
    return materialize(rows, name)


# DuckDB helpers for the reference SQL of the reports: the current version
# of a table as a common table expression.
def current_sql(table: str, key: str, columns: list[str]) -> str:
    others = [c for c in columns if c not in (key, "entered_at")]
    order = ", ".join(["entered_at DESC"] + [f"{c} ASC NULLS LAST" for c in others])
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {table} "
            f"WHERE {key} IS NOT NULL) WHERE rn = 1)")


CUR_APPOINTMENT = current_sql("appointment", "app_id", spec("appointment").columns)
CUR_PATIENT = current_sql("patient", "patient_id", spec("patient").columns)
CUR_DOCTOR = current_sql("doctor", "doctor_id", spec("doctor").columns)
CUR_DEPARTMENT = current_sql("department", "dept_id", spec("department").columns)
