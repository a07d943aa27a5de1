"""Declared schemas of the clinic tables and their rules.

Each table has a fixed column order and types, a key filled from a
sequence, length limits on its text columns, and references to parent
tables. Jobs read every table with these schemas, never by inference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None
    sequence_start: int | None = None
    # text column -> maximum number of characters
    limits: dict[str, int] = field(default_factory=dict)
    # column -> (parent table, parent key)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_columns(self) -> list[str]:
        """Columns a loaded table keeps (the arrival time is batch metadata)."""
        return [c for c in self.columns if c != "entered_at"]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampType()

DEPARTMENT = TableSpec(
    "department",
    _struct(("dept_id", L), ("dept_name", S), ("dept_location", S),
            ("services", S), ("dept_phone", S), ("dept_head", S),
            ("entered_at", TS)),
    key="dept_id", sequence_start=101,
    limits={"dept_name": 100, "dept_location": 100, "services": 255,
            "dept_phone": 15, "dept_head": 100},
)

DOCTOR = TableSpec(
    "doctor",
    _struct(("doctor_id", L), ("doctor_fname", S), ("doctor_lname", S),
            ("specialty", S), ("doctor_num", S), ("start_date", D),
            ("dept_id", L), ("doctor_email", S), ("entered_at", TS)),
    key="doctor_id", sequence_start=1,
    limits={"doctor_fname": 100, "doctor_lname": 100, "specialty": 100,
            "doctor_num": 15, "doctor_email": 100},
    references={"dept_id": ("department", "dept_id")},
)

PATIENT = TableSpec(
    "patient",
    _struct(("patient_id", L), ("patient_fname", S), ("patient_lname", S),
            ("dob", D), ("address", S), ("er_number", S), ("doctor_id", L),
            ("patient_phone", S), ("entered_at", TS)),
    key="patient_id", sequence_start=1001,
    limits={"patient_fname": 100, "patient_lname": 100, "address": 255,
            "er_number": 15, "patient_phone": 15},
    references={"doctor_id": ("doctor", "doctor_id")},
)

APPOINTMENT = TableSpec(
    "appointment",
    _struct(("app_id", L), ("app_date", D), ("app_time", S),
            ("visit_reason", S), ("status", S), ("payment", S),
            ("patient_id", L), ("doctor_id", L), ("entered_at", TS)),
    key="app_id", sequence_start=11,
    limits={"visit_reason": 255, "status": 50, "payment": 50},
    references={"patient_id": ("patient", "patient_id"),
                "doctor_id": ("doctor", "doctor_id")},
)

BILL = TableSpec(
    "bill",
    _struct(("bill_id", L), ("bill_amt", MONEY), ("tax", MONEY),
            ("discount", MONEY), ("pay_status", S), ("pay_method", S),
            ("app_id", L), ("pay_due_date", D), ("entered_at", TS)),
    key="bill_id", sequence_start=11,
    limits={"pay_status": 50, "pay_method": 50},
    references={"app_id": ("appointment", "app_id")},
)

CHANGE_REQUEST = TableSpec(
    "change_request",
    _struct(("change_id", L), ("target_table", S), ("target_id", L),
            ("action", S), ("column_name", S), ("new_value", S),
            ("requested_at", TS)),
    key="change_id",
)

# Parents before children: the order a full reload follows.
LOAD_ORDER = (DEPARTMENT, DOCTOR, PATIENT, APPOINTMENT, BILL)
TABLES = {t.name: t for t in (*LOAD_ORDER, CHANGE_REQUEST)}

# Allowed appointment states (check constraints of the appointment table).
STATUS_VALUES = ("Scheduled", "Completed", "Cancelled")
PAYMENT_VALUES = ("Paid", "Pending", "Unpaid")

# Values an inserted appointment takes when the field arrives empty.
APPOINTMENT_DEFAULTS = {
    "app_time": "14:00:00",
    "payment": "Paid",
    "status": "Scheduled",
    "visit_reason": "Consultation",
}
APPOINTMENT_DEFAULT_DAYS_AHEAD = 7

# Which child columns point at each parent table's key.
CHILDREN = {
    "department": (("doctor", "dept_id"),),
    "doctor": (("patient", "doctor_id"), ("appointment", "doctor_id")),
    "patient": (("appointment", "patient_id"),),
    "appointment": (("bill", "app_id"),),
    "bill": (),
}


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name.strip().lower()]
    except KeyError as exc:
        raise ValueError(f"unknown table {name!r}") from exc
