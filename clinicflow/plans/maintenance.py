"""Table maintenance: deletes, updates, previews, schema changes, upserts.

Each job reads a table from ``base_dir``, derives the changed rows, and
writes the result as a new version in a ``TableStore`` (by default a fresh
folder below the shared work folder). Previews write nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import changes
from clinicflow.operators import integrity as ck
from clinicflow.plans.common import CUR_APPOINTMENT, CUR_PATIENT, current
from clinicflow.session import materialize, run_folder
from clinicflow.sources.schema import LOAD_ORDER, PAYMENT_VALUES, STATUS_VALUES, spec
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables, read_table


def _store(spark: SparkSession, job: str, out_root: str | None) -> TableStore:
    return TableStore(spark, out_root or run_folder(spark, job))


def delete_where(spark: SparkSession, base_dir: str, table: str = "bill",
                 predicate: str = "bill_amt < 1.00", out_root: str | None = None) -> DataFrame:
    """Delete rows where the SQL ``predicate`` is true; write the rest as a new version.

    Child rows that referenced removed rows are not touched.
    """
    kept = changes.delete_where(read_table(spark, base_dir, table), F.expr(predicate))
    store = _store(spark, "delete_where", out_root)
    store.replace(table, kept)
    return store.read(table, kept.schema)


def updated_table_violations(new: DataFrame, old: DataFrame, table: str, tables: Tables) -> DataFrame:
    """Rules that the whole table would break after an update.

    Those of ``integrity_audit`` for the table itself, and references from its
    child tables to keys that only the old rows had.
    """
    t = spec(table)
    limits, checks = dict(t.limits), [ck.missing_key_check(t.key)]
    found = [ck.key_repeated(new, table, t.key)]
    if table == "doctor":
        found.append(ck.value_repeated(new, table, "doctor_num", "doctor_num_repeated"))
    if table == "department":
        checks.append(ck.too_long_check("dept_phone", limits.pop("dept_phone"), "dept_phone_length"))
    if table == "appointment":
        checks += [ck.allowed_values_check("status", STATUS_VALUES, "status_value"),
                   ck.allowed_values_check("payment", PAYMENT_VALUES, "payment_value"),
                   ck.time_check()]
    found.append(ck.row_checks(new, table, t.key, checks + ck.length_checks(limits)))
    refs = [(new, table, t.key, column, getattr(tables, parent).select(parent_key))
            for column, (parent, parent_key) in t.references.items()]
    gone = old.select(t.key).distinct().join(new.select(t.key).distinct(), t.key, "left_anti")
    for child in LOAD_ORDER:
        for column, (parent, parent_key) in child.references.items():
            if parent == table:
                rows = getattr(tables, child.name)
                lost = rows.join(gone, rows[column] == gone[parent_key], "left_semi")
                refs.append((lost, child.name, child.key, column, new.select(parent_key)))
    if refs:
        found.append(ck.dangling_references_many(refs))
    return ck.union_all(found)


DEFAULT_ASSIGNMENTS = {"doctor_fname": "doctor_lname", "doctor_lname": "doctor_fname"}


def update_where(spark: SparkSession, base_dir: str, table: str = "doctor",
                 predicate: str = "dept_id = 105",
                 assignments: Mapping[str, str] = DEFAULT_ASSIGNMENTS,
                 out_root: str | None = None) -> DataFrame:
    """Set columns (SQL expressions over the old row) where ``predicate`` is true.

    The new version is written only if the whole changed table breaks no rule;
    the violations, if any, are written beside it. Returns the updated rows.
    """
    t = Tables(spark, base_dir)
    old = getattr(t, table)
    pred = F.expr(predicate)
    new = changes.update_where(old, pred, {c: F.expr(e) for c, e in assignments.items()})
    violations = materialize(updated_table_violations(new, old, table, t),
                             "update_violations")
    store = _store(spark, "update_where", out_root)
    store.append(table + "_violations", violations)
    if violations.isEmpty():
        store.replace(table, new)
    return new


def preview_bill_delete(spark: SparkSession, base_dir: str, bill_id: int = 20) -> DataFrame:
    """The bill table before, during and after an undone delete of one bill."""
    bill = read_table(spark, base_dir, "bill")
    return changes.preview(bill, lambda df: changes.delete_where(df, F.col("bill_id") == bill_id))


def preview_doctor_specialty_update(spark: SparkSession, base_dir: str, doctor_id: int = 1,
                                    specialty: str = "Neurology") -> DataFrame:
    """The doctor table before, during and after an undone specialty change."""
    doctor = read_table(spark, base_dir, "doctor")
    return changes.preview(doctor, lambda df: changes.update_where(
        df, F.col("doctor_id") == doctor_id, {"specialty": F.lit(specialty)}))


def schema_add_column(spark: SparkSession, base_dir: str, table: str = "department",
                      column: str = "dept_floor", data_type: str = "string",
                      out_root: str | None = None) -> DataFrame:
    """Add a null column at the end and rewrite the table; a duplicate name is refused."""
    df = read_table(spark, base_dir, table)
    try:
        new = changes.add_column(df, column, data_type)
    except changes.SchemaChangeRefused:
        return df
    store = _store(spark, "schema_add_column", out_root)
    store.replace(table, new)
    return store.read(table, new.schema)


def schema_drop_column(spark: SparkSession, base_dir: str, table: str = "doctor",
                       column: str = "doctor_email", out_root: str | None = None) -> DataFrame:
    """Drop a column if it exists and rewrite the table; otherwise leave it as is."""
    df = read_table(spark, base_dir, table)
    new = changes.drop_column(df, column)
    if new is df:
        return df
    store = _store(spark, "schema_drop_column", out_root)
    store.replace(table, new)
    return store.read(table, new.schema)


def _write_current(spark: SparkSession, base_dir: str, table: str,
                   out_root: str | None) -> DataFrame:
    cur = current(read_table(spark, base_dir, table), table)
    store = _store(spark, f"current_{table}", out_root)
    store.replace(table, cur)
    return store.read(table, cur.schema)


def current_appointments(spark: SparkSession, base_dir: str,
                         out_root: str | None = None) -> DataFrame:
    """Upsert of the appointment feed: latest entered version per key, written."""
    return _write_current(spark, base_dir, "appointment", out_root)


def current_patients(spark: SparkSession, base_dir: str,
                     out_root: str | None = None) -> DataFrame:
    """Upsert of the patient feed: latest entered version per key, written."""
    return _write_current(spark, base_dir, "patient", out_root)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
DELETE_WHERE_SQL = "SELECT * FROM bill WHERE NOT coalesce(bill_amt < 1.00, false)"

UPDATE_WHERE_SQL = """
SELECT doctor_id,
       CASE WHEN coalesce(dept_id = 105, false) THEN doctor_lname ELSE doctor_fname END AS doctor_fname,
       CASE WHEN coalesce(dept_id = 105, false) THEN doctor_fname ELSE doctor_lname END AS doctor_lname,
       specialty, doctor_num, start_date, dept_id, doctor_email, entered_at
FROM doctor
"""

PREVIEW_BILL_DELETE_SQL = """
SELECT 'before' AS phase, * FROM bill
UNION ALL SELECT 'changed', * FROM bill WHERE bill_id IS NULL OR bill_id <> 20
UNION ALL SELECT 'restored', * FROM bill
"""

PREVIEW_DOCTOR_SPECIALTY_UPDATE_SQL = """
SELECT 'before' AS phase, * FROM doctor
UNION ALL SELECT 'changed', * REPLACE (CASE WHEN doctor_id = 1 THEN 'Neurology'
                                            ELSE specialty END AS specialty) FROM doctor
UNION ALL SELECT 'restored', * FROM doctor
"""

SCHEMA_ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS dept_floor FROM department"

SCHEMA_DROP_COLUMN_SQL = "SELECT * EXCLUDE (doctor_email) FROM doctor"

CURRENT_APPOINTMENTS_SQL = "SELECT * FROM " + CUR_APPOINTMENT

CURRENT_PATIENTS_SQL = "SELECT * FROM " + CUR_PATIENT
