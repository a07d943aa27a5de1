"""Loading batches into the clinic tables.

A batch is read with the table's declared schema, keyless rows get keys
from the table's sequence, appointment fields get their defaults, text that
is too long only by trailing spaces is cut, and the filled batch is checked
against the table's rules. Violations are always written; the rows are
appended only when there are none (one bad row refuses the whole batch).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.time import utc_date, visit_time
from clinicflow.operators import integrity as ck
from clinicflow.operators.sequence import fill_missing_keys
from clinicflow.session import materialize, run_folder
from clinicflow.sources.keys import reserve_keys
from clinicflow.sources.schema import (APPOINTMENT_DEFAULT_DAYS_AHEAD, APPOINTMENT_DEFAULTS,
                                       LOAD_ORDER, PAYMENT_VALUES, STATUS_VALUES, TableSpec,
                                       spec)
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables

VIOLATIONS_SUFFIX = "_violations"


@dataclass
class IngestResult:
    table: str
    rows: DataFrame
    violations: DataFrame
    input_rows: int
    violation_count: int
    written: bool
    violations_stored: bool = False


def cut_trailing_spaces(col: str, limit: int) -> Column:
    """Cut a value that exceeds ``limit`` only by trailing spaces to the limit."""
    c = F.col(col)
    return F.when((F.length(c) > limit) & (F.length(F.rtrim(c)) <= limit),
                  F.substring(c, 1, limit)).otherwise(c).alias(col)


def default_as_of(batch: DataFrame) -> Column:
    """The day after the batch's last arrival (UTC), as a scalar column."""
    return batch.agg(F.date_add(F.max(utc_date("entered_at")), 1)).scalar()


def fill_appointment_fields(df: DataFrame, as_of: Column) -> DataFrame:
    """Defaults for null fields and visit times normalised to HH:MM:SS.

    A null date becomes ``as_of`` + 7 days; a null time 14:00:00; null
    payment, status and reason their defaults. A time that does not parse
    becomes null (and is reported as a violation).
    """
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in APPOINTMENT_DEFAULTS.items()}
    fills["app_date"] = F.coalesce(F.col("app_date"),
                                   F.date_add(as_of, APPOINTMENT_DEFAULT_DAYS_AHEAD))
    fills["app_time"] = F.when(F.col("app_time").isNull(),
                               F.lit(APPOINTMENT_DEFAULTS["app_time"])
                               ).otherwise(visit_time("app_time"))
    return df.withColumns(fills)


def prepare(batch: DataFrame, table: TableSpec, start: int | None = None,
            as_of: Column | None = None) -> DataFrame:
    """The filled batch: keys, defaults, cut text; all declared columns kept."""
    df = batch.select(*table.columns)
    df = fill_missing_keys(df, table.key, table.sequence_start if start is None else start)
    if table.name == "appointment" and as_of is None:
        as_of = default_as_of(batch)
    return fill_fields(df, table, as_of)


def fill_fields(df: DataFrame, table: TableSpec, as_of: Column | None = None) -> DataFrame:
    """Defaults of appointments (``_raw_time`` keeps the time as given) and cut text."""
    if table.name == "appointment":
        df = df.withColumn("_raw_time", F.col("app_time"))
        df = fill_appointment_fields(df, as_of)
    cuts = [cut_trailing_spaces(c, table.limits[c]) if c in table.limits else F.col(c)
            for c in df.columns]
    return df.select(*cuts)


def value_checks(table: TableSpec) -> list[tuple[str, Column, Column]]:
    """The rules that a filled row of ``table`` can break by itself."""
    limits, checks = dict(table.limits), []
    if table.name == "department":
        checks.append(ck.too_long_check("dept_phone", limits.pop("dept_phone"),
                                        "dept_phone_length"))
    if table.name == "appointment":
        checks += [ck.allowed_values_check("status", STATUS_VALUES, "status_value"),
                   ck.allowed_values_check("payment", PAYMENT_VALUES, "payment_value"),
                   ("time_value", F.col("_raw_time").isNotNull() & F.col("app_time").isNull(),
                    F.col("_raw_time"))]
    return checks + ck.length_checks(limits)


def batch_violations(rows: DataFrame, table: TableSpec,
                     parents: dict[str, DataFrame],
                     earlier: DataFrame | None = None, keys_too: bool = True) -> DataFrame:
    """Rule violations of a filled batch (see ``prepare``).

    ``parents`` maps a reference column to the parent rows it must match.
    ``earlier`` are the rows already loaded: a key or licence number of the
    batch that repeats one of theirs is reported too, counting all holders.
    Repeated keys are left to the caller if ``keys_too`` is false.
    """
    name, key = table.name, table.key
    if not keys_too:
        found = []
    elif earlier is None:
        found = [ck.key_repeated(rows, name, key)]
    else:
        keys = rows.select(key)
        found = [ck.key_repeated(keys.unionByName(earlier.select(key)), name, key)
                 .join(keys.select(F.col(key).alias("row_key")), "row_key", "left_semi")
                 .select(*ck.VIOLATION_COLUMNS)]
    if name == "doctor":
        nums = rows.select("doctor_num")
        if earlier is not None:
            nums = nums.unionByName(earlier.select("doctor_num"))
        found.append(ck.value_repeated(nums, name, "doctor_num", "doctor_num_repeated").join(
            rows.select(F.col("doctor_num").alias("detail")), "detail", "left_semi")
            .select(*ck.VIOLATION_COLUMNS))
    refs = [(rows, name, key, column, parents[column].select(parent_key))
            for column, (parent, parent_key) in table.references.items() if column in parents]
    if refs:
        found.append(ck.dangling_references_many(refs))
    found.append(ck.row_checks(rows, name, key, value_checks(table)))
    return ck.union_all(found)


def check_batch(table: str, batch: DataFrame, parents: dict[str, DataFrame] | None = None,
                start: int | None = None, as_of: dt.date | str | None = None,
                store: TableStore | None = None, violations_mode: str = "append",
                earlier: DataFrame | None = None) -> IngestResult:
    """Fill and check ``batch``; write nothing but (with ``store``) its violations.

    The filled rows are written once to the work folder, so the rows checked
    are exactly the rows a later commit writes. With ``store`` the
    violations go straight to ``<table>_violations`` there (written once,
    then counted; ``violations_mode="replace"`` replaces earlier ones, as a
    full reload does); without it they are kept in the work folder.
    """
    t = spec(table)
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else None
    filled = materialize(prepare(batch, t, start, as_of_col), f"{table}_filled")
    found = batch_violations(filled, t, parents or {}, earlier)
    if store is None:
        violations = materialize(found, f"{table}_violations")
    else:
        write = store.replace if violations_mode == "replace" else store.append
        path = write(table + VIOLATIONS_SUFFIX, found)
        violations = filled.sparkSession.read.schema(found.schema).parquet(path)
    n_bad = violations.count()
    rows = filled.select(*t.stored_columns)
    return IngestResult(table, rows, violations, filled.count(), n_bad, n_bad == 0,
                        violations_stored=store is not None)


def commit_batch(result: IngestResult, store: TableStore, mode: str = "append") -> None:
    """Write a checked batch: violations (unless already stored), rows only when clean.

    With ``mode="replace"`` a clean batch replaces the table and a refused
    one leaves it empty; with ``"append"`` a refused batch changes nothing.
    """
    table = result.table
    if not result.violations_stored:
        store.append(table + VIOLATIONS_SUFFIX, result.violations)
    if mode == "replace":
        if result.written:
            store.replace(table, result.rows)
        else:
            store.truncate(table, result.rows.schema)
    elif result.written:
        store.append(table, result.rows)


def ingest(spark: SparkSession, table: str, batch: DataFrame, store: TableStore,
           parents: dict[str, DataFrame] | None = None, start: int | None = None,
           as_of: dt.date | str | None = None, mode: str = "append") -> IngestResult:
    """Fill and check ``batch``; write it to ``store`` only if it is clean.

    An append is checked against the rows already stored. It draws keys that no other
    load has drawn, not even one that runs at the same time.
    """
    t, earlier = spec(table), None
    start = t.sequence_start if start is None else start
    if mode == "append":
        if store.exists(table):
            earlier = store.read(table, _stored_schema(t))
        drawn = batch.filter(F.col(t.key).isNull()).count()
        if drawn:  # before any row is written, so a stopped load leaves a gap and no repeats
            start = reserve_keys(spark, f"{store.root}/_next_keys/{table}", drawn, start)
    result = check_batch(table, batch, parents, start, as_of, store=store, earlier=earlier)
    commit_batch(result, store, mode)
    return result


def _parents_from(tables: Tables, table: TableSpec) -> dict[str, DataFrame]:
    return {col: getattr(tables, parent) for col, (parent, _) in table.references.items()}


def _ingest_job(spark: SparkSession, base_dir: str, table: str,
                start: int | None = None, as_of=None, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    store = TableStore(spark, root or run_folder(spark, f"ingest_{table}"))
    result = ingest(spark, table, getattr(t, table), store,
                    _parents_from(t, spec(table)), start, as_of)
    return result.rows


def ingest_departments(spark: SparkSession, base_dir: str, start: int = 101,
        root: str | None = None) -> DataFrame:
    """Load the department batch; returns the filled rows."""
    return _ingest_job(spark, base_dir, "department", start, root=root)


def ingest_doctors(spark: SparkSession, base_dir: str, start: int = 1,
        root: str | None = None) -> DataFrame:
    """Load the doctor batch against the departments; returns the filled rows."""
    return _ingest_job(spark, base_dir, "doctor", start, root=root)


def ingest_patients(spark: SparkSession, base_dir: str, start: int = 1001,
        root: str | None = None) -> DataFrame:
    """Load the patient batch against the doctors; returns the filled rows."""
    return _ingest_job(spark, base_dir, "patient", start, root=root)


def ingest_appointments(spark: SparkSession, base_dir: str, start: int = 11,
                        as_of: dt.date | str | None = None,
                        root: str | None = None) -> DataFrame:
    """Load the appointment batch against patients and doctors.

    Without ``as_of`` the defaults are taken as of the day after the batch's
    last arrival.
    """
    return _ingest_job(spark, base_dir, "appointment", start, as_of, root)


def ingest_bills(spark: SparkSession, base_dir: str, start: int = 11,
        root: str | None = None) -> DataFrame:
    """Load the bill batch against the appointments; returns the filled rows."""
    return _ingest_job(spark, base_dir, "bill", start, root=root)


def ingest_violations(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Violations a batch of ``table`` would raise, without writing anything."""
    t = Tables(spark, base_dir)
    ts = spec(table)
    filled = prepare(getattr(t, table), ts)
    return batch_violations(filled, ts, _parents_from(t, ts))


def load_violations(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The violations that the five batch loads write into ``root``, in one list."""
    t = Tables(spark, base_dir)
    store = TableStore(spark, root or run_folder(spark, "load_violations"))
    return ck.union_all([
        ingest(spark, s.name, getattr(t, s.name), store, _parents_from(t, s)).violations
        for s in LOAD_ORDER])


SUMMARY_DDL = "table_name string, input_rows bigint, violations bigint, written boolean"


def reload_tables(spark: SparkSession, batches: Tables, root: str,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild all five tables in ``root`` from their batches, parents first.

    Each table is loaded after its parents and checked against them as just
    reloaded, so children can refer to keys the parents were given from
    their sequences, and a refused (empty) parent leaves its children's
    references unmatched. A clean table replaces the stored one; a refused
    one is left empty. Each reload writes a new summary for every table. A
    table that is a summary ahead was finished by a reload that stopped
    before the others, so the next call skips it and goes on from there.
    """
    store = TableStore(spark, root)
    done = {table.name: store.generation(f"_summary_{table.name}") for table in LOAD_ORDER}
    for table in LOAD_ORDER:
        if done[table.name] > min(done.values()):
            continue
        parents = {col: store.read(parent, _stored_schema(spec(parent)))
                   for col, (parent, _) in table.references.items()}
        result = check_batch(table.name, getattr(batches, table.name), parents, as_of=as_of,
                             store=store, violations_mode="replace")
        commit_batch(result, store, mode="replace")
        row = [(table.name, result.input_rows, result.violation_count, result.written)]
        store.replace(f"_summary_{table.name}", spark.createDataFrame(row, SUMMARY_DDL))
    frames = [store.read(f"_summary_{t.name}", spark.createDataFrame([], SUMMARY_DDL).schema)
              for t in LOAD_ORDER]
    return ck.union_all(frames)


def _stored_schema(table: TableSpec) -> T.StructType:
    return T.StructType([f for f in table.schema.fields if f.name != "entered_at"])


def reload_all_tables(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Reload the five tables from the batches in ``base_dir`` into ``root`` (or a fresh folder)."""
    return reload_tables(spark, Tables(spark, base_dir), root or run_folder(spark, "reload"), as_of)


# Reference SQL (DuckDB) for the filled rows of each batch, used by the tests.
_VALID_TIME = """(
  (regexp_full_match(trim(app_time), '[0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2}')
   AND TRY_CAST(split_part(trim(app_time), ':', 1) AS INTEGER) <= 23
   AND TRY_CAST(split_part(trim(app_time), ':', 2) AS INTEGER) <= 59
   AND coalesce(TRY_CAST(split_part(trim(app_time), ':', 3) AS INTEGER), 0) <= 59)
  OR trim(app_time) IN ('24:00', '24:00:00'))"""

_NORMAL_TIME = """CASE WHEN trim(app_time) IN ('24:00', '24:00:00') THEN '24:00:00'
  WHEN {valid} THEN lpad(split_part(trim(app_time), ':', 1), 2, '0') || ':'
       || split_part(trim(app_time), ':', 2) || ':'
       || coalesce(nullif(split_part(trim(app_time), ':', 3), ''), '00') END""".format(
    valid=_VALID_TIME)


def filled_batch_sql(table: str, start: int | None = None) -> str:
    """DuckDB SQL giving the filled rows of ``table``'s batch."""
    t = spec(table)
    start = t.sequence_start if start is None else start
    others = [c for c in t.columns if c not in (t.key, "entered_at")]
    order = ", ".join(["entered_at ASC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in others])
    exprs = {c: c for c in t.stored_columns}
    if table == "appointment":
        as_of = ("(SELECT max(CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) + 1 "
                 "FROM appointment)")
        exprs["app_date"] = f"coalesce(app_date, CAST({as_of} + 7 AS DATE))"
        exprs["app_time"] = f"CASE WHEN app_time IS NULL THEN '14:00:00' ELSE {_NORMAL_TIME} END"
        for c, v in APPOINTMENT_DEFAULTS.items():
            if c != "app_time":
                exprs[c] = f"coalesce({c}, '{v}')"
    for c, n in t.limits.items():
        e = exprs[c]
        exprs[c] = (f"CASE WHEN length({e}) > {n} AND length(rtrim({e})) <= {n} "
                    f"THEN substr({e}, 1, {n}) ELSE {e} END")
    select = ", ".join(f"{e} AS {c}" for c, e in exprs.items())
    return f"""
WITH k AS (SELECT * FROM {table} WHERE {t.key} IS NOT NULL),
n AS (SELECT * REPLACE ({start} - 1 + row_number() OVER (ORDER BY {order}) AS {t.key})
      FROM {table} WHERE {t.key} IS NULL),
u AS (SELECT * FROM k UNION ALL SELECT * FROM n)
SELECT {select} FROM u
"""


INGEST_DEPARTMENTS_SQL = filled_batch_sql("department")
INGEST_DOCTORS_SQL = filled_batch_sql("doctor")
INGEST_PATIENTS_SQL = filled_batch_sql("patient")
INGEST_APPOINTMENTS_SQL = filled_batch_sql("appointment")
INGEST_BILLS_SQL = filled_batch_sql("bill")
