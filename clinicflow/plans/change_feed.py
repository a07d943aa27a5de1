"""The change feed: updates and deletes requested against the tables.

Requests arrive late, twice, or out of order. Each ``change_id`` counts
once; for every row key and column the request with the latest
``requested_at`` (ties to the larger ``change_id``) wins, and if the
winning value does not fit the column the old value stays. A delete removes
every row with the key unless child rows still reference it.

The merge is a set of joins and aggregates: winners are chosen by a
grouped ``max`` (map-side combined), pivoted to one row per key, and joined
to the table once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.coerce import coerce
from clinicflow.operators import integrity as ck
from clinicflow.operators.current import latest_per_key
from clinicflow.plans.common import CUR_DOCTOR
from clinicflow.session import materialize, run_folder
from clinicflow.sources.schema import CHILDREN, PAYMENT_VALUES, STATUS_VALUES, spec
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables

FEED_TABLES = ("appointment", "bill", "doctor", "patient")
REFUSAL_DDL = "change_id bigint, target_table string, target_id bigint, reason string"

# Values a column may take when set through the feed, beyond its type.
ALLOWED_VALUES = {("appointment", "status"): STATUS_VALUES,
                  ("appointment", "payment"): PAYMENT_VALUES}


def normalized_requests(change_request: DataFrame) -> DataFrame:
    """One row per change_id, with table and action trimmed and lower-cased."""
    return (change_request.dropDuplicates(["change_id"])
            .withColumn("target_table", F.lower(F.trim("target_table")))
            .withColumn("action", F.lower(F.trim("action"))))


def updatable_columns(table: str) -> list[str]:
    t = spec(table)
    return [c for c in t.stored_columns if c != t.key]


def parse_value(text: Column, data_type: T.DataType) -> Column:
    """``text`` as ``data_type``; null when it does not fit.

    Dates must be yyyy-MM-dd, whole numbers digits only; amounts are rounded.
    """
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                      F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(data_type, T.LongType):
        return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))
    if isinstance(data_type, T.DecimalType):
        return coerce(text, data_type)
    return text


def fits(table: str, column: Column, text: Column) -> Column:
    """Whether ``text`` can be the value of the column of ``table`` named in ``column``."""
    out = F.lit(False)
    for c in updatable_columns(table):
        value = parse_value(text, spec(table).schema[c].dataType)
        good = value.isNotNull()
        if (table, c) in ALLOWED_VALUES:
            good &= value.isin(*ALLOWED_VALUES[(table, c)])
        out = F.when(column == c, good).otherwise(out)
    return out


def referenced_keys(tables: Tables, table: str) -> DataFrame | None:
    """Keys of ``table`` that some child row still references."""
    kids = CHILDREN[table]
    if not kids:
        return None
    frames = [getattr(tables, child).select(F.col(col).alias("ref")).filter(F.col("ref").isNotNull())
              for child, col in kids]
    return ck.union_all(frames).distinct()


def merge_requests(rows: DataFrame, table: str, requests: DataFrame,
                   referenced: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Apply normalised ``requests`` for ``table`` to ``rows``.

    Returns the resulting rows and the refused requests with their reason. Of the keys in
    ``rows`` and ``referenced``, only those that are asked for are kept, so memory follows
    the requests. Rows without a key pass by the joins, which would put them all in one task.
    """
    t = spec(table)
    key = t.key
    req = requests.filter(F.col("target_table") == table)
    keys = rows.select(F.col(key).alias("target_id")).join(
        req.select("target_id").distinct(), "target_id", "left_semi")
    refusals = []

    deletes = req.filter(F.col("action") == "delete").select("change_id", "target_id")
    if referenced is not None:
        referenced = referenced.select("ref").join(
            deletes.select(F.col("target_id").alias("ref")).distinct(), "ref", "left_semi")
        blocked = deletes.join(referenced, F.col("target_id") == F.col("ref"), "left_semi")
        refusals.append(blocked.withColumn("reason", F.lit("referenced by child rows")))
        deletes = deletes.join(referenced, F.col("target_id") == F.col("ref"), "left_anti")

    updates = req.filter(F.col("action") == "update")
    columns = updatable_columns(table)
    refusals.append(updates.filter(~F.coalesce(F.col("column_name").isin(*columns), F.lit(False)))
                    .select("change_id", "target_id", F.lit("unknown column").alias("reason")))
    winners = (updates.filter(F.col("column_name").isin(*columns))
               .groupBy("target_id", "column_name")
               .agg(F.max(F.struct("requested_at", "change_id", "new_value")).alias("w"))
               .select("target_id", "column_name", "w.change_id", "w.new_value"))
    winners = winners.withColumn("ok", F.col("new_value").isNull()
                                 | fits(table, F.col("column_name"), F.col("new_value")))
    refusals.append(winners.filter(~F.col("ok"))
                    .select("change_id", "target_id", F.lit("invalid value").alias("reason")))
    refusals.append(req.join(keys, "target_id", "left_anti")
                    .select("change_id", "target_id", F.lit("no such row").alias("reason")))

    accepted = winners.filter("ok")
    pivot = accepted.groupBy("target_id").agg(*[
        F.max(F.when(F.col("column_name") == c,
                     F.struct(F.lit(True).alias("set"), F.col("new_value").alias("v"))))
        .alias(f"_set_{c}") for c in columns])
    # both sides have at most one row for each requested key
    removed = deletes.select("target_id").distinct()
    keyed = rows.filter(F.col(key).isNotNull())
    kept = keyed.join(removed, F.col(key) == F.col("target_id"), "left_anti")
    merged = kept.join(pivot, F.col(key) == F.col("target_id"), "left")
    out = merged.select(*[
        F.when(F.col(f"_set_{c}.set"), parse_value(F.col(f"_set_{c}.v"),
                                                   t.schema[c].dataType))
        .otherwise(F.col(c)).cast(t.schema[c].dataType).alias(c)
        if c in columns else F.col(c) for c in rows.columns]).unionByName(rows.filter(F.col(key).isNull()))
    refused = ck.union_all(refusals).select(
        "change_id", F.lit(table).alias("target_table"), "target_id", "reason")
    return out, refused


def apply_change_feed(spark: SparkSession, tables: Tables, store: TableStore) -> dict[str, DataFrame]:
    """Merge the whole feed into the four changeable tables and write them.

    Every run recomputes from the stored base tables and the full feed, so a
    rerun after a stop writes the same tables: no request is applied twice.
    """
    requests = materialize(normalized_requests(tables.change_request), "requests")

    def merge_and_write(table: str):
        rows, refused = merge_requests(getattr(tables, table), table, requests,
                                       referenced_keys(tables, table))
        store.replace(table, rows)
        return store.read(table, rows.schema), refused

    # the four tables are independent: their jobs run side by side
    with ThreadPoolExecutor(max_workers=len(FEED_TABLES)) as pool:
        done = dict(zip(FEED_TABLES, pool.map(merge_and_write, FEED_TABLES)))
    store.replace("refused_requests", ck.union_all([done[t][1] for t in FEED_TABLES]))
    return {t: done[t][0] for t in FEED_TABLES}


def apply_change_requests(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The appointment table after merging the change feed.

    All four changed tables replace those in ``root`` (default: a fresh folder).
    """
    store = TableStore(spark, root or run_folder(spark, "apply_change_requests"))
    return apply_change_feed(spark, Tables(spark, base_dir), store)["appointment"]


def refused_change_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that the merge refuses, as stored, with the first reason that applies.

    ``table`` or ``action``: not one that the feed knows. ``column``: an update of
    a column that can't be set. ``referenced``: a delete of a row with children.
    ``value``: the latest update of a row's column sets a value that doesn't fit.
    Requests for rows that don't exist do nothing and aren't listed.
    """
    t = Tables(spark, base_dir)
    known = ck.union_all([getattr(t, name).select(
        F.lit(name).alias("table"), F.col(spec(name).key).alias("target_id")).distinct()
        for name in FEED_TABLES]).withColumn("exists", F.lit(True))
    parents = ck.union_all([referenced_keys(t, name).select(
        F.lit(name).alias("table"), F.col("ref").alias("target_id"))
        for name in FEED_TABLES if CHILDREN[name]]).withColumn("has_children", F.lit(True))
    columns, good = F.lit(False), F.lit(False)
    for name in FEED_TABLES:
        here = F.col("table") == name
        columns |= here & F.col("column_name").isin(*updatable_columns(name))
        good = F.when(here, fits(name, F.col("column_name"), F.col("new_value"))).otherwise(good)
    action = F.lower(F.trim("action"))
    reason = (F.when(~F.col("table").isin(*FEED_TABLES), "table")
              .when(~action.isin("update", "delete"), "action")
              .when(F.col("exists").isNull(), "no row")
              .when((action == "update") & ~F.coalesce(columns, F.lit(False)), "column")
              .when((action == "delete") & F.col("has_children"), "referenced")
              .when(action == "delete", "none"))
    stored = ["change_id", "target_table", "target_id", "action", "column_name", "new_value"]
    judged = materialize(
        t.change_request.dropDuplicates(["change_id"])
        .withColumn("table", F.lower(F.trim("target_table")))
        .join(known, ["table", "target_id"], "left").join(parents, ["table", "target_id"], "left")
        .select("table", "requested_at", *stored, reason.alias("reason")), "judged_requests")
    latest = (judged.filter(F.col("reason").isNull()).groupBy("table", "target_id", "column_name")
              .agg(F.max(F.struct("requested_at", "change_id", "target_table", "action",
                                  "new_value")).alias("last"))
              .select("table", "target_id", "column_name", "last.*")
              .filter(F.col("new_value").isNotNull() & ~good)
              .select(*stored, F.lit("value").alias("reason")))
    refused = judged.filter(F.col("reason").isin("table", "action", "column", "referenced"))
    return refused.select(*stored, "reason").unionByName(latest)


def check_delete_restrict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested deletes of doctors, patients and appointments that other rows still reference.

    Child rows are counted per referenced key first (map-side combined),
    then joined to the delete requests.
    """
    t = Tables(spark, base_dir)
    deletes = normalized_requests(t.change_request).filter(F.col("action") == "delete") \
        .select("change_id", "target_table", "target_id")
    found = []
    for parent in ("doctor", "patient", "appointment"):
        for child, col in CHILDREN[parent]:
            counts = (getattr(t, child).filter(F.col(col).isNotNull()).groupBy(col)
                      .agg(F.count(F.lit(1)).alias("child_rows")))
            found.append(deletes.filter(F.col("target_table") == parent)
                         .join(counts, F.col("target_id") == F.col(col))
                         .select("change_id", "target_table", "target_id",
                                 F.lit(child).alias("child_table"), "child_rows"))
    return ck.union_all(found)


def doctor_specialty_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each doctor's specialty over time, as numbered versions.

    Version 1 is the current doctor row, valid from its arrival; every later
    specialty update in the feed starts a new version.
    """
    t = Tables(spark, base_dir)
    doctors = latest_per_key(t.doctor, "doctor_id").select(
        "doctor_id", "specialty", F.col("entered_at").alias("valid_from"),
        F.lit(0).cast("long").alias("seq"))
    reqs = (normalized_requests(t.change_request)
            .filter((F.col("target_table") == "doctor") & (F.col("action") == "update")
                    & (F.col("column_name") == "specialty")))
    since = doctors.select(F.col("doctor_id").alias("target_id"),
                           F.col("valid_from").alias("since"))
    later = (reqs.join(since, "target_id")
             .filter(F.col("requested_at") > F.col("since"))
             .select(F.col("target_id").alias("doctor_id"), F.col("new_value").alias("specialty"),
                     F.col("requested_at").alias("valid_from"), F.col("change_id").alias("seq")))
    versions = doctors.unionByName(later)
    w = Window.partitionBy("doctor_id").orderBy("valid_from", "seq")
    nxt = F.lead("valid_from").over(w)
    return versions.select("doctor_id", F.row_number().over(w).cast("int").alias("version"),
                           "specialty", "valid_from", nxt.alias("valid_to"),
                           nxt.isNull().alias("is_current"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
_REQUESTS_SQL = """(SELECT DISTINCT ON (change_id) * REPLACE (lower(trim(target_table)) AS target_table,
                                                     lower(trim(action)) AS action)
  FROM change_request)"""


def _fits_sql(table: str, column: str) -> str:
    dtype = spec(table).schema[column].dataType
    if isinstance(dtype, T.DateType):
        fits = ("regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "AND try_strptime(new_value, '%Y-%m-%d') IS NOT NULL")
    elif isinstance(dtype, T.LongType):
        fits = "regexp_full_match(new_value, '-?[0-9]+') AND TRY_CAST(new_value AS BIGINT) IS NOT NULL"
    elif isinstance(dtype, T.DecimalType):
        fits = ("regexp_full_match(new_value, '-?[0-9]+([.][0-9]+)?') "
                "AND TRY_CAST(new_value AS DECIMAL(10,2)) IS NOT NULL")
    else:
        fits = "true"
    allowed = ALLOWED_VALUES.get((table, column))
    if allowed:
        fits += " AND new_value IN (" + ", ".join(f"'{v}'" for v in allowed) + ")"
    return fits


def merged_table_sql(table: str) -> str:
    t = spec(table)
    key = t.key
    cols = updatable_columns(table)
    fits = " ".join(f"WHEN '{c}' THEN {_fits_sql(table, c)}" for c in cols)
    kids = CHILDREN[table]
    blocked = " UNION ".join(f"SELECT {col} FROM {child} WHERE {col} IS NOT NULL"
                             for child, col in kids) or "SELECT NULL WHERE false"
    joins = "\n".join(f"LEFT JOIN ok o_{c} ON o_{c}.target_id = x.{key} AND o_{c}.column_name = '{c}'"
                      for c in cols)
    select = ", ".join(
        f"CASE WHEN o_{c}.target_id IS NOT NULL THEN CAST(o_{c}.new_value AS "
        f"{'DECIMAL(10,2)' if isinstance(t.schema[c].dataType, T.DecimalType) else ('DATE' if isinstance(t.schema[c].dataType, T.DateType) else ('BIGINT' if isinstance(t.schema[c].dataType, T.LongType) else 'VARCHAR'))}) "
        f"ELSE x.{c} END AS {c}" if c in cols else f"x.{c}" for c in t.columns)
    return f"""
WITH r AS (SELECT * FROM {_REQUESTS_SQL} WHERE target_table = '{table}'),
del AS (SELECT DISTINCT target_id FROM r WHERE action = 'delete'
        AND target_id NOT IN ({blocked})),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id, column_name
                                     ORDER BY requested_at DESC, change_id DESC) AS rn
                       FROM r WHERE action = 'update'
                         AND column_name IN ({", ".join(f"'{c}'" for c in cols)}))
        WHERE rn = 1),
ok AS (SELECT * FROM win WHERE new_value IS NULL OR CASE column_name {fits} ELSE false END)
SELECT {select}
FROM {table} x
{joins}
WHERE x.{key} IS NULL OR x.{key} NOT IN (SELECT target_id FROM del)
"""


APPLY_CHANGE_REQUESTS_SQL = merged_table_sql("appointment")

CHECK_DELETE_RESTRICT_SQL = f"""
WITH r AS (SELECT * FROM {_REQUESTS_SQL} WHERE action = 'delete'),
kids AS (SELECT 'doctor' AS parent, 'patient' AS child_table, doctor_id AS ref FROM patient
         UNION ALL SELECT 'doctor', 'appointment', doctor_id FROM appointment
         UNION ALL SELECT 'patient', 'appointment', patient_id FROM appointment
         UNION ALL SELECT 'appointment', 'bill', app_id FROM bill)
SELECT r.change_id, r.target_table, r.target_id, k.child_table, count(*) AS child_rows
FROM r JOIN kids k ON k.parent = r.target_table AND k.ref = r.target_id
GROUP BY 1, 2, 3, 4
"""

DOCTOR_SPECIALTY_HISTORY_SQL = f"""
WITH d AS {CUR_DOCTOR}, r AS {_REQUESTS_SQL},
v AS (SELECT doctor_id, specialty, entered_at AS valid_from, 0 AS seq FROM d
      UNION ALL
      SELECT r.target_id, r.new_value, r.requested_at, r.change_id
      FROM r JOIN d ON r.target_id = d.doctor_id
      WHERE r.target_table = 'doctor' AND r.action = 'update' AND r.column_name = 'specialty'
        AND r.requested_at > d.entered_at)
SELECT doctor_id, CAST(row_number() OVER w AS INTEGER) AS version, specialty, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY doctor_id ORDER BY valid_from, seq)
"""
