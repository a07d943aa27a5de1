"""Loads that store the good rows of a batch and set the others aside.

The batch loads in ``ingest`` refuse a whole batch for one bad row. These jobs
apply the same defaults and rules row by row: a row that breaks a rule is
written to a table of refused rows, with the rule, and all others are stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.coerce import coerce
from clinicflow.functions.time import month_start, utc_date
from clinicflow.operators import integrity as ck
from clinicflow.operators.current import latest_per_key, version_order
from clinicflow.operators.sequence import fill_missing_keys, number_rows
from clinicflow.plans.ingest import default_as_of, fill_fields, value_checks
from clinicflow.session import materialize, run_folder, side_by_side
from clinicflow.sources.buckets import BucketTable
from clinicflow.sources.delimited import read_delimited
from clinicflow.sources.keys import reserve_keys
from clinicflow.sources.schema import (APPOINTMENT, BILL, CHILDREN, DEPARTMENT, DOCTOR, LOAD_ORDER, PATIENT,
                                       TableSpec)
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables


def screened(rows: DataFrame, table: TableSpec, as_of: Column | None = None) -> DataFrame:
    """Filled rows with ``rule``: "value" where a row breaks a rule by itself, else null.

    ``_order`` sorts the rows by arrival, then by all columns as delivered. It repeats the
    whole row, so drop it before rows are written or shuffled that don't need it.
    """
    filled = fill_fields(rows.withColumn("_order", version_order(table.columns, "", "entered_at", newest=False)),
                         table, as_of)
    broken = F.lit(False)
    for _, violated, _ in value_checks(table):
        broken = broken | F.coalesce(violated, F.lit(False))
    return filled.withColumn("rule", F.when(broken, "value")).drop("_raw_time")


def refuse(rows: DataFrame, column: str, keys: DataFrame, rule: str, known: bool) -> DataFrame:
    """Mark rows, good so far, whose non-null ``column`` is (``known``) or isn't in ``keys``.

    The distinct values are compared with ``keys`` (one column) first, and only the bad
    ones are written down and joined to the rows. They are few as a rule, so that the rows
    needn't be shuffled; if they are many, a hot value on the side of the rows can be split.
    """
    keys = keys.select(F.col(keys.columns[0]).alias("_key")).filter("_key IS NOT NULL")
    used = rows.select(F.col(column).alias("_bad")).filter("_bad IS NOT NULL").distinct()
    # an outer join, since a semi or anti join would be moved below the distinct
    bad = materialize(used.join(keys, F.col("_bad") == F.col("_key"), "left")
                      .filter(F.col("_key").isNotNull() == F.lit(known)).select("_bad").distinct(), "refused_values")
    return (rows.join(bad, F.col(column) == F.col("_bad"), "left")
            .withColumn("rule", F.coalesce("rule", F.when(F.col("_bad").isNotNull(), rule))).drop("_bad"))


def refuse_repeats(rows: DataFrame, column: str, rule: str) -> DataFrame:
    """Of the good rows that share a non-null ``column``, mark all but the first.

    Rows are put in order only where a value repeats. ``_row`` tells identical rows
    apart; writing the rows fixes it.
    """
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "before_repeats")
    good = rows.filter(F.col("rule").isNull() & F.col(column).isNotNull())
    repeated = materialize(good.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
                           .filter("_n > 1").select("_value"), "repeated_values")
    sharing = materialize(good.join(repeated, F.col(column) == F.col("_value"), "left_semi")
                          .select(F.col(column).alias("_value"), "_order", "_row"), "repeats")
    first = sharing.groupBy("_value").agg(F.min(F.struct("_order", "_row")).alias("_m")).select("_m._row")
    later = materialize(sharing.select("_row").join(first, "_row", "left_anti")
                        .withColumnRenamed("_row", "_later"), "later_rows")
    return (rows.join(later, F.col("_row") == F.col("_later"), "left")
            .withColumn("rule", F.coalesce("rule", F.when(F.col("_later").isNotNull(), rule)))
            .drop("_later", "_row"))


# -- five consistent tables --------------------------------------------------------------

def unused_key(tables: Tables, table: TableSpec) -> int:
    """A number above every key of ``table`` and every reference to one."""
    uses = [(table.name, table.key), *CHILDREN[table.name]]
    tops = ck.union_all([getattr(tables, name).agg(F.max(column).alias("top")) for name, column in uses])
    return max(tops.agg(F.max("top")).first()[0] or 0, table.sequence_start - 1) + 1


def load_clean_clinic(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Store five tables in ``root`` that keep all rules; returns the refused rows.

    Each table takes the current row of every key and the distinct rows without
    one, which get unused keys. A row is refused for a value that breaks a rule,
    for a reference to a row that was not stored, or (doctors) for a licence
    number that an earlier row holds. Parents go first, so a refused doctor also
    refuses the rows that name it. Without ``as_of``, defaults count from the
    day after the last arrival.
    """
    tables = Tables(spark, base_dir)
    store = TableStore(spark, root or run_folder(spark, "clean_clinic"))
    refused = []
    for table in LOAD_ORDER:
        batch = getattr(tables, table.name)
        rows = materialize(latest_per_key(batch, table.key).unionByName(
            batch.filter(F.col(table.key).isNull()).distinct()), f"{table.name}_candidates")
        day = F.lit(as_of).cast("date") if as_of is not None else default_as_of(batch)
        rows = screened(rows, table, day)
        for column, (parent, key) in table.references.items():
            stored = spark.read.parquet(*store.current_paths(parent))
            rows = refuse(rows, column, stored.select(key), "reference", known=False)
        if table.name == "doctor":
            rows = refuse_repeats(rows, "doctor_num", "doctor_num")
        rows = materialize(rows.select(*table.columns, "rule"), f"{table.name}_checked")
        good = rows.filter("rule IS NULL").select(*table.columns)
        store.replace(table.name, fill_missing_keys(good, table.key, unused_key(tables, table)))
        bad = rows.filter("rule IS NOT NULL")
        store.replace(f"{table.name}_refused", bad.select(*table.columns, "rule"))
        refused.append(bad.select(F.lit(table.name).alias("table_name"),
                                  F.col(table.key).alias("row_key"), "entered_at", "rule"))
    return ck.union_all(refused)


# -- appointments, month after month -----------------------------------------------------

LOADS_SCHEMA = T.StructType([T.StructField("load", T.StringType()),
                             T.StructField("through", T.DateType()),
                             T.StructField("next_key", T.LongType())])


def append_monthly_appointments(spark: SparkSession, base_dir: str, start: int | None = None,
                                through: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Append the months of appointments that ``root`` lacks; returns all rows stored there.

    A row belongs to the month (UTC) in which it arrived. Its defaults count from
    the first day of the next month. Refused are rows that break a rule of the
    appointment table and rows whose key an earlier good row holds. Good rows
    without a key take the next numbers in order of arrival, from ``start`` (one
    above the largest key, if not given) at the first load. Later loads go on from
    there, or above keys that have been delivered since.

    All months up to ``through`` are loaded at once, with the same rows as one
    by one: the first good row of a key also lies in its first month. A load
    counts once its line in ``loads`` is written, so one that stopped is simply
    repeated. Months already loaded are not read again.
    """
    tables, root = Tables(spark, base_dir), root or run_folder(spark, "monthly_appointments")
    store = TableStore(spark, root)
    loads = store.read("loads", LOADS_SCHEMA).sort("through").collect()  # one line per load
    feed = tables.appointment.withColumn("month", month_start(utc_date("entered_at")))
    unused = (tables.appointment.agg(F.max("app_id")).first()[0] or 0) + 1
    if loads:
        feed = feed.filter(F.col("month") > loads[-1].through)
        next_key = max(loads[-1].next_key, unused)
    else:
        next_key = start or unused
    if through:
        feed = feed.filter(F.col("month") <= F.lit(through))
    last = feed.agg(F.max("month")).first()[0]
    if last:
        rows = screened(feed, APPOINTMENT, F.add_months("month", 1))
        for column, (parent, key) in APPOINTMENT.references.items():
            rows = refuse(rows, column, getattr(tables, parent).select(key).distinct(), "reference",
                          known=False)
        if loads:
            rows = refuse(rows, "app_id", _monthly_rows(spark, root, loads).select("app_id"),
                          "key_repeated", known=True)
        rows = refuse_repeats(rows, "app_id", "key_repeated")
        # only rows that get a key have to be in order from here on
        rows = materialize(rows.withColumn("_order", F.when(F.col("app_id").isNull(), F.col("_order"))),
                           "monthly_checked")
        good = rows.filter("rule IS NULL")
        keyless = good.filter("app_id IS NULL").drop("app_id")
        numbered = number_rows(keyless, ["_order"], next_key, "app_id")
        load, columns = uuid.uuid4().hex, ["month", *APPOINTMENT.stored_columns]
        good.filter("app_id IS NOT NULL").select(columns).unionByName(numbered.select(columns)) \
            .write.parquet(f"{root}/rows/{load}")
        rows.filter("rule IS NOT NULL").select(*columns, "entered_at", "rule") \
            .write.parquet(f"{root}/refused/{load}")
        line = (load, last, next_key + keyless.count())
        store.append("loads", spark.createDataFrame([line], LOADS_SCHEMA))
        loads.append(T.Row(*LOADS_SCHEMA.names)(*line))
    return _monthly_rows(spark, root, loads)


def _monthly_rows(spark: SparkSession, root: str, loads: list[T.Row]) -> DataFrame:
    fields = [f for f in APPOINTMENT.schema.fields if f.name != "entered_at"]
    schema = T.StructType([T.StructField("month", T.DateType()), *fields])
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/rows/{line.load}" for line in loads])


# -- several loads at once ---------------------------------------------------------------

def load_part(rows: DataFrame, root: str, number: int, start: int) -> None:
    """Append ``rows`` to the appointment table below ``root`` as load ``number``.

    Any loads may run at the same time, also from other sessions. Rows without a key get
    keys that no other load draws, from ``start`` on. A load that stopped is run again with
    its number; one that is stored already changes nothing.
    """
    spark = rows.sparkSession
    table = BucketTable(spark, f"{root}/appointment", APPOINTMENT.schema, "app_id")
    if number in table.loads():
        return
    missing = rows.filter("app_id IS NULL").count()
    first = reserve_keys(spark, f"{root}/next_keys", missing, start) if missing else start
    table.write(number, fill_missing_keys(rows, "app_id", first))


def parallel_appointment_loads(spark: SparkSession, base_dir: str, loads: int = 4, start: int | None = None,
                               root: str | None = None) -> DataFrame:
    """Load all appointments by ``loads`` loads that run at the same time; returns the table.

    Without ``start``, new keys are larger than all given ones.
    """
    rows, root = Tables(spark, base_dir).appointment, root or run_folder(spark, "parallel_loads")
    if start is None:
        start = max(rows.agg(F.max("app_id")).first()[0] or 0, APPOINTMENT.sequence_start - 1) + 1
    desk = F.pmod(F.xxhash64(*APPOINTMENT.columns), F.lit(loads))
    side_by_side(*[lambda n=n: load_part(rows.filter(desk == n), root, n, start) for n in range(loads)])
    return BucketTable(spark, f"{root}/appointment", APPOINTMENT.schema, "app_id").read()


# -- tables delivered as text ------------------------------------------------------------

def import_text(spark: SparkSession, path: str, table: TableSpec, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Import comma-separated files of ``table`` (see ``read_delimited``) into ``store``.

    A value that doesn't fit its column becomes null and the column is named in
    ``bad_columns``. Stores the typed rows, and in ``<table>_unfit`` those with such
    values, as delivered. Returns both.
    """
    raw = read_delimited(spark, path, table.columns)
    typed = {f.name: coerce(F.col(f.name), f.dataType, f.name) for f in table.schema.fields}
    unfit = F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()])
    checked = raw.withColumn("bad_columns", F.sort_array(F.array_compact(unfit)))
    as_delivered = F.when(F.size("bad_columns") > 0, F.struct(*table.columns))
    rows = checked.select(*[value.alias(c) for c, value in typed.items()], "bad_columns",
                          as_delivered.alias("delivered"))
    stored = spark.read.schema(rows.schema).parquet(store.append(table.name, rows))
    bad = stored.filter("delivered IS NOT NULL").select("delivered.*", "bad_columns")
    store.append(f"{table.name}_unfit", bad)
    return stored.drop("delivered"), bad


def import_text_appointments(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Appointments from comma-separated files, in their declared types, with ``bad_columns``."""
    return import_text(spark, path, APPOINTMENT, TableStore(spark, root or run_folder(spark, "text_appointments")))[0]


#: Tables that ``import_text_clinic`` takes.
TEXT_TABLES = (DEPARTMENT, DOCTOR, PATIENT, BILL)


def import_text_clinic(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Import departments, doctors, patients and bills from ``folder``/<table>.

    Returns one row for each value that doesn't fit: table_name, row_key, column_name and
    delivered, the value as it stood.
    """
    store, found = TableStore(spark, root or run_folder(spark, "text_clinic")), []
    for table in TEXT_TABLES:
        unfit = import_text(spark, f"{folder}/{table.name}", table, store)[1]
        value = F.create_map(*[x for c in table.columns for x in (F.lit(c), F.col(c))])
        found.append(unfit.withColumn("column_name", F.explode("bad_columns")).select(
            F.lit(table.name).alias("table_name"), coerce(F.col(table.key), T.LongType()).alias("row_key"),
            "column_name", value[F.col("column_name")].alias("delivered")))
    return ck.union_all(found)
