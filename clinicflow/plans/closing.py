"""Closing the books: bills for visits that have none, and an archive of what is settled."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.text import normalized_words
from clinicflow.operators.sequence import number_rows
from clinicflow.plans.common import CUR_APPOINTMENT, current, current_appointments, lookup
from clinicflow.session import run_folder
from clinicflow.sources.schema import BILL, MONEY, spec
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables

ARCHIVED = ("appointment", "bill")
TAX_RATE = Decimal("0.05")
_STATE = "working string, archives array<string>"


class VisitArchive:
    """Working tables and archive of appointments and bills below one folder.

    A move writes new working tables and one more part of the archive, and takes effect
    when the list that names them is replaced. Until then readers see the state before it,
    so a move that stops half-way changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.store = spark, root, TableStore(spark, root)

    def state(self) -> tuple[str | None, list[str]]:
        """Folder of the working tables (none before the first move) and those of the archive."""
        if not self.store.exists("state"):
            return None, []
        row = self.spark.read.parquet(*self.store.current_paths("state")).first()
        return row["working"], row["archives"]

    def read(self, table: str, archived: bool = False) -> DataFrame:
        """What is left of ``table``, or what has moved from it, after at least one move."""
        working, archives = self.state()
        return self.spark.read.schema(spec(table).schema).parquet(
            *[self._place(folder, table) for folder in (archives if archived else [working])])

    @staticmethod
    def _place(folder: str, table: str) -> str:
        """Folder of a table's rows; older moves have one folder for all tables."""
        return folder.replace("{table}", table) if "{table}" in folder else f"{folder}/{table}"

    def move(self, rows: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
        """Archive those of ``rows`` whose app_id is in ``keys``; the moved rows."""
        run = f"{self.root}/move-{uuid.uuid4().hex}"
        working, archive = [f"{run}/{{table}}/archived={x}" for x in ("false", "true")]
        keys = keys.select(F.col("app_id").alias("_moved")).distinct()
        for table, df in rows.items():
            # one join tells both parts; rows without a visit stay and needn't meet in one task
            marked = df.filter("app_id IS NOT NULL").join(keys, F.col("app_id") == F.col("_moved"), "left") \
                .select(*df.columns, F.col("_moved").isNotNull().alias("archived"))
            marked.unionByName(df.filter("app_id IS NULL").withColumn("archived", F.lit(False))) \
                .write.partitionBy("archived").parquet(f"{run}/{table}")
            for folder in (working, archive):  # one without rows wasn't written
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._place(folder, table))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
        state = [(working, [*self.state()[1], archive])]
        self.store.replace("state", self.spark.createDataFrame(state, _STATE).coalesce(1))
        return {table: self.spark.read.schema(df.schema).parquet(self._place(archive, table))
                for table, df in rows.items()}


def archive_closed_visits(spark: SparkSession, base_dir: str, before: dt.date = dt.date(2025, 1, 1),
                          root: str | None = None) -> DataFrame:
    """Move visits that ended before a date, and their bills, to an archive; the moved rows.

    A visit is closed if it was completed or cancelled and all its bills are paid. ``root``
    (default: a fresh folder) holds a ``VisitArchive``. Once it has working tables, they
    are taken instead of those in ``base_dir``, so a second run moves only what has closed since.
    """
    archive = VisitArchive(spark, root or run_folder(spark, "archive_closed_visits"))
    given = Tables(spark, base_dir)
    rows = {table: archive.read(table) if archive.state()[0] else getattr(given, table) for table in ARCHIVED}
    unpaid = rows["bill"].filter(~F.col("pay_status").eqNullSafe("Paid")).select("app_id").distinct()
    # columns after the status can't change which date and status are current
    dated = rows["appointment"].select("app_id", "app_date", "app_time", "visit_reason", "status", "entered_at")
    closed = lookup(current(dated, "appointment")
                    .filter((F.col("app_date") < F.lit(before)) & F.col("status").isin("Completed", "Cancelled"))
                    .join(unpaid, "app_id", "left_anti").select("app_id"), "closed_visits")
    moved = archive.move(rows, closed)
    bill_id = {"appointment": F.lit(None).cast("long"), "bill": F.col("bill_id")}
    visits, bills = [moved[table].select(F.lit(table).alias("table_name"), "app_id",
                                         bill_id[table].alias("bill_id"), "entered_at") for table in ARCHIVED]
    return visits.unionByName(bills)


def _average(total: Column, n: Column) -> Column:
    """Rounded half up to cents; 24 digits leave the quotient enough places to be exact before."""
    return F.round(total.cast("decimal(24,2)") / n, 2).cast(MONEY)


def generate_missing_bills(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A bill for every completed visit without one, at the average price for its reason.

    Reasons that differ in case, spacing or Unicode form are the same; they are compared once
    per spelling. Visits without a reason that was ever billed get the average of all bills.
    The bills are appended to the table ``bill`` in ``root`` (default: a fresh folder), which
    starts as a copy of the given one. Another run in the same folder finds nothing to bill.
    """
    t, table = Tables(spark, base_dir), "bill"
    store = TableStore(spark, root or run_folder(spark, "generate_missing_bills"))
    if not store.exists(table):
        store.replace(table, t.bill)
    bills = store.read(table, BILL.schema)
    visits = lookup(current_appointments(t).select("app_id", "visit_reason", "status"), "visit_reasons")
    per_visit = bills.groupBy("app_id").agg(F.sum("bill_amt").alias("total"), F.count("bill_amt").alias("n"))
    spellings = lookup(visits.join(per_visit, "app_id", "left").groupBy("visit_reason")
                       .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                       .select("visit_reason", normalized_words("visit_reason").alias("reason"), "total", "n"),
                       "reason_spellings")
    prices = spellings.filter("reason != ''").groupBy("reason").agg(
        _average(F.sum("total"), F.sum("n")).alias("price"))
    priced = spellings.join(prices, "reason").select("visit_reason", "price")
    every = bills.agg(F.max("bill_id"), _average(F.sum("bill_amt"), F.count("bill_amt"))).first()

    billed = bills.select("app_id").filter(F.col("app_id").isNotNull()).distinct()
    missing = (visits.filter("status = 'Completed'").join(billed, "app_id", "left_anti")
               .join(priced, "visit_reason", "left")
               .select("app_id", F.coalesce("price", F.lit(every[1]).cast(MONEY)).alias("bill_amt")))
    start = BILL.sequence_start if every[0] is None else every[0] + 1
    values = {"tax": F.round(F.col("bill_amt") * F.lit(TAX_RATE), 2), "discount": F.lit(0),
              "pay_status": F.lit("Pending"), "pay_method": F.lit(None), "pay_due_date": F.lit(None),
              "entered_at": F.current_timestamp()}
    new = number_rows(missing, ["app_id"], start, "bill_id").withColumns(values)
    added = store.append(table, new.select(*[F.col(f.name).cast(f.dataType) for f in BILL.schema]))
    return spark.read.schema(BILL.schema).parquet(added).select(BILL.stored_columns)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
ARCHIVE_CLOSED_VISITS_SQL = f"""
WITH closed AS (SELECT app_id FROM {CUR_APPOINTMENT} a
                WHERE app_date < DATE '2025-01-01' AND status IN ('Completed', 'Cancelled')
                  AND NOT EXISTS (SELECT 1 FROM bill b WHERE b.app_id = a.app_id
                                  AND pay_status IS DISTINCT FROM 'Paid'))
SELECT 'appointment' AS table_name, app_id, CAST(NULL AS BIGINT) AS bill_id, entered_at
FROM appointment SEMI JOIN closed USING (app_id)
UNION ALL
SELECT 'bill', app_id, bill_id, entered_at FROM bill SEMI JOIN closed USING (app_id)
"""

_CENTS = "CAST((2 * {0} + {1}) // (2 * {1}) AS BIGINT)"  # for amounts that aren't negative

GENERATE_MISSING_BILLS_SQL = rf"""
WITH a AS (SELECT *, nullif(lower(trim(regexp_replace(nfc_normalize(visit_reason), '\s+', ' ', 'g'))), '') AS reason
           FROM {CUR_APPOINTMENT} x),
b AS (SELECT app_id, CAST(bill_amt * 100 AS BIGINT) AS cents FROM bill WHERE bill_amt IS NOT NULL),
prices AS (SELECT reason, {_CENTS.format("sum(cents)", "count(*)")} AS price
           FROM b JOIN a USING (app_id) WHERE reason IS NOT NULL GROUP BY reason),
new AS (SELECT app_id, coalesce(price, (SELECT {_CENTS.format("sum(cents)", "count(*)")} FROM b)) AS cents
        FROM a LEFT JOIN prices USING (reason)
        WHERE status = 'Completed' AND app_id NOT IN (SELECT app_id FROM bill WHERE app_id IS NOT NULL))
SELECT coalesce((SELECT max(bill_id) FROM bill), 10) + row_number() OVER (ORDER BY app_id) AS bill_id,
       CAST(CAST(cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS bill_amt,
       CAST(CAST((cents + 10) // 20 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS tax,
       CAST(0 AS DECIMAL(10,2)) AS discount, 'Pending' AS pay_status, CAST(NULL AS VARCHAR) AS pay_method,
       app_id, CAST(NULL AS DATE) AS pay_due_date
FROM new
"""
