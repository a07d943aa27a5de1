"""One lasting bill table and its revenue report, kept up month after month.

A batch is a month (UTC): its new bills are added, then its change requests are applied
to all bills stored by then. A run takes all months that the table lacks at once. What
happens to a bill in each month follows from the requests for its key, so no month has
to wait for the one before, and only buckets with changed bills are written anew.

The report isn't counted afresh: bills that a run changed are taken out of the last
totals, and put back in month by month as they then were. Largest and smallest amounts
are looked up again only where one of those bills held them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.time import month_start, utc_date
from clinicflow.plans.change_feed import fits, normalized_requests, parse_value, updatable_columns
from clinicflow.session import materialize, run_folder
from clinicflow.sources.buckets import BucketTable
from clinicflow.sources.schema import BILL, MONEY
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables

REPORT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("pay_method", T.StringType()),
    T.StructField("bills", T.LongType()), T.StructField("revenue", T.DecimalType(20, 2)),
    T.StructField("largest", MONEY), T.StructField("smallest", MONEY)])
#: What a report adds up for each pay method; null amounts count as bills only.
TOTALS = {"bills": F.sum, "revenue": F.sum, "largest": F.max, "smallest": F.min}
COLUMNS = updatable_columns("bill")


def month_number(ts: str) -> Column:
    day = utc_date(ts)
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def month_of(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1))


def judged(requests: DataFrame) -> DataFrame:
    """Bill requests with ``month`` and ``reason``: why one is refused, else null.

    Of a month's updates of one bill and column only the latest counts; the others have
    the reason "superseded". Reasons to refuse: action, column and value.
    """
    mine = requests.filter("target_table = 'bill'").withColumn("month", month_number("requested_at"))
    settable = F.coalesce(F.col("column_name").isin(COLUMNS), F.lit(False))
    reason = (F.when(~F.col("action").isin("update", "delete"), "action")
              .when((F.col("action") == "update") & ~settable, "column"))
    mine = materialize(mine.withColumn("reason", reason), "bill_requests")
    updates = (mine.filter("reason IS NULL AND action = 'update'")
               .groupBy("month", "target_id", "column_name")
               .agg(F.max(F.struct("requested_at", "change_id", "new_value")).alias("last"))
               .select("month", "target_id", "column_name", "last.*", F.lit("update").alias("action"),
                       F.lit("bill").alias("target_table")))
    refused = F.col("new_value").isNotNull() & ~fits("bill", F.col("column_name"), F.col("new_value"))
    return mine.filter("reason IS NOT NULL OR action = 'delete'").unionByName(
        updates.withColumn("reason", F.when(refused, "value")))


def histories(requests: DataFrame) -> DataFrame:
    """One row per bill with requests: months of deletes, and month and value of each column's updates."""
    at = F.struct("month", F.col("new_value").alias("v"))
    return requests.filter("reason IS NULL").groupBy(F.col("target_id").alias("_id")).agg(
        F.collect_set(F.when(F.col("action") == "delete", F.col("month"))).alias("_gone"),
        *[F.collect_list(F.when((F.col("action") == "update") & (F.col("column_name") == c), at)).alias(f"_{c}")
          for c in COLUMNS])


def value_at(column: str, month: Column) -> Column:
    """A bill's value after ``month``: that of the latest update since the bill was stored."""
    updates = F.filter(f"_{column}", lambda u: (u["month"] >= F.col("_since")) & (u["month"] <= month))
    last = F.array_max(updates)  # months differ, so values aren't compared
    kind = BILL.schema[column].dataType
    return F.when(last.isNull(), F.col(column)).otherwise(parse_value(last["v"], kind)).cast(kind)


def removed() -> Column:
    """The month in which a bill is deleted, or null."""
    return F.array_min(F.filter("_gone", lambda m: m >= F.col("_since")))


def versions(rows: DataFrame) -> DataFrame:
    """Totals by pay method, first month and end (null: still so) of all states the bills were in."""
    months = F.array_distinct(F.concat(
        F.array("_since"), *[F.coalesce(F.transform(f"_{c}", lambda u: u["month"]), F.array().cast("array<int>"))
                             for c in ("pay_method", "bill_amt")]))
    months = F.array_sort(F.filter(months, lambda m: (m >= F.col("_since"))
                                   & (m < F.coalesce(F.col("_end"), F.lit(2 ** 31 - 1)))))
    states = F.transform("_months", lambda m, i: F.struct(
        m.alias("from"), F.coalesce(F.get("_months", i + 1), F.col("_end")).alias("to"),
        value_at("pay_method", m).alias("pay_method"), value_at("bill_amt", m).alias("amount")))
    return (rows.withColumn("_end", removed()).withColumn("_months", months)
            .select(F.explode(states).alias("s")).select("s.*").groupBy("pay_method", "from", "to").agg(*sums()))


def sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("bills"), F.sum("amount").cast("decimal(20,2)").alias("revenue"),
            F.max("amount").alias("largest"), F.min("amount").alias("smallest")]


def extended_report(last: DataFrame, before: DataFrame, table: DataFrame, keys: DataFrame,
                    states: DataFrame, months: list[int]) -> DataFrame:
    """The report for each of ``months``.

    ``last`` has the totals before the run, ``before`` the stored bills that the run
    touches, ``table`` all stored bills and ``keys`` the touched keys; ``states`` are the
    ``versions`` of touched and new bills.
    """
    out = before.withColumn("amount", F.col("bill_amt")).groupBy("pay_method").agg(*sums())
    out = materialize(out.select(F.col("pay_method").alias("_method"), *[F.col(c).alias(f"_{c}") for c in TOTALS]),
                      "withdrawn_totals")
    rest = last.join(out, F.col("pay_method").eqNullSafe(F.col("_method")), "left").withColumns({
        "bills": F.col("bills") - F.coalesce("_bills", F.lit(0)),
        "revenue": (F.coalesce("revenue", F.lit(0)) - F.coalesce("_revenue", F.lit(0))).cast("decimal(20,2)"),
        "stale": F.coalesce((F.col("_largest") == F.col("largest")) | (F.col("_smallest") == F.col("smallest")),
                            F.lit(False))}).filter("bills > 0")
    rest = materialize(rest, "untouched_totals")
    stale = rest.filter("stale").select(F.col("pay_method").alias("_method"))
    again = (table.join(F.broadcast(stale), F.col("pay_method").eqNullSafe(F.col("_method")), "left_semi")
             .join(keys, F.col("bill_id") == F.col("_id"), "left_anti")
             .withColumn("amount", F.col("bill_amt")).groupBy("pay_method").agg(*sums()))
    # with no amount left, the sum is null, not 0
    rest = rest.filter("NOT stale").withColumn("revenue", F.when(F.col("largest").isNotNull(), F.col("revenue")))
    month = F.array([F.lit(m) for m in months])
    first = rest.select("pay_method", *TOTALS).unionByName(again).withColumns(
        {"from": F.lit(months[0]), "to": F.lit(None).cast("int")})
    alive = F.filter(month, lambda m: (m >= F.col("from")) & (F.col("to").isNull() | (m < F.col("to"))))
    return (first.unionByName(states).withColumn("month", F.explode(alive)).groupBy("month", "pay_method")
            .agg(*[f(c).alias(c) for c, f in TOTALS.items()])
            .select(month_of(F.col("month")).alias("month"), "pay_method", "bills",
                    F.col("revenue").cast("decimal(20,2)").alias("revenue"), "largest", "smallest"))


def maintain_bills(spark: SparkSession, tables: Tables, root: str, through: dt.date | None = None,
                   buckets: int = 64) -> BucketTable:
    """Take the months that the bill table below ``root`` lacks, up to that of ``through``.

    Months must be complete. The report after each of them and the refused requests are
    stored beside the table. They count once the table has the months, so a run that
    stopped is simply repeated.
    """
    store = TableStore(spark, f"{root.rstrip('/')}/reports")
    table = BucketTable(spark, f"{root.rstrip('/')}/bill", BILL.schema, "bill_id", buckets)
    done = max(table.loads(), default=12)
    last_month = through.year * 12 + through.month - 1 if through else 2 ** 31 - 1
    new = tables.bill.withColumn("_since", month_number("entered_at"))
    asked = tables.change_request.withColumn("month", month_number("requested_at"))
    new, asked = (df.filter((F.col(c) > done) & (F.col(c) <= last_month))
                  for df, c in ((new, "_since"), (asked, "month")))
    months = sorted(r[0] for r in new.select("_since").union(asked.select("month")).distinct().collect())
    if not months:
        return table

    requests = judged(normalized_requests(asked.drop("month")))
    requests = materialize(requests, "judged_bill_requests")
    changes = materialize(histories(requests), "bill_histories")
    keys = changes.select("_id")
    touched = table.touched(keys) if table.loads() else []
    stored = table.read(touched)
    before = materialize(stored.join(keys, F.col("bill_id") == F.col("_id"), "left_semi"), "touched_bills")
    rows = new.unionByName(before.withColumn("_since", F.lit(months[0])).withColumn("_stored", F.lit(True)),
                           allowMissingColumns=True)
    rows = materialize(rows, "bills_of_run").join(changes, F.col("bill_id") == F.col("_id"), "left")
    now = F.lit(months[-1])
    after = materialize(rows.filter(removed().isNull()).select(
        "_stored", *[value_at(c, now).alias(c) if c in COLUMNS else F.col(c) for c in BILL.columns]), "bills_after_run")

    last = store.read(f"report_{done}", REPORT_SCHEMA).filter(F.col("month") == month_of(F.lit(done)))
    store.replace(f"report_{months[-1]}", extended_report(
        last.drop("month"), before, table.read(), keys, versions(rows), months))
    store.replace(f"refused_{months[-1]}", requests.filter("reason IS NOT NULL").drop("month"))
    kept = stored.join(keys, F.col("bill_id") == F.col("_id"), "left_anti")
    changed = kept.unionByName(after.filter("_stored").drop("_stored")) if touched else None
    table.write(months[-1], after.filter("_stored IS NULL"), changed, touched)
    return table


def maintain_bill_table(spark: SparkSession, base_dir: str, root: str | None = None,
                        through: dt.date | None = None) -> DataFrame:
    """The bill table in ``root`` after all months of bills and change requests."""
    return maintain_bills(spark, Tables(spark, base_dir), root or run_folder(spark, "bills"), through).read()


def maintain_revenue_report(spark: SparkSession, base_dir: str, root: str | None = None,
                            through: dt.date | None = None) -> DataFrame:
    """Bills, revenue, largest and smallest amount per pay method, after every month."""
    root = root or run_folder(spark, "bills")
    table = maintain_bills(spark, Tables(spark, base_dir), root, through)
    store = TableStore(spark, f"{root.rstrip('/')}/reports")
    paths = [p for load in table.loads() for p in store.current_paths(f"report_{load}")]
    return spark.read.schema(REPORT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORT_SCHEMA)
