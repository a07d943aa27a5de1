"""A date range reads only the files that hold it."""

from __future__ import annotations

import datetime as dt

from clinicflow.plans.scheduling import MONTH_SCHEDULE_SQL, month_schedule
from clinicflow.sources.dated import read_dates, write_by_date
from clinicflow.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def test_equals_reference_sql_in_date_order(spark):
    base = data_dir("odd")
    got = month_schedule(spark, base)
    assert_same_rows(spark_rows(got), duck_rows(duck(base), MONTH_SCHEDULE_SQL))
    days = [r.app_date for r in got.collect()]
    assert days and days == sorted(days)


def test_other_months_are_not_opened(spark, tmp_path):
    rows = read_table(spark, data_dir("odd"), "appointment")
    write_by_date(rows, str(tmp_path / "t"), "app_date", "app_id")
    first, last = dt.date(2025, 3, 5), dt.date(2025, 3, 9)
    got = read_dates(spark, str(tmp_path / "t"), rows.schema, "app_date", first, last)
    assert got.count() == rows.filter(rows.app_date.between(first, last)).count() > 0
    scan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_month" in scan and "PushedFilters: [IsNotNull(app_date)" in scan
    whole = spark.read.schema(rows.schema).parquet(str(tmp_path / "t"))
    assert whole.count() == rows.count()  # rows without a date are stored too
    month = [f for f in whole.inputFiles() if "_month=2025-03-01" in f]
    assert 0 < len(month) < len(whole.inputFiles())
