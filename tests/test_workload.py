"""Views and workload queries against DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import views
from tests.conftest import data_dir


def test_views_register_and_filter_reaches_scan(spark):
    base = data_dir("sf0.001")
    views.register_views(spark, base)
    df = spark.table("view_unpaid_bills")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pay_status), EqualTo(pay_status,Pending)]" in plan
    assert df.count() == spark.table("bill").filter(F.col("pay_status") == "Pending").count()
