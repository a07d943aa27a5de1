"""Plan checks: no Cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from clinicflow.operators import integrity as ck
from clinicflow.plans import ( revenue,
                              )
from clinicflow.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_scan_reads_only_needed_columns(spark):
    plan = _plan(revenue.revenue_by_department(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<bill_amt:decimal(10,2),app_id:bigint>" in plan


def test_reference_check_does_not_shuffle_the_child(spark):
    base = data_dir("sf0.001")
    child = read_table(spark, base, "appointment")
    df = ck.dangling_references(child, "appointment", "app_id", "doctor_id",
                                read_table(spark, base, "doctor").select("doctor_id"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # child rows are never repartitioned: the dangling values come from a
    # checked, checkpointed side that is broadcast
    assert "Exchange hashpartitioning(doctor_id" not in plan
    assert "Exchange" not in plan.split("BroadcastHashJoin")[1].split("BroadcastExchange")[0]


def test_current_versions_are_combined_before_the_shuffle(spark):
    from clinicflow.operators.current import latest_per_key

    df = latest_per_key(read_table(spark, data_dir("sf0.001"), "appointment"), "app_id")
    plan = _plan(df)
    # a partial min runs map-side, below the exchange on the key
    partial = plan.index("partial_min")
    exchange = plan.index("Exchange hashpartitioning(app_id")
    assert exchange < partial


def test_bills_are_reduced_per_appointment_before_the_join(spark):
    from clinicflow.plans.revenue import _per_doctor
    from clinicflow.sources.tables import Tables

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(_per_doctor(Tables(spark, data_dir("sf0.001"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = plan.index("Join")
    # the bill scan sits under an aggregate keyed by app_id below the join
    below = plan[join:]
    assert "HashAggregate(keys=[app_id" in below
    assert below.index("HashAggregate(keys=[app_id") < below.index("bill.parquet")
