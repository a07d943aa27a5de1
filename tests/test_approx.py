"""Approximate reports against exact answers, within their stated bounds."""

from __future__ import annotations

import math

import pytest

from clinicflow.plans import approx
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_quantiles_within_one_percent_rank(spark, base):
    con = duck(base)
    got = {r["pay_method"]: r for r in approx.bill_amount_quantiles_approx(spark, base).collect()}
    groups = con.execute("SELECT pay_method, list(bill_amt ORDER BY bill_amt) FROM bill "
                         "WHERE bill_amt IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(groups)
    for method, amounts in groups:
        row = got[method]
        n = len(amounts)
        assert row["n"] == n
        for q, name in zip(approx.QUANTILES, ("p50", "p90", "p99")):
            v = row[name]
            assert v in amounts
            rank = sum(1 for a in amounts if a <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1, (method, name, rank, q * n)


def test_distinct_patients_per_doctor(spark, base):
    exact = dict(duck(base).execute(
        "SELECT doctor_id, count(DISTINCT patient_id) FROM appointment "
        "WHERE doctor_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.distinct_patients_per_doctor_approx(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 2)


def test_monthly_active_patients(spark, base):
    exact = dict(duck(base).execute(
        "SELECT CAST(date_trunc('month', app_date) AS DATE), count(DISTINCT patient_id) "
        "FROM appointment WHERE status = 'Completed' AND patient_id IS NOT NULL "
        "AND app_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.monthly_active_patients_approx(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.03 * v, 2)


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_hitters(spark, base, share):
    con = duck(base)
    counts = dict(con.execute("SELECT doctor_id, count(*) FROM appointment "
                              "WHERE doctor_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approx.heavy_hitter_doctors_approx(spark, base, share).collect()}
    for doc, c in counts.items():
        if c >= share * n:
            assert doc in got and abs(got[doc] - c) <= 0.001 * n
        if c < (share - 0.001) * n:
            assert doc not in got


def test_stratified_sample(spark, base):
    f = 0.05
    df = approx.stratified_bill_sample(spark, base, fraction=f, seed=7)
    sample = [tuple(r) for r in df.collect()]
    assert sample == [tuple(r) for r in approx.stratified_bill_sample(
        spark, base, fraction=f, seed=7).collect()]
    table = [tuple(r) for r in spark.read.parquet(f"{base}/bill.parquet").collect()]
    for row in set(sample):
        assert sample.count(row) <= table.count(row)
    by_method = {}
    for r in table:
        by_method.setdefault(r[5], [0, 0])[0] += 1
    for r in sample:
        by_method[r[5]][1] += 1
    for n, chosen in by_method.values():
        assert abs(chosen - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_heavy_hitters_equal_exact_sql(spark, base):
    from tests.conftest import assert_same_rows, duck_rows, spark_rows
    assert_same_rows(spark_rows(approx.heavy_hitter_doctors_approx(spark, base)),
                     duck_rows(duck(base), approx.HEAVY_HITTER_DOCTORS_APPROX_SQL))
