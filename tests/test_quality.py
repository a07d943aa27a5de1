"""Integrity audit, duplicate candidates and linked-record components."""

from __future__ import annotations

import datetime as dt

import pytest

from clinicflow.operators.components import connected_components
from clinicflow.plans import quality
from clinicflow.sources.schema import PATIENT
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (quality.integrity_audit, quality.INTEGRITY_AUDIT_SQL),
    (quality.duplicate_patient_candidates, quality.DUPLICATE_PATIENT_CANDIDATES_SQL),
    (quality.doctor_shared_patient_components, quality.DOCTOR_SHARED_PATIENT_COMPONENTS_SQL),
    (quality.patient_identity_clusters, quality.PATIENT_IDENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    got = spark_rows(job(spark, base))
    assert got
    assert_same_rows(got, duck_rows(duck(base), sql))


def _brute_force_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_group = {}
    for node, group in edges:
        find(node)
        if group in by_group:
            a, b = find(node), find(by_group[group])
            parent[max(a, b)] = min(a, b)
        else:
            by_group[group] = node
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    # a chain that needs many rounds, a hub group and isolated nodes
    edges = [(i, f"chain{i // 2}") for i in range(1, 40)]
    edges += [(100 + i, "hub") for i in range(30)] + [(7, "hub")]
    edges += [(500, "alone"), (501, "alone2")]
    df = spark.createDataFrame(edges, "node long, group string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _brute_force_components(edges)


def test_identity_clusters_link_phones_and_names(spark, tmp_path):
    ts = dt.datetime(2025, 1, 1)
    d = dt.date(1980, 5, 1)
    # made-up patients: 1-2 share a phone, 2-3 share an identity (composed vs
    # decomposed, case and spacing differ), 4 stands alone, 5 has a short phone
    rows = [
        (1, "Ana", "Lee", d, None, None, None, "(555) 123-4567", ts),
        (2, "José", "Ruiz", d, None, None, None, "555.123.4567", ts),
        (3, " JOSÉ ", "ruiz", d, None, None, None, None, ts),
        (4, "Ana", "Lee", dt.date(1981, 5, 1), None, None, None, "5551230000", ts),
        (5, "Max", "Ng", d, None, None, None, "12-34", ts),
        (6, "Kim", "Ng", d, None, None, None, "1234", ts),
    ]
    spark.createDataFrame(rows, PATIENT.schema).write.parquet(str(tmp_path / "patient.parquet"))
    got = sorted(map(tuple, quality.patient_identity_clusters(spark, str(tmp_path)).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    pairs = sorted(map(tuple, quality.duplicate_patient_candidates(spark, str(tmp_path)).collect()))
    assert pairs == [(2, 3, d)]
