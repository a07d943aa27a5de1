"""Two-level top-k with ties against a brute-force ranking."""

from __future__ import annotations

import random

import pytest

from clinicflow.operators.ranking import top_k_with_ties


def _brute(rows, k):
    out = set()
    for g in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == g]
        for r in vals:
            rank = 1 + sum(1 for x in vals if x[2] > r[2])
            if rank <= k:
                out.add((r[0], r[1], r[2], rank))
    return out


@pytest.mark.parametrize("seed,k,buckets", [(1, 5, 4), (2, 1, 8), (3, 10, 3), (4, 3, 64)])
def test_matches_brute_force(spark, seed, k, buckets):
    rnd = random.Random(seed)
    # few distinct values so that ties cross the cut-off; one hot group
    rows = [(rnd.choice([None, 1, 2, 2, 2, 3]), i, rnd.randint(0, 12)) for i in range(400)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    got = {tuple(r) for r in top_k_with_ties(df, ["g"], "v", "id", k, buckets=buckets).collect()}
    assert got == _brute(rows, k)
