"""Vector codes against plain rounds of assigning and averaging. All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from clinicflow.llm import vector_codes
from clinicflow.llm.vector_codes import PARTS, ROUNDS, SCALE, Tree

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]))
    values = np.floor(SCALE * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    parts = values.reshape(len(rows), PARTS, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for last in range(ROUNDS + 1):
        away = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        label = away.argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]) if last < ROUNDS else ():
            mine = parts[label[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    errors = away.min(axis=2).sum(axis=1).tolist()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {r[0]: ("".join(f"{x:02x}" for x in mine), e,
                   sum(f for s, f in zip(rows, errors) if s[2] == r[2]), digest)
            for r, mine, e in zip(rows, label, errors)}


def made_up_vectors() -> list[tuple]:
    """Some clusters, many copies of one vector, ties, and rows that can't be coded."""
    rng = np.random.RandomState(5)
    centres = rng.normal(size=(9, 32))
    rows = [(i, (centres[i % 9] + rng.normal(size=32) / 9).tolist(), i % 4 or None) for i in range(900)]
    rows += [(i, rows[3][1], 7) for i in range(900, 1300)]
    rows += [(i, [float(rng.randint(2))] * 32, 8) for i in range(1300, 1400)]
    return rows + [(1400, None, 1), (1401, [None, *[0.5] * 31], 1), (1402, [float("nan")] * 32, None),
                   (1403, [float("inf")] * 32, 2)]


@pytest.mark.parametrize("count", [1404, 5])
def test_equals_plain_rounds(spark, count):
    rows = made_up_vectors()[:count]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as code", "3 as _label")
    got = {r[0]: tuple(r[1:]) for r in vector_codes.compress(table.repartition(3)).collect()}
    assert got == expected(rows)


def test_a_ball_is_given_away_as_a_whole():
    points = np.concatenate([np.random.RandomState(1).randint(-50, 50, (500, 4)) + c for c in (0, 9000)])
    tree = Tree(points)
    balls, owner, rows, _ = tree.owners(np.array([[0] * 4, [9000] * 4, [0] * 4]))
    assert len(rows) == 0 and tree.sizes[balls].sum() == 1000 and len(balls) < 20 and set(owner) == {0, 1}


def test_empty_table_and_odd_lengths(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="12 components"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 12, 1)], SCHEMA))
