"""Property tests: numbering, deletes and updates on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicflow.operators import changes
from clinicflow.operators.sequence import number_rows

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "ab", "", " "]))),
                min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@SETTINGS
@given(rows=ROWS, partitions=st.integers(1, 6), start=st.integers(0, 1000))
def test_numbering_consecutive_in_order(spark, rows, partitions, start):
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    got = sorted(((r["k"], r["a"], r["b"]) for r in
                  number_rows(df, ["a", "b"], start, "k", partitions=partitions).collect()))
    assert [k for k, _, _ in got] == list(range(start, start + len(rows)))
    assert [(a, b) for _, a, b in got] == sorted(rows, key=_sort_key)


@SETTINGS
@given(rows=ROWS, cut=st.integers(-3, 3))
def test_delete_and_keep_add_up(spark, rows, cut):
    df = spark.createDataFrame(rows, "a int, b string")
    pred = F.col("a") < cut
    kept = sorted(map(tuple, changes.delete_where(df, pred).collect()), key=_sort_key)
    removed = [r for r in rows if r[0] is not None and r[0] < cut]
    assert len(kept) + len(removed) == len(rows)
    assert kept == sorted([r for r in rows if not (r[0] is not None and r[0] < cut)],
                          key=_sort_key)


@SETTINGS
@given(rows=ROWS, cut=st.integers(-3, 3))
def test_update_touches_only_true_rows(spark, rows, cut):
    df = spark.createDataFrame(rows, "a int, b string")
    out = changes.update_where(df, F.col("a") >= cut, {"b": F.lit("x"), "a": F.col("a") + 1})
    want = [((a + 1, "x") if a is not None and a >= cut else (a, b)) for a, b in rows]
    assert sorted(map(tuple, out.collect()), key=_sort_key) == sorted(want, key=_sort_key)
