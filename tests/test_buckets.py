"""A table in buckets: a change rewrites only what it touches, and half-written loads don't count."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import types as T

from clinicflow.sources.buckets import BucketTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows_of(table: BucketTable, **which) -> list[tuple]:
    return sorted(map(tuple, table.read(**which).collect()), key=repr)


def test_one_change_rewrites_one_bucket(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = [(k, "a") for k in range(100)] + [(None, "n"), (7, "again")]
    table = BucketTable(spark, root, SCHEMA, "k", buckets=8)
    table.write(1, spark.createDataFrame(rows, SCHEMA))
    table.write(2, spark.createDataFrame([(7, "later")], SCHEMA))
    touched = table.touched(spark.createDataFrame([(7,)], "k long"))
    assert len(touched) == 1
    here = table.read(touched)
    assert here.filter("k = 7").count() == 3 and here.count() < 40
    table.write(3, changed=here.filter("k != 7"), touched=touched)
    written = {p.parent.name for p in Path(table.root, "load=3").rglob("*.parquet")}
    assert written == {f"bucket={touched[0]}"}
    assert rows_of(table) == sorted([r for r in rows if r[0] != 7], key=repr)
    assert len(rows_of(table, through=2)) == 103  # earlier states stay readable
    assert rows_of(BucketTable(spark, root, SCHEMA, "k", buckets=99)) == rows_of(table)


def test_an_emptied_bucket_stays_empty(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), SCHEMA, "k", buckets=1)
    assert rows_of(table) == []
    table.write(0, spark.createDataFrame([(1, "a")], SCHEMA))
    table.write(1, changed=table.read().filter("false"), touched=[0])
    assert rows_of(table) == []
    table.write(2, spark.createDataFrame([(2, "b")], SCHEMA))
    assert rows_of(table) == [(2, "b")]


def test_a_stopped_load_is_repeated_and_counts_once(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), SCHEMA, "k", buckets=4)
    one, two = (spark.createDataFrame([(k, "a")], SCHEMA) for k in (1, 2))
    table.write(0, one)
    # what a load leaves behind that stopped before its second folder was complete
    two.selectExpr("*", "true as _live", "0 as bucket").write.partitionBy("bucket").parquet(
        f"{table.root}/load=1/added-changed-stopped/added")
    assert table.loads() == [0] and rows_of(table) == [(1, "a")]
    for _ in range(2):
        table.write(1, two)
    assert table.loads() == [0, 1] and rows_of(table) == [(1, "a"), (2, "a")]
