"""Exactly-once batch outputs: replays add no rows, partial attempts are ignored."""

from __future__ import annotations

import os

from clinicflow.session import run_folder
from clinicflow.streaming.common import committed_batches, read_batches, write_batch


def test_replayed_batch_counts_once(spark):
    root = run_folder(spark, "test_batches")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write_batch(df, root, 0)
    write_batch(df, root, 0)
    write_batch(df.limit(1), root, 1)
    assert read_batches(spark, root, df.schema).count() == 3
    assert read_batches(spark, root, df.schema, before=1).count() == 2


def test_half_written_attempt_is_ignored(spark):
    root = run_folder(spark, "test_partial")
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    # a stopped writer leaves files without the commit marker
    partial = f"{root}/batch_id=0/attempt=0000-stopped"
    df.write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert committed_batches(spark, root) == {}
    write_batch(df, root, 0)
    assert read_batches(spark, root, df.schema).count() == 1
