"""Loads at the same time draw different keys, and stopped ones are run again."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from clinicflow.plans import ingest, row_loads
from clinicflow.sources.buckets import BucketTable
from clinicflow.sources.keys import create_new, reserve_keys
from clinicflow.sources.schema import APPOINTMENT, DEPARTMENT
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables, read_table
from tests.conftest import data_dir


def test_ranges_never_overlap(spark, tmp_path):
    folder = f"file:{tmp_path}/with space"
    with ThreadPoolExecutor(8) as pool:
        firsts = list(pool.map(lambda n: (reserve_keys(spark, folder, n, 11), n), [3, 1, 7, 2] * 6))
    drawn = [key for first, n in firsts for key in range(first, first + n)]
    assert sorted(drawn) == list(range(11, 11 + 13 * 6))
    assert reserve_keys(spark, folder, 5, 1000) == 1000 and reserve_keys(spark, folder, 1, 11) == 1005


def test_a_claim_is_made_once(spark, tmp_path):
    assert [create_new(spark, f"{tmp_path}/claim", text) for text in "ab"] == [True, False]
    assert (tmp_path / "claim").read_text() == "a" and len(list(tmp_path.iterdir())) == 1


def test_parallel_loads_equal_one_load_but_for_new_keys(spark, tmp_path, monkeypatch):
    base, write = data_dir("sf0.001"), BucketTable.write

    def stops(table, number, *rest):
        if number == 2:
            raise RuntimeError("stopped")
        write(table, number, *rest)

    monkeypatch.setattr(BucketTable, "write", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        row_loads.parallel_appointment_loads(spark, base, root=str(tmp_path))
    monkeypatch.setattr(BucketTable, "write", write)
    got = row_loads.parallel_appointment_loads(spark, base, root=str(tmp_path)).collect()
    raw = read_table(spark, base, "appointment").collect()
    assert Counter(r[1:] for r in got) == Counter(r[1:] for r in raw)
    top = max(r.app_id for r in raw if r.app_id is not None)
    new = [r.app_id for r in got if r.app_id > top]
    assert len(set(new)) == len(new) == sum(r.app_id is None for r in raw)
    assert Counter(r.app_id for r in got if r.app_id <= top) == Counter(r.app_id for r in raw if r.app_id is not None)


def test_two_batch_loads_at_once(spark, tmp_path):
    rows = [(None, f"Ward {i}", None, None, None, None, None) for i in range(4)]
    store = TableStore(spark, str(tmp_path))
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda part: ingest.ingest(spark, "department", spark.createDataFrame(part, DEPARTMENT.schema),
                                                 store), [rows[:2], rows[2:]]))
    stored = store.read("department", DEPARTMENT.schema).collect()
    assert sorted(r.dept_id for r in stored) == [101, 102, 103, 104]


def test_monthly_keys_stay_ahead_of_later_deliveries(spark, tmp_path):
    import datetime as dt

    def deliver(name: str, *visits: tuple[int | None, int]) -> str:
        rows = [(key, None, None, None, None, None, None, None, dt.datetime(2025, month, 3)) for key, month in visits]
        spark.createDataFrame(rows, APPOINTMENT.schema).write.parquet(f"{tmp_path}/{name}/appointment.parquet")
        for parent in ("patient", "doctor"):
            spark.createDataFrame([], getattr(Tables(spark, data_dir("sf0.001")), parent).schema) \
                .write.parquet(f"{tmp_path}/{name}/{parent}.parquet")
        return f"{tmp_path}/{name}"

    january = [(100, 1), (None, 1)]
    row_loads.append_monthly_appointments(spark, deliver("one", *january), root=f"{tmp_path}/root")
    both = deliver("two", *january, (101, 2), (102, 2), (None, 2))
    got = row_loads.append_monthly_appointments(spark, both, root=f"{tmp_path}/root").collect()
    assert sorted(r.app_id for r in got) == [100, 101, 102, 103]
