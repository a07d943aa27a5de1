"""Web archives: what is read back equals what was written. All pages are made up."""

from __future__ import annotations

import hashlib

import pytest

from clinicflow.llm import warc

LONG = "<p>" + "häufig 多い " * 40 + "</p>"
PAGES = [(7, "https://a.example/1", LONG), (3, "https://a.example/2", LONG), (9, None, LONG),
         (1, "https://a.example/x y\r\nWARC-Type: fake", "short"), (2, "https://a.example/3", "short"),
         (4, "https://a.example/4", None), (5, "https://a.example/5", ""),
         (6, "https://a.example/6", "\r\n\r\nWARC/1.1\r\n\r\n" * 9), (8, "https://a.example/8", "x" * 3_000_000),
         (10, "https://a.example/10", "y" * 100), (11, "https://a.example/11", "y" * 100),
         (12, "https://a.example/12", "z" * 99), (13, "https://a.example/13", "z" * 99),
         (None, "https://a.example/14", "no key " * 30)]
SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    # extra columns with the names of the operator's own
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "1 as id", "2 as file", "3 as payload")
    return warc.write_archives(pages.repartition(3), str(tmp_path_factory.mktemp("archives")))


def test_records_come_back_as_written(index):
    found = {r.key: r for r in warc.read_records(index).collect()}
    assert len(found) == len(PAGES)
    for key, _, html in PAGES:
        row, data = found[None if key is None else str(key)], (html or "").encode()
        first = min((k for k, _, h in PAGES if k is not None and h == html), default=None)
        again = len(data) >= 100 and key is not None and key != first
        assert (row.record_type, row.refers_to) == (("revisit", str(first)) if again else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.payload == (None if again else data)
    assert found["9"].url is None and found["1"].url == "https://a.example/x%20y%0D%0AWARC-Type:%20fake"


def test_selected_records_are_read_alone(index):
    got = warc.read_records(index.filter("key in ('2', '8')")).collect()
    assert sorted((r.key, r.payload_bytes) for r in got) == [("2", 5), ("8", 3_000_000)]


def test_neighbouring_records_are_joined_into_one_read():
    near, far = warc.GAP_BYTES, warc.READ_BYTES
    places = [(0, 10), (10, 5), (15 + near, 5), (21 + 2 * near, 7), (4 * near, far), (4 * near + far, 1)]
    assert list(warc.stretches(places)) == [(0, 3, 20 + near), (3, 4, 28 + 2 * near),
                                            (4, 5, 4 * near + far), (5, 6, 4 * near + far + 1)]


def test_no_pages(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.read_records(index).collect() == []


def test_repeated_rows_are_alike(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG), (2, "u", LONG), (2, "u", LONG)]
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted((r.key, r.record_type) for r in index.collect()) == [
        ("1", "response")] * 2 + [("2", "revisit")] * 2
