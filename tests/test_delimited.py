"""Text files read in parts give the same rows as read whole. All contents are made up."""

from __future__ import annotations

import csv
import io
import random
import tracemalloc

import pytest

from clinicflow.sources import delimited

COLUMNS = ["a", "b", "c"]
VALUES = [None, "", "plain", " spaces ", 'say "so"', "two\nlines", "\n", '"', "a,b", "é 多い", "x" * 90, "\r\n", '""\n""']


def text_of(rows: list[list[str | None]], end: str = "\n") -> str:
    def field(value: str | None) -> str:
        quoted = value is not None and (value == "" or any(c in value for c in '",\r\n'))
        return '"' + value.replace('"', '""') + '"' if quoted else value or ""

    return end.join([",".join(COLUMNS), *(",".join(map(field, row)) for row in rows)]) + end


@pytest.mark.parametrize("part, step", [(40, 7), (1, 1), (300, 64)])
def test_every_row_comes_once_from_some_part(spark, tmp_path, monkeypatch, part, step):
    monkeypatch.setattr(delimited, "STEP_BYTES", step)
    rng = random.Random(part)
    rows = [[rng.choice(VALUES) for _ in COLUMNS] for _ in range(200)]
    data = text_of(rows).encode()
    path, found = tmp_path / "whole.csv", []
    path.write_bytes(data)
    with delimited.opened(str(path)) as source:
        for start in range(0, len(data), part):
            quoted = data[:start].count(b'"') % 2 == 1
            found.append(delimited.rows_of_part(source, start, part, quoted))
    assert b"".join(found) == data[data.index(b"\n") + 1:]
    assert len([*csv.reader(io.StringIO(data.decode(), newline=""))]) == 201


def test_one_file_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    for name in ("PART_BYTES", "LEAST_BYTES"):
        monkeypatch.setattr(delimited, name, 500)
    rng, rows = random.Random(7), []
    for i in range(3):
        mine = [[rng.choice(VALUES) for _ in COLUMNS[:-1]] + [str(n)] for n in range(i * 100, i * 100 + 60 * i)]
        (tmp_path / f"{i}.csv").write_bytes(text_of(mine, "\r\n" if i == 1 else "\n").encode())
        rows += mine
    got = delimited.read_delimited(spark, str(tmp_path), COLUMNS)
    assert got.rdd.getNumPartitions() > 9
    assert sorted(map(list, got.collect()), key=lambda r: int(r[2])) == rows


def test_last_row_without_a_line_break_and_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "header.csv").write_bytes(b"a,b,c\n")
    assert delimited.read_delimited(spark, str(tmp_path), COLUMNS).collect() == []
    (tmp_path / "open.csv").write_bytes(b'a,b,c\n1,,""')
    assert [tuple(r) for r in delimited.read_delimited(spark, str(tmp_path), COLUMNS).collect()] == [("1", None, "")]


def test_a_task_holds_one_piece_of_its_part_at_a_time(spark, tmp_path, monkeypatch):
    for name, size in {"PART_BYTES": 4000, "LEAST_BYTES": 4000, "PIECE_BYTES": 300}.items():
        monkeypatch.setattr(delimited, name, size)
    sizes, pieces = [], delimited.parts
    monkeypatch.setattr(delimited, "parts", lambda files, size, tasks: sizes.append(size) or pieces(files, size, tasks))
    rng = random.Random(3)
    rows = [[rng.choice(VALUES) for _ in COLUMNS[:-1]] + [str(n)] for n in range(400)]
    data = text_of(rows).encode()
    (tmp_path / "a.csv").write_bytes(data)
    got = delimited.read_delimited(spark, str(tmp_path), COLUMNS)
    assert sizes == [300]
    assert got.rdd.getNumPartitions() == -(-len(data) // 4000)
    assert sorted(map(list, got.collect()), key=lambda r: int(r[2])) == rows


def test_finding_row_ends_takes_little_more_memory_than_the_text():
    data = b'a,"b\n",c\n' * 100_000
    tracemalloc.start()
    ends = delimited.row_ends(data, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ends) == 100_000
    assert peak < 6 * len(data)
