"""Comma-separated files read in parts, also where quoted text spans lines.

A line break ends a row only outside quotes, and whether a place lies within quotes
depends on all quote marks before it. So the marks in every piece of a file are counted
first. A running sum of the counts, one number for each piece, tells whether a piece begins
within quotes, and then all pieces can be read at once. A task takes several pieces and
holds one at a time, so its memory doesn't grow with the files.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most and fewest bytes of a file that one task reads; between them, all cores get a part.
PART_BYTES, LEAST_BYTES = 1 << 26, 1 << 21
#: Most bytes of a file that a task holds at a time.
PIECE_BYTES = 1 << 21
#: Bytes read at a time to find the end of a part's last row.
STEP_BYTES = 1 << 16

_QUOTE, _BREAK = ord('"'), ord("\n")


def opened(path: str) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def row_ends(data: bytes, quoted: bool) -> np.ndarray:
    """Places of the line breaks outside quotes; ``quoted``: whether ``data`` begins within them."""
    data = np.frombuffer(data, np.uint8)
    marks = np.cumsum(data == _QUOTE, dtype=np.uint8)  # only odd or even matters, so it may overflow
    return np.flatnonzero((data == _BREAK) & (marks % 2 == quoted))


def rows_of_part(source: pa.NativeFile, start: int, size: int, quoted: bool) -> bytes:
    """The rows that begin after the line breaks of a part. The first line of a file is its header."""
    data = source.read_at(min(size, source.size() - start), start)
    ends = row_ends(data, quoted)
    if not len(ends):
        return b""
    quoted = bool((data.count(b'"') + quoted) % 2)
    out, at = [data[ends[0] + 1:]], start + len(data)
    while at < source.size():  # up to the first line break of the next part, or the end
        more = source.read_at(min(STEP_BYTES, source.size() - at), at)
        ends = row_ends(more, quoted)
        if len(ends):
            out.append(more[:ends[0] + 1])
            break
        out.append(more)
        quoted, at = bool((more.count(b'"') + quoted) % 2), at + len(more)
    return b"".join(out)


def part_size(files: DataFrame) -> int:
    """Bytes of a part, for files of the given ``length``."""
    share = (files.agg(F.sum("length")).first()[0] or 0) // files.sparkSession.sparkContext.defaultParallelism
    return min(PART_BYTES, max(LEAST_BYTES, share))


def parts(files: DataFrame, size: int, tasks: int) -> DataFrame:
    """``path``, ``start`` and ``quoted`` of every piece of ``size`` bytes of ``files`` (path and length)."""
    pieces = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                       F.lit(size).cast("long"))).alias("start"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with opened(name) as source:
                    marks.append(source.read_at(min(size, source.size() - start), start).count(b'"'))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], ["path", "start", "n"])

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.repartition(tasks).mapInArrow(count, "path string, start long, n long")
            .select("path", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("quoted")))


def read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of all files in ``path`` as text in ``columns``, which the header lines repeat.

    Quotes are doubled within quoted text, which may hold commas and line breaks. An empty
    field is null, a quoted empty one is empty text. Text comes back as it was written.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    part = part_size(files)
    size = min(part, PIECE_BYTES)
    # the rows are small, what they stand for is not: so many tasks that each reads about one part
    tasks = max(1, files.agg(F.sum(F.ceil(F.col("length") / part))).first()[0] or 0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = dict.fromkeys(columns, pa.string())
        for batch in batches:
            for name, start, quoted in zip(*(c.to_pylist() for c in batch.columns)):
                with opened(name) as source:
                    data = rows_of_part(source, start, size, quoted)
                if data:
                    table = csv.read_csv(
                        io.BytesIO(data), csv.ReadOptions(column_names=columns, use_threads=False),
                        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=len(columns) > 1),
                        csv.ConvertOptions(column_types=text, null_values=[""], strings_can_be_null=True,
                                           quoted_strings_can_be_null=False))
                    yield from table.to_batches(10_000)

    return parts(files, size, tasks).repartition(tasks).mapInArrow(read, ", ".join(f"`{c}` string" for c in columns))
