"""Where else in a corpus does a piece of text occur? Fingerprints, asked by the million.

Texts are stored in pieces of a few megabytes. Each piece asks about sorted
arrays of 64-bit fingerprints, cut by range: whoever answers for a range gets
one array from each piece, so a fingerprint that occurs in every text costs no
more than any other. The arrays of a range are gathered in an index of levels:
a new array enters at the bottom, and two levels of about equal size merge into
one twice as large, so that each fingerprint is moved a logarithmic number of
times. Two bits come back for each: does a smaller document have it, and does
it stand in different surroundings somewhere?

The stored pieces are bucketed by the task that wrote them, a file for each, so
that answers come to the texts and the texts stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.textbytes import pieces, text_bytes
from clinicflow.session import materialize

#: Bytes of text whose fingerprints one range gathers, on average.
RANGE_BYTES = 16 << 20
EARLIER, VARIED = 1, 2
#: Mark of a fingerprint whose surroundings differ within a piece.
MIXED = 0


def store(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """All texts, packed in pieces and written to a table of the warehouse; also its name.

    Columns: origin (the task that packed it), piece, ids, starts (of each text)
    and data. The caller drops the table.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin = TaskContext.get().partitionId()
        number = origin << 32
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, starts = text_bytes(batch.column(1))
            for low, high in pieces(starts):
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([origin], pa.int32()), pa.array([number], pa.int64()),
                     *[pa.array([x.tobytes()], pa.binary()) for x in (
                         ids[low:high].astype("<i8"), starts[low:high + 1] - starts[low],
                         data[starts[low]:starts[high]])]], ["origin", "piece", "ids", "starts", "data"])

    spark, name = docs.sparkSession, f"text_pieces_{uuid.uuid4().hex}"
    (docs.select(F.col(key).cast("long"), F.col(text))
     .mapInArrow(pack, "origin int, piece long, ids binary, starts binary, data binary")
     .write.option("compression", "zstd")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "origin").saveAsTable(name))
    return spark.table(name), name


class Piece:
    """One row of the stored texts."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.starts = np.frombuffer(row["starts"], "<i8")
        self.data = np.frombuffer(row["data"], np.uint8)


class Question:
    """Fingerprints of a piece: sorted, each once, with the smallest document that has it."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, marks: np.ndarray | None = None):
        order = np.lexsort((ids, keys))
        ranked = keys[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
        self.keys, self.ids, self.marks = ranked[first], ids[order][first], None
        if marks is not None and len(first):
            ranked = marks[order]
            least, most = np.minimum.reduceat(ranked, first), np.maximum.reduceat(ranked, first)
            self.marks = np.where(least == most, least, MIXED).astype(np.uint32)

    def rows(self, piece: int, bits: int) -> Iterator[dict]:
        """A row for each range of fingerprints that start with the same ``bits`` bits."""
        cuts = np.searchsorted(self.keys, np.arange(1, 1 << bits, dtype=np.uint64)
                               << np.uint64(64 - bits)) if bits else []
        for part, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(self.keys)])):
            if low < high:
                ids = self.ids[low:high]
                away = (ids - ids.min()).astype(np.uint64)
                width = next(w for w in (2, 4, 8) if away.max() < 1 << 8 * w)
                yield {"part": part, "piece": piece, "keys": self.keys[low:high].tobytes(),
                       "base": int(ids.min()), "away": away.astype(f"<u{width}").tobytes(),
                       "marks": b"" if self.marks is None else self.marks[low:high].tobytes()}

    def answer(self, bits: list[bytes] | None, keys: np.ndarray, ids: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``keys`` in documents ``ids``: has a smaller one it, and is it varied?"""
        if not len(keys):
            return np.empty(0, bool), np.empty(0, bool)
        at = np.searchsorted(self.keys, keys)
        told = np.frombuffer(b"".join(bits), np.uint8)[at]
        return (told & EARLIER > 0) | (self.ids[at] < ids), told & VARIED > 0


class Levels:
    """An index of fingerprints in sorted arrays of geometrically growing size."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> None:
        self.levels.append((keys, ids, marks))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self.merge()

    def merge(self) -> None:
        """Make one of the two smallest levels: smallest document, and mark if it is the same."""
        keys, ids, marks = map(np.concatenate, zip(self.levels.pop(), self.levels.pop()))
        order = np.argsort(keys, kind="stable")
        keys, ids, marks = keys[order], ids[order], marks[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        least = np.minimum.reduceat(marks, first)
        same = least == np.maximum.reduceat(marks, first)
        self.levels.append((keys[first], np.minimum.reduceat(ids, first),
                            np.where(same, least, MIXED).astype(np.uint32)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest document and mark of fingerprints that are all in the index."""
        while len(self.levels) > 1:
            self.merge()
        at = np.searchsorted(self.levels[0][0], keys)
        return self.levels[0][1][at], self.levels[0][2][at]


def ask(texts: DataFrame, question: Callable[[dict], Question], bits: int, told: str) -> DataFrame:
    """Put the ``question`` of every stored piece; ``texts`` with the answers in a column ``told``."""
    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("part", pa.int32()), ("piece", pa.int64()), ("keys", pa.binary()),
                          ("base", pa.int64()), ("away", pa.binary()), ("marks", pa.binary())])
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist(list(question(row).rows(row["piece"], bits)), kind)

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(rows: list[tuple]) -> pa.RecordBatch:
            levels, out = Levels(), []
            for _, keys, ids, marks in rows:
                levels.add(keys, ids, marks)
            for _, keys, ids, _ in rows:
                first, mark = levels.find(keys)
                out.append((EARLIER * (first < ids) + VARIED * (mark == MIXED)).astype(np.uint8))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([part] * len(rows), pa.int32()),
                 pa.array([x.tobytes() for x in out], pa.binary())], ["piece", "part", "bits"])

        part, rows = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if rows and row["part"] != part:
                    yield answers(rows)
                    rows = []
                part, keys = row["part"], np.frombuffer(row["keys"], np.uint64)
                ids = row["base"] + np.frombuffer(
                    row["away"], f"<u{len(row['away']) // len(keys)}").astype(np.int64)
                marks = (np.frombuffer(row["marks"], np.uint32) if row["marks"]
                         else np.ones(len(keys), np.uint32))
                rows.append((row["piece"], keys, ids, marks))
        if rows:
            yield answers(rows)

    asked = texts.mapInArrow(put, "part int, piece long, keys binary, base long, away binary, "
                                  "marks binary")
    replies = (asked.repartition(1 << bits, "part").sortWithinPartitions("part")
               .mapInArrow(reply, "piece long, part int, bits binary"))
    by_origin = materialize(replies.groupBy(F.shiftright("piece", 32).cast("int").alias("origin")).agg(
        F.collect_list(F.struct("piece", "part", "bits")).alias("replies")), "replies")
    own = F.sort_array(F.filter("replies", lambda r: r["piece"] == F.col("piece")))["bits"]
    return (texts.join(by_origin, "origin", "left")
            .withColumn(told, F.coalesce(own, F.array())).drop("replies"))


def range_bits(texts: DataFrame) -> int:
    """Bits that number the ranges, so that each gathers about ``RANGE_BYTES`` of text."""
    total = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    return max(2, int(total // RANGE_BYTES).bit_length())
