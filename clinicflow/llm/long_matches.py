"""Remove text that an earlier document already has, to the byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Comparing every such string would take an index many times
the size of the corpus, so suffixes are sampled by their content: in every
string, the 28 bytes with the smallest fingerprint are its anchor, and equal
strings have equal anchors. The index family of ``recurrence`` holds the
anchored suffixes and is searched in three rounds.

1. Anchors. Where all texts continue alike around an anchor, the first
   document that has it settles all strings over it.
2. Where they don't, the whole surroundings of the anchor are looked up.
3. Surroundings that no smaller document has may still share a part: at the
   edges of repeated passages, every string is looked up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.recurrence import Piece, Question, ask, range_bits, store
from clinicflow.llm.textbytes import Fingerprints, sliding_max, sliding_min
from clinicflow.session import materialize

LENGTH = 50
ANCHOR = 28


class Suffixes(Piece):
    """The anchored suffixes of a piece and what is known about them so far."""

    def __init__(self, row: dict):
        super().__init__(row)
        prints = Fingerprints(self.data)
        self.strings = prints.windows(LENGTH)
        room = LENGTH - ANCHOR + 1
        values = prints.windows(ANCHOR)
        self.least = sliding_min(values, room)[:len(self.strings)] if len(self.strings) else values[:0]
        # strings that run over the end of a text don't count, nor do their anchors
        self.valid = np.zeros(len(self.strings), bool)
        for start, end in zip(self.starts, self.starts[1:]):
            self.valid[start:max(start, end - LENGTH + 1)] = True
        edge = np.zeros(room - 1, np.uint64)
        chosen = sliding_max(np.concatenate([edge, np.where(self.valid, self.least, 0), edge]), room)
        self.at = np.flatnonzero(chosen[:len(values)] == values[:len(chosen)])
        text = np.searchsorted(self.starts, self.at, side="right") - 1
        self.of = self.ids[text]
        self.anchors = values[self.at]
        self.low = np.maximum(self.at - room + 1, self.starts[text])
        self.high = np.minimum(self.at, self.starts[text + 1] - LENGTH)  # last string over the anchor
        self.around = prints.of(self.low, self.high + LENGTH)
        self.matched = np.zeros(len(self.strings) + 1, np.int64)

        self.first = Question(self.anchors, self.of, (self.around >> np.uint64(32)) | np.uint64(1))
        if "told1" in row:
            earlier, self.varied = self.first.answer(row["told1"], self.anchors, self.of)
            self.match(earlier & ~self.varied)
            self.second = Question(self.around[self.varied], self.of[self.varied])
        if "told2" in row:
            earlier, _ = self.second.answer(row["told2"], self.around[self.varied],
                                            self.of[self.varied])
            known = self.varied.copy()
            known[self.varied] = earlier
            self.match(known)
            left = np.flatnonzero(self.varied & ~known)
            sizes = self.high[left] - self.low[left] + 1
            string = np.repeat(self.low[left] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            own = self.least[string] == np.repeat(self.anchors[left], sizes)
            self.edge, self.edge_of = string[own], np.repeat(self.of[left], sizes)[own]
            self.third = Question(self.strings[self.edge], self.edge_of)
        if "told3" in row:
            earlier, _ = self.third.answer(row["told3"], self.strings[self.edge], self.edge_of)
            np.add.at(self.matched, self.edge[earlier], 1)
            np.add.at(self.matched, self.edge[earlier] + 1, -1)

    def match(self, anchors: np.ndarray) -> None:
        """All strings over these anchors have been seen before."""
        np.add.at(self.matched, self.low[anchors], 1)
        np.add.at(self.matched, self.high[anchors] + 1, -1)

    def removed(self) -> np.ndarray:
        """Whether each byte goes."""
        starts = np.flatnonzero(np.cumsum(self.matched) > 0)
        change = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + LENGTH, -1)
        return np.cumsum(change)[:-1] > 0


def remove_long_matches(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        with_text: bool = False) -> DataFrame:
    """What is left of every text after removing all strings that a smaller document has.

    Columns: ``key``, n_bytes, n_removed, n_spans (removed runs), kept_sha256
    (hex digest of the bytes left) and, if asked for, ``kept``, those bytes.
    Null texts are empty. Keys are whole numbers, unique and not null.
    """
    texts, table = store(docs, key, text)
    bits = range_bits(texts)

    for number, question in enumerate(("first", "second", "third"), 1):
        texts = ask(texts, lambda row, q=question: getattr(Suffixes(row), q), bits, f"told{number}")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                suffixes = Suffixes(batch.slice(at, 1).to_pylist()[0])
                gone, out = suffixes.removed(), []
                for number, low, high in zip(suffixes.ids, suffixes.starts, suffixes.starts[1:]):
                    mine = gone[low:high]
                    kept = suffixes.data[low:high][~mine].tobytes()
                    spans = np.count_nonzero(mine[1:] & ~mine[:-1]) + int(mine[:1].any())
                    out.append((number, high - low, np.count_nonzero(mine), spans,
                                hashlib.sha256(kept).hexdigest(), kept)[:5 + with_text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*out)],
                    ["k", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + with_text])

    result = materialize(texts.mapInArrow(
        keep, "k long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
        + ", kept binary" * with_text), "long_matches")
    docs.sparkSession.sql(f"DROP TABLE {table}")
    return result.withColumnRenamed("k", key)


def document_long_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """``remove_long_matches`` of all documents."""
    return remove_long_matches(spark.read.parquet(f"{base_dir}/documents.parquet"))
