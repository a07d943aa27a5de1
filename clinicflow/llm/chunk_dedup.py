"""Substring deduplication by content-defined chunks.

A gear hash rolls over the last 16 bytes, and a chunk begins where the hash is
smaller than at all 16 places before and after. Cuts therefore follow the
content: text inserted in one place moves the chunks after it but doesn't
change them. A chunk that a smaller document also has, or that stood before in
its own, is a repeat, and runs of repeats that are long enough are taken out. Lines and
texts are looked up as wholes too: repeated lines go unless they are short, and copies of
texts at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.recurrence import Piece, Question, ask, range_bits, store
from clinicflow.llm.textbytes import Fingerprints, mix, sliding_min
from clinicflow.session import materialize

#: Places on either side at which a cut's hash is the smallest; also the bytes in the hash.
REACH = 16
#: Bytes of neighbouring repeated chunks that are taken out from within a line, at least.
LEAST = 100

_GEAR = mix(np.arange(1, 257, dtype=np.uint64))

#: Bytes of a single line, without the space around it, that may be removed.
LEAST_LINE = 40
#: Sets digests of whole texts apart from those of chunks.
_WHOLE = np.uint64(0x5A5A5A5A5A5A5A5A)


def gear(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte, of it and those before: twice the last hash plus the byte's number."""
    h, have = _GEAR[data], 1
    while have < REACH:
        longer = h.copy()
        longer[have:] += h[:-have] << np.uint64(have)
        h, have = longer, 2 * have
    return h


class Chunks(Piece):
    """The chunks of a piece: where they start and end, and the document of each."""

    def __init__(self, row: dict):
        super().__init__(row)
        texts, gap = len(self.ids), 2 * REACH
        # texts far enough apart that none touches another's hashes
        place = np.arange(len(self.data)) + gap * np.repeat(np.arange(1, texts + 1), np.diff(self.starts))
        room = np.zeros(len(self.data) + gap * (texts + 1), np.uint8)
        room[place] = self.data
        h = gear(room) >> np.uint64(1)
        outside = np.ones(len(room), bool)
        outside[place] = (self.data & 0xC0) == 0x80  # never cut within a character
        h[outside] = np.uint64(1 << 63)
        around = sliding_min(h, REACH)
        before, after = around[place - REACH], around[place + 1]
        cuts = np.flatnonzero((h[place] < before) & (h[place] <= after) & ~outside[place])
        self.low = np.union1d(cuts, self.starts[:-1][np.diff(self.starts) > 0])
        self.high = np.append(self.low[1:], len(self.data))[:len(self.low)]
        self.text = np.searchsorted(self.starts, self.low, side="right") - 1
        prints = Fingerprints(self.data)
        self.digests = prints.of(self.low, self.high)
        self.find_lines(prints)
        self.whole = np.flatnonzero(np.diff(self.starts))  # texts that aren't empty, to find whole copies
        copies = prints.of(self.starts[self.whole], self.starts[self.whole + 1]) ^ _WHOLE
        self.keys = np.concatenate([self.digests, self.lines, copies])
        self.key_text = np.concatenate([self.text, self.line_text, self.whole])
        self.of = self.ids[self.key_text]
        self.question = Question(self.keys, self.of)

    def find_lines(self, prints: Fingerprints) -> None:
        """Where lines start and end, the text of each, and digests without the space around them.

        Blank lines belong to the line before, or to the first one of their text.
        """
        seen = self.data > 32
        blank = np.diff(np.concatenate([[0], np.cumsum(seen)])[self.starts]) == 0
        seen = np.flatnonzero(seen | np.repeat(blank, np.diff(self.starts)))  # a blank text is its own line
        breaks = np.union1d(self.starts[:-1], np.flatnonzero(self.data == 10) + 1)
        line = np.searchsorted(breaks, seen, side="right") - 1
        first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
        last = np.append(first[1:], len(seen))[:len(first)] - 1
        # not the digest of a chunk with the same text: that may be a part of a longer line
        self.lines = ~prints.of(seen[first], seen[last] + 1)
        self.long_line = seen[last] + 1 - seen[first] >= LEAST_LINE
        text = self.line_text = np.searchsorted(self.starts, seen[first], side="right") - 1
        opens = np.append(True, text[1:] != text[:-1])[:len(text)]
        self.line_low = np.where(opens, self.starts[text], breaks[line[first]])
        self.line_high = np.where(np.append(opens[1:], True)[:len(text)], self.starts[text + 1],
                                  np.append(self.line_low[1:], 0)[:len(text)])

    def removed(self, told: list[bytes], least: int) -> np.ndarray:
        """Whether each byte goes."""
        earlier, _ = self.question.answer(told, self.keys, self.of)
        if not len(earlier):
            return np.zeros(len(self.data), bool)
        text = self.key_text
        order = np.lexsort((self.keys, text))  # equal ones stay in the order of the text
        again = (np.diff(self.keys[order]) == 0) & (np.diff(text[order]) == 0)
        earlier[order[1:][again]] = True
        earlier, lines, copies = np.split(earlier, np.cumsum([len(self.digests), len(self.lines)]))
        new_run = np.append(True, (earlier[1:] != earlier[:-1]) | (self.text[1:] != self.text[:-1]))
        run = np.cumsum(new_run) - 1
        gone = earlier & (np.bincount(run, self.high - self.low)[run] >= least)
        copied = np.zeros(len(self.ids), bool)
        copied[self.whole] = copies
        # lines follow each other without a gap, as chunks do
        return (np.repeat(gone, self.high - self.low) | np.repeat(copied, np.diff(self.starts))
                | np.repeat(lines & self.long_line, self.line_high - self.line_low))


def remove_repeated_chunks(docs: DataFrame, least: int = LEAST, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Every text without the lines and chunks that it, or one with a smaller key, had before.

    Columns: ``key``, text, n_bytes, n_removed and n_chunks. Within a line, runs of
    repeats of under ``least`` bytes stay, so common phrases do. Whole lines go from
    ``LEAST_LINE`` bytes on, so that short lines of code and lists stay. Copies of whole
    texts go at any length. Null texts become empty.
    Keys are whole numbers, unique and not null.
    """
    texts, table = store(docs, key, text)
    told = ask(texts, lambda row: Chunks(row).question, range_bits(texts), "told")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                chunks = Chunks(row)
                stays = ~chunks.removed(row["told"], least)
                sizes = np.diff(chunks.starts)
                before = np.concatenate([[0], np.cumsum(stays)])[chunks.starts]
                kept = chunks.data[stays].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks.ids),
                     pa.array([kept[a:b].decode() for a, b in zip(before, before[1:])], pa.string()),
                     pa.array(sizes), pa.array(sizes - np.diff(before)),
                     pa.array(np.bincount(chunks.text, minlength=len(sizes)))],
                    ["k", "text", "n_bytes", "n_removed", "n_chunks"])

    result = materialize(told.mapInArrow(
        keep, "k long, text string, n_bytes long, n_removed long, n_chunks long"), "chunk_dedup")
    docs.sparkSession.sql(f"DROP TABLE {table}")
    return result.withColumnRenamed("k", key)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``remove_repeated_chunks`` of all documents."""
    return remove_repeated_chunks(spark.read.parquet(f"{base_dir}/documents.parquet"))
