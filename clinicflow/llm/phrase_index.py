"""A positional inverted index of a corpus, searched for benchmark passages.

The index is split by document: a row holds the postings of a quarter megabyte of
text, every word's positions in ascending order. It is written once to the
shared work folder and can answer any number of searches without reading the
texts again.

A phrase is looked up from its rarest word in each part of the index: the
positions of that word, moved back by its place in the phrase, are candidate
starts, and the postings of the next rarest words, moved back likewise, thin
them out. With room for a few words between neighbours, the same search finds
passages into which words were inserted.

The passages are packed into blocks, and every block meets every part of the
index, so neither side has to fit in one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.textbytes import pieces, text_bytes, words
from clinicflow.llm.workers import tidy
from clinicflow.session import materialize

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: Other words that may stand between two neighbours of a near match.
SLOP = 3
#: Bytes of text in a row of the index; larger rows burden the JVM's garbage collector.
ROW_BYTES = 1 << 18
#: Bytes of items' text in a block, on average.
BLOCK_BYTES = 1 << 20
#: Candidate starts followed up at once.
TOGETHER = 1 << 18

_PLACES = np.uint64(32)
_BEFORE = 1 << 16  # room for places before the first word


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of ``text`` as rows of binary columns, a row for each piece of a batch.

    keys: 64-bit document keys. firsts: number of each document's first word,
    and the number of words at the end. terms: hashes of the distinct words,
    ascending. ends: end of each word's postings. steps: the postings, as
    distances within each word's list. Null texts have no words.
    """
    @tidy
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data, starts = text_bytes(batch.column(1))
            for low, high in pieces(starts, ROW_BYTES):
                hashes, firsts = words(data[starts[low]:starts[high]],
                                       starts[low:high + 1] - starts[low])
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                ends = np.flatnonzero(np.append(ranked[1:] != ranked[:-1], [True][:len(ranked)])) + 1
                steps = np.diff(order, prepend=0)
                steps[ends[:-1]] = order[ends[:-1]]
                columns = (keys[low:high].astype("<i8"), firsts.astype("<i4"), ranked[ends - 1],
                           ends.astype("<i4"), steps.astype("<i4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.tobytes()], pa.binary()) for c in columns],
                    ["keys", "firsts", "terms", "ends", "steps"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        index, "keys binary, firsts binary, terms binary, ends binary, steps binary")


def build_blocks(items: DataFrame, item: str, text: str) -> DataFrame:
    """The words of ``items`` in rows of bounded size: names, begins (first word of each) and words."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = batch.slice(at, 1).to_pylist()[0]["found"]
                hashes, begins = words(*text_bytes(pa.array([f["text"] for f in found], pa.large_string())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([[f["name"] for f in found]], pa.list_(pa.string())),
                     pa.array([begins.astype("<i8").tobytes()], pa.binary()),
                     pa.array([hashes.tobytes()], pa.binary())], ["names", "begins", "words"])

    wanted = (items.select(F.col(item).cast("string").alias("name"), F.col(text).alias("text"))
              .filter("text is not null").distinct())
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("name", "text"), F.lit(-(-size // BLOCK_BYTES) or 1))
    return (wanted.groupBy(block.alias("block")).agg(F.collect_list(F.struct("name", "text")).alias("found"))
            .select("found").mapInArrow(pack, "names array<string>, begins binary, words binary"))


class Phrases:
    """All windows of a block's items: hashes (0 past a short phrase's end), sizes and items."""

    def __init__(self, row: dict, window: int):
        self.names = row["names"]
        begins, hashes = np.frombuffer(row["begins"], "<i8"), np.frombuffer(row["words"], np.uint64)
        sizes = np.minimum(np.diff(begins), window)
        counts = np.where(sizes > 0, np.diff(begins) - sizes + 1, 0)
        self.items = np.repeat(np.arange(len(counts)), counts)
        self.sizes = sizes[self.items]
        start = np.arange(len(self.items)) + (begins[:-1] - np.cumsum(counts) + counts)[self.items]
        self.terms = np.zeros((len(start), window), np.uint64)
        for k in range(window):
            used = self.sizes > k
            self.terms[used, k] = hashes[start[used] + k]


class Postings:
    """One row of the index."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.firsts = np.frombuffer(row["firsts"], "<i4").astype(np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["ends"], "<i4").astype(np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]])[:len(self.ends)]
        steps = np.frombuffer(row["steps"], "<i4").astype(np.int64)
        summed = np.cumsum(steps)
        sizes = self.ends - self.begins
        self.places = summed - np.repeat(summed[self.begins] - steps[self.begins], sizes)
        # word and position in one number, ascending: the lists of all words on end
        words = np.repeat(np.arange(len(sizes)), sizes)
        self.lists = words.astype(np.uint64) << _PLACES | (self.places + _BEFORE).astype(np.uint64)
        self.text = np.empty(len(words), np.int32)  # the word at each place
        self.text[self.places] = words

    def find(self, wanted: Phrases, slop: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where phrases occur, in parts: their numbers, a word of each match, and if it is exact.

        The words follow each other within one document, with up to ``slop`` others between
        neighbours. The word named is the phrase's rarest; in an exact match, its first.
        """
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, wanted.terms), len(self.terms) - 1)
        used = np.arange(wanted.terms.shape[1]) < wanted.sizes[:, None]
        alive = np.flatnonzero(((self.terms[at] == wanted.terms) | ~used).all(axis=1))
        at, used = at[alive], used[alive]
        counts = np.where(used, (self.ends - self.begins)[at], np.iinfo(np.int64).max)
        order = np.argsort(counts, axis=1, kind="stable")
        ends = np.cumsum(counts[np.arange(len(alive)), order[:, 0]])
        for low in range(0, ends[-1] if len(ends) else 0, TOGETHER):
            number = np.arange(low, min(low + TOGETHER, ends[-1]))
            phrase = np.searchsorted(ends, number, side="right")
            rarest = order[phrase, 0]
            within = number - np.append(0, ends)[phrase]
            found = self.places[self.begins[at[phrase, rarest]] + within]
            for k in range(1, order.shape[1]):  # the lists of the other words, rarest first
                away = order[phrase, k] - order[phrase, 0]
                near, far = found + away, found + away * (1 + slop)
                near, far = np.minimum(near, far), np.maximum(near, far)
                word = at[phrase, order[phrase, k]].astype(np.uint64) << _PLACES
                first = np.searchsorted(self.lists, word | np.maximum(near + _BEFORE, 0).astype(np.uint64))
                stays = ((self.lists[np.minimum(first, len(self.lists) - 1)]
                          <= (word | np.maximum(far + _BEFORE, 0).astype(np.uint64))) & (first < len(self.lists))
                         | ~used[phrase, order[phrase, k]])
                phrase, found = phrase[stays], found[stays]
            rarest, sizes = order[phrase, 0], wanted.sizes[alive[phrase]]
            joined = self.chained(at[phrase], rarest, sizes, found, slop)
            phrase, found, rarest, sizes = phrase[joined], found[joined], rarest[joined], sizes[joined]
            exact = self.chained(at[phrase], rarest, sizes, found, 0) if slop else np.ones(len(found), bool)
            yield alive[phrase], np.where(exact, found - rarest, found), exact

    def chained(self, terms: np.ndarray, anchor: np.ndarray, sizes: np.ndarray, found: np.ndarray,
                slop: int) -> np.ndarray:
        """Whether each phrase's words follow each other through the ``anchor``-th, which is at ``found``.

        Goes from neighbour to neighbour, first to the end of the phrase and then to its start, with
        all places that the word before can have.
        """
        text = np.searchsorted(self.firsts, found, side="right") - 1
        low, high = self.firsts[text], self.firsts[text + 1]
        good = np.ones(len(found), bool)
        for way in (1, -1):
            rows, reach = np.flatnonzero(good), np.ones((np.count_nonzero(good), 1), bool)
            for step in range(1, terms.shape[1]):
                word = anchor[rows] + way * step
                goes_on = (word >= 0) & (word < sizes[rows])
                rows, reach, word = rows[goes_on], reach[goes_on], word[goes_on]
                if not len(rows):
                    break
                wider = np.zeros((len(rows), reach.shape[1] + slop), bool)
                for gap in range(slop + 1):
                    wider[:, gap:gap + reach.shape[1]] |= reach
                place = found[rows, None] + way * (step + np.arange(wider.shape[1]))
                inside = (place >= low[rows, None]) & (place < high[rows, None])
                there = self.text[np.where(inside, place, 0)] == terms[rows, word][:, None]
                reach = wider & inside & there
                good[rows] = reach.any(axis=1)
                rows, reach = rows[good[rows]], reach[good[rows]]
        return good


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text",
           window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Where windows of the items' texts occur in an index made by ``build_index``.

    A row for each document with a near or exact match: doc_key; ``hits``,
    numbers of its words within exact matches; ``items``, ids (as text) of
    items with exact matches; ``near_items``, of those with all words of a
    window in order, up to ``slop`` others between neighbours. An item shorter
    than a window is one window; one without text or words matches nothing, and
    one without id counts for ``hits`` alone.
    """
    kind = "doc_key long, hits array<int>, items array<string>, near_items array<string>"

    @tidy
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["keys"] != keys:  # the next blocks often meet the same part of the index
                    postings, keys = Postings(row), row["keys"]
                asked = Phrases(row, window)
                names = np.array(asked.names, object)
                change, pairs = np.zeros(len(postings.text) + 1, np.int64), []
                for phrase, place, exact in postings.find(asked, slop):
                    np.add.at(change, place[exact], 1)
                    np.add.at(change, place[exact] + asked.sizes[phrase[exact]], -1)
                    of = np.searchsorted(postings.firsts, place, side="right") - 1
                    pairs.append(np.unique(np.stack([of, asked.items[phrase], exact], 1), axis=0))
                pairs = np.unique(np.concatenate([np.empty((0, 3), np.int64), *pairs]), axis=0)
                hit, out = np.cumsum(change) > 0, []
                for doc in np.unique(pairs[:, 0]):
                    _, item, exact = pairs[slice(*np.searchsorted(pairs[:, 0], [doc, doc + 1]))].T
                    low, high = postings.firsts[doc:doc + 2]
                    near, own = ([n for n in names[np.unique(i)] if n is not None]
                                 for i in (item, item[exact == 1]))
                    out.append({"doc_key": postings.keys[doc], "hits": np.flatnonzero(hit[low:high]),
                                "items": own, "near_items": near})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("doc_key", pa.int64()), ("hits", pa.list_(pa.int32())),
                    ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))]))

    blocks = materialize(build_blocks(items, item, text), "phrase_blocks")
    found = index.crossJoin(blocks).mapInArrow(look, kind)
    gathered = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
                for c in ("hits", "items", "near_items")]
    return found.groupBy("doc_key").agg(*gathered)


def word_counts(index: DataFrame) -> DataFrame:
    """doc_key and n_words of every document of the index."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, firsts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(keys, "<i8")),
                     pa.array(np.diff(np.frombuffer(firsts, "<i4")).astype(np.int64))],
                    ["doc_key", "n_words"])

    return index.select("keys", "firsts").mapInArrow(count, "doc_key long, n_words long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  slop: int = SLOP) -> DataFrame:
    """How much of each of ``docs`` stands in texts of ``benchmark``.

    Columns: doc_id, n_words, n_hit (words within a shared window), n_items and
    items_sha256 (items sharing a window; hex digest of their ids, sorted as
    text, with commas), contaminated, n_near_items. Both tables may be empty;
    rows without text have no words. doc_id is unique and not null.
    """
    index = materialize(build_index(docs), "phrase_index")
    found = search(index, benchmark, window=window, slop=slop)
    none = F.array().cast("array<string>")
    items = F.coalesce("items", none)
    hits = F.coalesce(F.size("hits"), F.lit(0)).cast("long")
    return word_counts(index).join(found, "doc_key", "left").select(
        F.col("doc_key").alias("doc_id"), "n_words", hits.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
        F.size(F.coalesce("near_items", none)).cast("long").alias("n_near_items"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """``contamination`` of the documents by the benchmark."""
    return contamination(spark.read.parquet(f"{base_dir}/documents.parquet"),
                         spark.read.parquet(f"{base_dir}/benchmark.parquet"))
