"""Ranked search of a corpus by words, with the Best Position Algorithm.

The index holds blocks of documents with the postings of their words. In a block,
each word of a query has a list of documents by falling impact. The lists are read
side by side. A document met in one list is looked up in all others at once, which
gives its whole score and its places there. Where all places of a list up to some
point have been seen, whatever is left can't have more impact than that point. The
search of a block ends when these bounds add up to less than the k-th best score.

A task carries its best scores from block to block, so most blocks end early.
Queries are packed into blocks too, and every block of queries meets every part of
the index, so neither side has to fit in one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.textbytes import pieces, text_bytes, words
from clinicflow.session import materialize

#: Bytes of text in a block of the index; a longer text has a block of its own.
BLOCK_BYTES = 1 << 22
#: Queries in a block, on average.
QUERIES = 2048
#: Places read from every list at first; each further step reads twice as many.
FIRST_STEP = 8
#: Words of all queries that every task may hold at once, at 24 bytes each.
HELD = 1 << 20
#: Queries whose state a task keeps before it passes their results on.
KEPT = 4 * QUERIES

INDEX = ("part int, n_texts long, n_words long, keys binary, sizes binary, terms binary, "
         "ends binary, docs binary, counts binary")


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of ``text`` in rows of bounded size.

    n_texts and n_words count documents with words and their words. keys and sizes: the
    documents' keys (64 bits) and numbers of words. terms: 64-bit hashes of the words,
    ascending. ends, docs and counts: each word's documents and how often they hold it.
    Documents without words, also those without text, are not in the index.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data, starts = text_bytes(batch.column(1))
            for low, high in pieces(starts, BLOCK_BYTES):
                hashes, firsts = words(data[starts[low]:starts[high]],
                                       starts[low:high + 1] - starts[low])
                sizes = np.diff(firsts)
                if not len(hashes):
                    continue
                doc = np.repeat(np.arange(high - low), sizes)
                order = np.argsort(hashes, kind="stable")
                hashes, doc = hashes[order], doc[order]
                new_term = np.append(True, hashes[1:] != hashes[:-1])
                new = np.flatnonzero(new_term | np.append(True, doc[1:] != doc[:-1]))
                terms = np.flatnonzero(new_term[new])
                columns = (keys[low:high].astype("<i8"), sizes.astype("<i4"), hashes[new[terms]],
                           np.append(terms[1:], len(new)).astype("<i4"), doc[new].astype("<i4"),
                           np.diff(np.append(new, len(hashes))).astype("<i4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(keys[low]) & 0x7FFFFFFF], pa.int32()),
                     pa.array([np.count_nonzero(sizes)]), pa.array([len(hashes)])]
                    + [pa.array([c.tobytes()], pa.binary()) for c in columns],
                    [c.split()[0] for c in INDEX.split(", ")])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(index, INDEX)


# -- queries -----------------------------------------------------------------------------

def query_terms(queries: DataFrame) -> DataFrame:
    """``query`` and ``term`` for each different word of ``text``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, firsts = words(*text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), np.diff(firsts))),
                 pa.array(hashes.view(np.int64))], ["query", "term"])

    return queries.select("query", "text").mapInArrow(split, "query long, term long").distinct()


def packed(terms: DataFrame, count: int) -> DataFrame:
    """``terms`` (query, term, weight) in about ``count`` blocks: ``block`` and ``asked``."""
    return (terms.groupBy(F.pmod(F.xxhash64("query"), F.lit(count)).cast("int").alias("block"))
            .agg(F.collect_list(F.struct("query", "term", "weight")).alias("asked")))


def met(index: DataFrame, blocks: DataFrame, count: int) -> DataFrame:
    """Every row of the index with every block of queries.

    Up to ``HELD`` words go to all tasks, and the index stays where it is. If there are
    more, a fixed number of tasks shares the parts of the index, each with a copy of the
    queries.
    """
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    if (blocks.agg(F.sum(F.size("asked"))).first()[0] or 0) <= HELD:
        return left.join(F.broadcast(blocks), "block")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts)).cast("int"))
    right = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.join(right.hint("merge"), ["block", "part"])


class Asked:
    """The queries of a block: their words lie in ``terms`` from ``begins`` on."""

    def __init__(self, rows: pa.StructArray):
        query, term, weight = (c.to_numpy(zero_copy_only=False) for c in rows.flatten())
        order = np.argsort(query, kind="stable")
        self.queries, begins = np.unique(query[order], return_index=True)
        self.begins = np.append(begins, len(query))
        self.terms, self.weights = term[order].view(np.uint64), weight[order]


def column(batch: pa.RecordBatch, name: str, row: int, kind: str) -> np.ndarray:
    return np.frombuffer(batch[name][row].as_buffer(), kind)


def document_counts(index: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """``term`` and ``df``, the number of documents of the index that hold it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                mine = np.unique(Asked(batch["asked"][row].values).terms)
                terms, ends = column(batch, "terms", row, "<u8"), column(batch, "ends", row, "<i4")
                at = np.minimum(np.searchsorted(terms, mine), len(terms) - 1)
                at = at[terms[at] == mine]
                for term, n in zip(terms[at].view(np.int64).tolist(),
                                   np.diff(ends, prepend=0)[at].tolist()):
                    found[term] = found.get(term, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()),
                                          pa.array(found.values(), pa.int64())], ["term", "df"])

    # each word is asked for once, whatever the number of its queries
    once = terms.select(F.col("term").alias("query"), "term", F.lit(0).cast("long").alias("weight"))
    blocks = materialize(packed(once.distinct(), count), "term_blocks")
    return (met(index.select("part", "terms", "ends"), blocks, count)
            .mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")))


# -- the search of one block -------------------------------------------------------------

class Lists:
    """The lists of those words of an index row that are asked for, by falling impact.

    ``impact`` is without a word's weight. ``places`` and ``impacts`` answer for a word
    (by number) and a document at once, through ``keys``.
    """

    def __init__(self, batch: pa.RecordBatch, row: int, wanted: np.ndarray, texts: int, total: int):
        terms, ends = column(batch, "terms", row, "<u8"), column(batch, "ends", row, "<i4").astype(np.int64)
        sizes = column(batch, "sizes", row, "<i4").astype(np.int64)
        self.docs = column(batch, "keys", row, "<i8")
        used = np.flatnonzero(np.isin(terms, wanted))
        self.terms, sizes_of = terms[used], np.diff(ends, prepend=0)[used]
        self.ends = np.cumsum(sizes_of)
        self.begins = self.ends - sizes_of
        term = np.repeat(np.arange(len(used)), sizes_of)
        taken = np.arange(len(term)) + ((ends[used] - sizes_of) - self.begins)[term]
        doc = column(batch, "docs", row, "<i4")[taken].astype(np.int64)
        tf = column(batch, "counts", row, "<i4")[taken].astype(np.int64)
        m = 50 + 50 * sizes * texts // total
        self.keys = term * len(sizes) + doc
        self.impacts = 1_000_000_000 * tf // (1000 * tf + 20 * m[doc])
        order = np.lexsort((-self.impacts, term))
        self.doc, self.impact = doc[order], self.impacts[order]
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Impact and place of every document (down) in the list of every word (across)."""
        wanted = docs[:, None] + terms * len(self.docs)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        there = self.keys[at] == wanted
        return np.where(there, self.impacts[at], 0), self.places[at], there


def best_positions(lists: Lists, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray,
                   docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``scores`` (of ``docs``, by key) and the documents of ``lists``."""
    begins, ends = lists.begins[terms], lists.ends[terms]
    best = begins.copy()  # first place not seen yet, in each list
    seen = np.zeros(len(lists.doc), bool)
    known = np.zeros(len(lists.docs), bool)
    at, step = 0, FIRST_STEP
    while True:
        bound = (weights * np.where(best < ends, lists.impact[np.minimum(best, ends - 1)], 0)).sum()
        if bound == 0 or len(scores) == k and bound < scores[-1]:
            return scores, docs
        rows = (begins[:, None] + np.arange(at, at + step))
        new = np.unique(lists.doc[rows[rows < ends[:, None]]])
        new = new[~known[new]]
        known[new] = True
        impact, place, there = lists.look_up(terms, new)
        seen[place[there]] = True
        total = impact @ weights
        scores, docs = np.append(scores, total[total > 0]), np.append(docs, lists.docs[new[total > 0]])
        order = np.lexsort((docs, -scores))[:k]
        scores, docs = scores[order], docs[order]
        at, step = at + step, 2 * step
        for i in np.flatnonzero(best < ends):
            ahead = seen[best[i]:ends[i]]
            gap = int(ahead.argmin())
            best[i] = ends[i] if ahead[gap] else best[i] + gap


def search(index: DataFrame, queries: DataFrame, k: int = 50, key: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``k`` documents of an index (see ``build_index``) that score highest for each query.

    Columns: the key of the query, rank (from 1), doc_id and score; equal scores go by
    doc_id. A word's weight falls with the number of documents that hold it; a document's
    impact grows with the word's occurrences and falls with its own length. Documents with
    score 0 are left out. Rows of ``queries`` equal in key and text count once; those
    without words give no row.
    """
    asked = materialize(queries.select(F.col(key).alias("key"), F.col(text).alias("text")).distinct()
                        .withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = materialize(query_terms(asked), "query_terms")
    count = -(-asked.count() // QUERIES) or 1
    sizes = index.agg(F.sum("n_texts"), F.sum("n_words")).first()
    texts, total = sizes[0] or 0, sizes[1] or 1
    weight = F.floor(1000 * F.log((2.0 * texts + 2) / (2.0 * F.col("df") + 1)))
    weighted = terms.join(document_counts(index, terms, count), "term").withColumn("weight", weight)
    blocks = materialize(packed(weighted, count), "query_blocks")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.empty(0, np.int64), np.empty(0, np.int64)

        def result() -> pa.RecordBatch:
            sizes = [len(scores) for scores, _ in found.values()]
            scores, docs = (np.concatenate(x) for x in zip(none, *found.values()))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(found), np.int64), sizes)), pa.array(docs),
                 pa.array(scores)], ["query", "doc_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                mine = Asked(batch["asked"][row].values)
                lists = Lists(batch, row, mine.terms, texts, total)
                if len(found) > KEPT:
                    yield result()
                    found = {}
                if not len(lists.terms):
                    continue
                number = np.minimum(np.searchsorted(lists.terms, mine.terms), len(lists.terms) - 1)
                there = lists.terms[number] == mine.terms
                for i, query in enumerate(mine.queries.tolist()):
                    part = slice(mine.begins[i], mine.begins[i + 1])
                    held = there[part]
                    if held.any():
                        found[query] = best_positions(lists, number[part][held], mine.weights[part][held],
                                                      k, *found.get(query, none))
        yield result()

    hits = met(index.drop("n_texts", "n_words"), blocks, count).mapInArrow(
        look, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (hits.withColumn("rank", rank).filter(F.col("rank") <= k).join(asked, "query")
            .select(F.col("key").alias(key), "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    index = materialize(build_index(spark.read.parquet(f"{base_dir}/documents.parquet")), "word_index")
    return search(index, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
