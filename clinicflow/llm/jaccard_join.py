"""Near-duplicate texts: an n-gram Jaccard join over chosen paths.

Texts are sets of five-word shingles. Two sets that share most of their tokens
also tend to share the token that comes first in a random order. Each run sends
every set down two such orders, so that it lands in two groups named by the
tokens found, and splits groups that are still large in the same way again.
Groups small enough, and those that won't split since their sets are alike,
are compared by brute force. A run misses a pair at the threshold with a
probability that doesn't depend on the depth; runs repeat until the target
recall is reached.

Copies (equal sets) are joined beforehand and take part once. No step emits the
pairs within a group: a comparison returns, for each of its sets, how many
links it has and the smallest set it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.textbytes import mix, pieces, text_bytes, words
from clinicflow.llm.workers import tidy
from clinicflow.operators.components import components_of_edges
from clinicflow.session import materialize

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Sets in a group that needs no further split, and in a block of a larger one.
SMALL, BLOCK = 256, 512
#: Splits after which a large group is compared in blocks.
DEPTH = 3


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``.

    A pair survives a split in two orders with chance 1 - (1 - s q)**2, where q
    is the chance to survive the splits below; q is at least (2 s - 1) / s**2.
    """
    least = min(1.0, (2 * similarity - 1) / similarity ** 2)
    return 1 if least >= recall else math.ceil(math.log(1 - recall) / math.log(1 - least))


def _places(runs: int) -> int:
    """Orders in which a set's first token is needed: 2 + 4 + 8 ... for each run."""
    return runs * (2 ** (DEPTH + 1) - 2)


def shingle_sets(docs: DataFrame, runs: int, key: str = "doc_id", text: str = "text",
                 size: int = SHINGLE) -> DataFrame:
    """``doc``, ``same`` (equal for equal sets), ``path`` (first tokens) and ``tokens`` of each text.

    ``tokens`` is binary: distinct 32-bit hashes, ascending. A text of fewer
    words, but not none, has one shingle of them all. Texts without words are
    left out.
    """
    rng = np.random.RandomState(7)
    orders = rng.randint(0, 1 << 32, (2, _places(runs)), dtype=np.uint64).astype(np.uint32)
    orders[0] |= 1

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for low, high in pieces(starts):
                found, firsts = words(data[starts[low]:starts[high]],
                                      starts[low:high + 1] - starts[low])
                if not len(found):
                    continue
                padded = np.concatenate([found, np.zeros(size, np.uint64)])
                of = np.repeat(np.arange(high - low), np.diff(firsts))
                at = np.arange(len(found))
                joint = np.zeros(len(found), np.uint64)
                for i in range(size):
                    inside = at + i < firsts[of + 1]
                    joint = joint * np.uint64(0x9E3779B97F4A7C15) + np.where(
                        inside, padded[i:len(found) + i], np.uint64(0))
                # a shingle starts at each word that has enough after it, and at a short text's first
                whole = (at + size <= firsts[of + 1]) | (at == firsts[of])
                both = np.unique(of[whole].astype(np.uint64) << np.uint64(32)
                                 | mix(joint[whole]) >> np.uint64(32))
                tokens, of = both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)
                texts, begins = np.unique(of, return_index=True)
                path = np.stack([np.minimum.reduceat((tokens ^ x) * a, begins)
                                 for a, x in orders.T], axis=1)
                spread = mix(tokens.astype(np.uint64))
                same = np.stack([np.add.reduceat(spread, begins),
                                 np.add.reduceat(mix(spread), begins)], axis=1)
                ends = np.append(begins[1:], len(tokens))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(low + texts)),
                     pa.array([row.tobytes() for row in same], pa.binary()),
                     pa.array(list(path.view(np.int32)), pa.list_(pa.int32())),
                     pa.array([tokens[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc", "same", "path", "tokens"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        cut, "doc long, same binary, path array<int>, tokens binary")


def groups(sets: DataFrame, runs: int) -> DataFrame:
    """``doc``, ``node`` and ``n`` (sets in the node) for all groups to be compared."""
    def split(rows: DataFrame, level: int) -> DataFrame:
        # the branches of run r and branch b so far are numbered one after another on each level
        below = F.transform(F.array(F.lit(0), F.lit(1)), lambda i: F.col("branch") * 2 + i)
        offset = runs * (2 ** level - 2)
        return rows.withColumn("branch", F.explode(below)).select(
            "doc", "path", "branch",
            F.xxhash64("node", "branch", F.col("path")[F.col("branch") + offset]).alias("node"))

    rows = (sets.select("doc", "path", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
                        .alias("branch")).withColumn("node", F.lit(0).cast("long")))
    done = []
    for level in range(1, DEPTH + 1):
        rows = materialize(split(rows, level), "paths")
        sizes = materialize(rows.groupBy("node").agg(
            F.count("*").alias("n"), F.sum(F.hash("doc").cast("long")).alias("a"),
            F.bit_xor(F.xxhash64("doc")).alias("b")).filter("n > 1"), "group_sizes")
        last = level == DEPTH
        # groups of the same members need only one comparison
        chosen = (sizes.filter(F.lit(last) | (F.col("n") <= SMALL))
                  .groupBy("n", "a", "b").agg(F.min("node").alias("node")))
        done.append(rows.join(chosen, "node").select("doc", "node", "n"))
        if not last:
            # written down, so that their true number decides how they are joined
            large = materialize(sizes.filter(F.col("n") > SMALL).select("node"), "large_groups")
            rows = rows.join(large, "node")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _shared(sets: list[np.ndarray], others: list[np.ndarray] | None) -> np.ndarray:
    """Number of tokens that each of ``sets`` shares with each of ``others`` (or of ``sets``)."""
    every = sets + (others or [])
    _, at, n = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    of = np.repeat(np.arange(len(every)), [len(s) for s in every])
    common = n[at] > 1  # the others can't be shared
    columns, at = np.unique(at[common], return_inverse=True)
    order = np.argsort(at, kind="stable")
    at, of = at[order], of[common][order]
    out = np.zeros((len(sets), len(others or sets)), np.float32)
    width = max(1, (4 << 20) // len(every))
    for low in range(0, len(columns), width):
        a, b = np.searchsorted(at, [low, low + width])
        has = np.zeros((len(every), min(width, len(columns) - low)), np.float32)
        has[of[a:b], at[a:b] - low] = 1
        out += has[:len(sets)] @ (has[len(sets):] if others else has).T
    return out


def links_in_group(node: int, rows: list[dict], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows``: links that this group counts, and the smallest row it hangs on.

    Rows have doc, tokens, copies, nodes (all groups they are compared in) and
    side. Rows of side 0 are compared with each other, or with those of side 1
    if there are any. A pair that meets in several groups counts in the smallest.
    """
    left = [i for i, r in enumerate(rows) if r["side"] == 0]
    right = [i for i, r in enumerate(rows) if r["side"] == 1]
    sets = [np.frombuffer(r["tokens"], np.uint32) for r in rows]
    size = np.array([len(s) for s in sets])
    shared = _shared([sets[i] for i in left], [sets[i] for i in right] or None)
    if not right:
        right = left
        np.fill_diagonal(shared, 0)
    alike = shared >= similarity * (size[left][:, None] + size[right] - shared) - 1e-3
    alike &= shared > 0
    counts, least = np.zeros(len(rows), np.int64), np.array([r["doc"] for r in rows])
    if not alike.any():
        return counts, least
    nodes = np.concatenate([r["nodes"] for r in rows]).astype(np.int64)
    of = np.repeat(np.arange(len(rows)), [len(r["nodes"]) for r in rows])
    own = alike.copy()
    for other in np.unique(nodes[nodes < node]):
        there = np.zeros(len(rows), bool)
        there[of[nodes == other]] = True
        if there[left].any() and there[right].any():
            own[np.ix_(there[left], there[right])] = False
    copies = np.array([r["copies"] for r in rows])
    counts[left] += own @ copies[right]
    if right is not left:
        counts[right] += own.T @ copies[left]
    most = np.iinfo(np.int64).max
    while True:  # spread the smallest of each connected part
        new = least.copy()
        new[left] = np.minimum(new[left], np.where(alike, least[right], most).min(axis=1))
        new[right] = np.minimum(new[right], np.where(alike, new[left][:, None], most).min(axis=0))
        if (new == least).all():
            return counts, least
        least = new


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` of every row of ``docs``.

    Two texts are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``; each such pair is found with probability ``recall`` or
    more. ``n_links`` counts the other texts linked to a text. ``class_id`` is the
    smallest key that can be reached over links; the text's own if it has none.
    Texts that are null or have no words have no links. Keys are whole numbers,
    unique and not null.
    """
    runs = runs_for(recall, similarity)
    sets = materialize(shingle_sets(docs, runs, key, text), "shingle_sets")
    same = materialize(sets.groupBy("same").agg(F.min("doc").alias("first"),
                                                F.count("*").alias("copies")), "copies")
    firsts = same.select(F.col("first").alias("doc"), "copies")
    met = materialize(groups(sets.select("doc", "path").join(firsts, "doc", "left_semi"), runs),
                      "groups")
    # groups over BLOCK are cut into blocks, and every two blocks meet once
    cuts = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("doc"), cuts).cast("int")
    placed = met.groupBy("doc").agg(
        F.collect_list(F.struct("node", cuts.alias("cuts"), mine.alias("mine"))).alias("met"))
    # both sides grow with the corpus, so neither is ever broadcast
    rows = (sets.select("doc", "tokens").join(placed.join(firsts, "doc").hint("merge"), "doc")
            .select("doc", "tokens", "copies", F.col("met.node").alias("nodes"),
                    F.explode("met").alias("m"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("m.cuts") - 1)))
            .select(F.col("m.node").alias("node"), F.least("m.mine", "other").alias("i"),
                    F.greatest("m.mine", "other").alias("j"),
                    (F.col("m.mine") > F.col("other")).cast("int").alias("side"),
                    "doc", "copies", "nodes", "tokens"))

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: list[dict]) -> pa.RecordBatch:
            pair = rows[0]["i"] != rows[0]["j"]
            if len(rows) < 2 or pair and len({r["side"] for r in rows}) < 2:
                counts, least = np.zeros(len(rows), np.int64), [r["doc"] for r in rows]
            else:
                counts, least = links_in_group(rows[0]["node"], rows, similarity)
            return pa.RecordBatch.from_arrays(
                [pa.array([r["doc"] for r in rows]), pa.array(counts), pa.array(least)],
                ["doc", "links", "least"])

        open_rows: list[dict] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                for row in batch.slice(at, 1000).to_pylist():
                    if open_rows and any(row[x] != open_rows[0][x] for x in ("node", "i", "j")):
                        yield finished(open_rows)
                        open_rows = []
                    open_rows.append(row)
        if open_rows:
            yield finished(open_rows)

    found = materialize(
        rows.repartition("node", "i", "j").sortWithinPartitions("node", "i", "j")
        .mapInArrow(compare, "doc long, links long, least long")
        .groupBy("doc", "least").agg(F.sum("links").alias("links")), "links")
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    classes = components_of_edges(found, "doc", "least")
    of_first = materialize(
        same.join(links, F.col("first") == F.col("doc"), "left").drop("doc")
        .join(classes, F.col("first") == F.col("node"), "left")
        .select("same", F.coalesce("component", "first").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    of_doc = sets.select("doc", "same").join(of_first, "same").drop("same")
    return docs.select(F.col(key)).join(of_doc, F.col(key) == F.col("doc"), "left").select(
        key, F.coalesce("class_id", key).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """``near_duplicates`` of all documents."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
