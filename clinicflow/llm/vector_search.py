"""Exact top-k search by inner product, in vertical layout with branch and bound.

Candidates are packed into blocks in which each dimension's values lie side by
side. A query adds up the products of a few dimensions for the whole block,
then drops every candidate that can't reach its k-th best score: what the
remaining dimensions add is at most the product of the two remaining lengths.
Only the survivors go on to the next dimensions.

Queries are packed too. Every block of queries meets every block of candidates
in a task of its own, so neither side has to fit in one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import materialize

#: Vectors in a block of candidates and in one of queries, on average.
CANDIDATES, QUERIES = 8192, 4096
#: Dimensions added between two prunings.
STEP = 16
SCALE = 256

#: Score of a candidate that doesn't count, below any other.
PASSED = -2 ** 62
#: Queries whose first step is taken together.
TOGETHER = 128

_EXACT = 2.0 ** 53


def quantized(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v``: every component times 256, rounded down.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    """
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), x.alias("x"), sound.alias("sound"))
            .filter("sound and size(x) > 0 and id is not null")
            .select("id", F.transform("x", lambda c: F.floor(c * SCALE)).alias("v")))


def blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Pack ``rows`` into about ``count`` rows: block, dims, ids and values by dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            places = np.stack([table["block"].to_numpy(), table["dims"].to_numpy()], 1)
            cuts = np.flatnonzero((np.diff(places, axis=0) != 0).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(places)]):
                if low == high:
                    continue
                part = table.slice(low, high - low).combine_chunks()
                values = part["v"].chunk(0).flatten().to_numpy().reshape(high - low, -1)
                yield pa.RecordBatch.from_arrays(
                    [part["block"].chunk(0).slice(0, 1), part["dims"].chunk(0).slice(0, 1),
                     pa.array([part["id"].to_numpy().tobytes()], pa.binary()),
                     pa.array([np.ascontiguousarray(values.T).tobytes()], pa.binary())],
                    [name, "dims", f"{name}_ids", f"{name}_values"])

    placed = rows.select(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"),
                         F.size("v").alias("dims"), "id", "v")
    return (placed.repartition(count, "block").sortWithinPartitions("block", "dims")
            .mapInArrow(pack, f"{name} int, dims int, {name}_ids binary, {name}_values binary"))


def best_in_block(query: np.ndarray, scores: np.ndarray, k: int, values: np.ndarray,
                  rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the candidates that may be among the ``k`` best.

    ``values`` is dimension x candidate and ``rest`` the candidates' length from
    each step on. ``scores`` has the sums over the first step, or the smallest
    number for a candidate to pass over. The full scores of the ``k`` best so far
    are the bar that the others must be able to reach.
    """
    alive = np.arange(len(scores))
    if len(scores) > k:
        ahead = np.argpartition(scores, -k)[-k:]
        if scores[ahead].min() > PASSED:
            bar = (query @ values[:, ahead]).min()
            left = np.sqrt(np.cumsum(query[::-1].astype(float) ** 2)[::-1])
            for at in range(STEP, len(query), STEP):
                stays = scores + (rest[at // STEP] * (left[at] * (1 + 1e-9)) + 1) >= bar
                if 2 * np.count_nonzero(stays) < len(alive):  # else moving them costs more
                    alive, scores = alive[stays], scores[stays]
                    values, rest = values[:, stays], rest[:, stays]
                scores = scores + query[at:at + STEP] @ values[at:at + STEP]
            return alive, scores
    alive = alive[scores > PASSED]
    return alive, query @ values[:, alive]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each of ``queries``.

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller id
    and a row isn't its own answer. Scores are inner products of the quantized
    vectors (see ``quantized``), as whole numbers. Only vectors of equal length
    are compared. Ids are unique.
    """
    candidates = materialize(quantized(vectors, key, vector), "vectors")
    asked = quantized(queries, key, vector)
    n, m = -(-candidates.count() // CANDIDATES) or 1, -(-asked.count() // QUERIES) or 1
    left = blocks(candidates, n, "c").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    right = blocks(asked, m, "q").withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            dims = row["dims"]
            ids, numbers = (np.frombuffer(row[x], "<i8") for x in ("c_ids", "q_ids"))
            values, asked = (np.frombuffer(row[x], "<i8").reshape(dims, -1)
                             for x in ("c_values", "q_values"))
            floats = values.astype(float), asked.astype(float)
            squares = floats[0] ** 2
            rest = np.sqrt(np.stack([squares[at:].sum(axis=0) for at in range(0, dims, STEP)]))
            longest = np.sqrt((floats[1] ** 2).sum(axis=0).max()) * rest[0].max()
            if longest < _EXACT:  # sums in floating point are then exact, and faster
                values, asked = floats
            out = []
            for i, number in enumerate(numbers):
                if i % TOGETHER == 0:
                    first = asked[:STEP, i:i + TOGETHER].T @ values[:STEP]
                scores = first[i % TOGETHER]
                scores[ids == number] = PASSED
                alive, scores = best_in_block(asked[:, i], scores, k, values, rest)
                keep = ids[alive] != number
                alive, scores = alive[keep], scores[keep]
                best = np.lexsort((ids[alive], -scores))[:k]
                out.append((np.full(len(best), number), ids[alive][best],
                            scores[best].astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    # a task for each pair of blocks: they are small, but not the work on them
    left, right = (x.repartition(n * m, "c", "q") for x in (left, right))
    found = left.join(right, ["c", "q", "dims"]).mapInArrow(
        score, "query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))),
                   1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"),
                    (-F.col("b.s")).alias("score")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))
