"""Short codes for vectors: the number of the nearest codebook entry for each part.

The codebooks are learned in rounds of assigning and averaging. To avoid comparing
every part with every entry, the parts of each block of vectors lie in a metric
tree, built from the middle by the anchors hierarchy: some anchors gather the parts
nearest to them, are merged in pairs up to a root, and are split further in the same
way. Every ball keeps the sum and the number of its parts. A round goes down the
tree with a list of the entries that could still be nearest. Where a single entry is
left, the ball is that entry's as a whole, and its parts aren't looked at.

All numbers are whole, so the result doesn't depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Parts in a ball that isn't split.
LEAF = 32
#: Larger whole numbers would make squared distances overflow.
LARGEST = 2 ** 28


def whole_numbers(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``v`` (every component times ``SCALE``, rounded down) and ``label`` of sound vectors.

    Left out are vectors that are null or empty or hold null or non-finite components. Numbers
    beyond ``LARGEST`` (components beyond 65,536) are taken as that.
    """
    def whole(c: Column) -> Column:
        return F.greatest(F.least(F.floor(c * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.select(F.col(key).alias("id"), x.alias("x"), sound.alias("sound"),
                           F.col(label).alias("label"))
            .filter("sound and size(x) > 0")
            .select("id", F.transform("x", whole).alias("v"), "label"))


# -- the tree ----------------------------------------------------------------------------

def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The number of the anchor that each point belongs to.

    Each new anchor is the point farthest from its own anchor, in the widest ball, and
    takes the points that are nearer to it. A point less than half as far from its anchor
    as the new one is can't be nearer, so it isn't measured.
    """
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    centres = [points[0]]
    while len(centres) < count:
        far = int(away.argmax())
        if away[far] == 0:
            break
        apart = np.sqrt(((np.array(centres) - points[far]) ** 2).sum(axis=1))
        near = np.flatnonzero(2 * away >= apart[owner])
        d = np.sqrt(((points[near] - points[far]) ** 2).sum(axis=1))
        taken = d < away[near]
        owner[near[taken]], away[near[taken]] = len(centres), d[taken]
        centres.append(points[far])
    return np.unique(owner, return_inverse=True)[1]


def merged(centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of balls to merge, in order; a merged ball gets the next number.

    The two are taken whose common ball is the smallest.
    """
    n = len(centres)
    centres, radii = np.concatenate([centres, np.zeros((n, centres.shape[1]))]), np.append(radii, np.zeros(n))
    sizes, cost = np.append(sizes, np.zeros(n)), np.full((2 * n, 2 * n), np.inf)

    def compare(at: int, others: np.ndarray) -> None:
        apart = np.sqrt(((centres[others] - centres[at]) ** 2).sum(axis=1))
        cost[at, others] = cost[others, at] = np.maximum(
            (apart + radii[at] + radii[others]) / 2, np.maximum(radii[at], radii[others]))

    for i in range(1, n):
        compare(i, np.arange(i))
    pairs, alive = [], np.arange(n)
    for new in range(n, 2 * n - 1):
        a, b = np.unravel_index(cost[np.ix_(alive, alive)].argmin(), (len(alive),) * 2)
        a, b = alive[a], alive[b]
        pairs.append((int(a), int(b)))
        sizes[new] = sizes[a] + sizes[b]
        centres[new] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / sizes[new]
        radii[new] = max(np.sqrt(((centres[x] - centres[new]) ** 2).sum()) + radii[x] for x in (a, b))
        alive = np.append(alive[(alive != a) & (alive != b)], new)
        compare(new, alive[:-1])
    return pairs


class Tree:
    """Balls over the rows of ``points``: parents stand before their children.

    ``order`` lists the points so that every ball's lie in ``low`` to ``high``.
    """

    FIELDS = ("order", "parent", "leaf", "low", "high", "points", "sums", "sizes", "centres", "radii")

    def __init__(self, points: np.ndarray):
        self.order, self.parent, self.low, self.high, self.placed = [], [], [], [], 0
        self.split(points.astype(float), np.arange(len(points)), -1)
        self.order = np.concatenate(self.order)
        self.parent, self.low, self.high = (np.array(x) for x in (self.parent, self.low, self.high))
        self.leaf = ~np.isin(np.arange(len(self.parent)), self.parent)
        self.points = points[self.order]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])
        self.sums, self.sizes = sums[self.high] - sums[self.low], self.high - self.low
        self.centres = self.sums / self.sizes[:, None]
        self.radii = np.array([np.sqrt(((self.points[a:b] - c) ** 2).sum(axis=1).max())
                               for a, b, c in zip(self.low, self.high, self.centres)])

    def stored(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def loaded(cls, data: bytes) -> Tree:
        tree, found = cls.__new__(cls), np.load(io.BytesIO(data), allow_pickle=False)
        for name in cls.FIELDS:
            setattr(tree, name, found[name])
        return tree

    def add(self, parent: int, size: int) -> int:
        """A ball for the next ``size`` points to be placed."""
        self.parent.append(parent)
        self.low.append(self.placed)
        self.high.append(self.placed + size)
        return len(self.parent) - 1

    def split(self, points: np.ndarray, rows: np.ndarray, parent: int) -> None:
        """Add a ball for ``rows`` and, below it, the hierarchy of their anchors."""
        owner = anchors(points[rows], int(len(rows) ** 0.5) + 1) if len(rows) > LEAF else np.zeros(1, int)
        count = int(owner.max()) + 1
        if count == 1:  # few points, or all alike
            self.add(parent, len(rows))
            self.order.append(rows)
            self.placed += len(rows)
            return
        groups = [rows[owner == a] for a in range(count)]
        centres = np.array([points[g].mean(axis=0) for g in groups])
        radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
        pairs = merged(centres, radii, np.array([len(g) for g in groups]))
        sizes = [len(g) for g in groups]
        for a, b in pairs:
            sizes.append(sizes[a] + sizes[b])
        waiting = [(count + len(pairs) - 1, parent)]
        while waiting:
            ball, above = waiting.pop()
            if ball < count:
                self.split(points, groups[ball], above)
            else:
                me = self.add(above, sizes[ball])
                waiting += [(part, me) for part in pairs[ball - count]]

    def levels(self) -> list[np.ndarray]:
        depth = np.zeros(len(self.parent), np.int64)
        for i, above in enumerate(self.parent[1:], 1):
            depth[i] = depth[above] + 1
        return [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls with the entry nearest to all their points; other points with their nearest entry.

        An entry is struck from a ball's list if another is nearer throughout the ball. What
        is left goes to the balls below. Of equal entries, only the first can be nearest.
        """
        book = entries.astype(float)
        apart, norms = np.sqrt(squared(entries, entries)), (book ** 2).sum(axis=1)
        lists = np.zeros((len(self.parent), len(book)), bool)
        lists[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        split = np.zeros(len(self.parent), bool)
        balls, owner, ends = [], [], []
        for depth, level in enumerate(self.levels()):
            if depth:
                level = level[split[self.parent[level]]]
                lists[level] = lists[self.parent[level]]
            # squared distance from the centre, less a number that is the same for all entries
            away = norms - 2 * self.centres[level] @ book.T
            best = np.where(lists[level], away, np.inf).argmin(axis=1)
            lead = away - np.take_along_axis(away, best[:, None], axis=1)
            slack = 1e-9 * (np.abs(away).max(axis=1, initial=1) + norms.max())
            lists[level] &= lead <= 2 * self.radii[level][:, None] * apart[best] + slack[:, None]
            single = lists[level].sum(axis=1) == 1
            split[level] = ~single & ~self.leaf[level]
            balls.append(level[single])
            owner.append(best[single])
            ends.append(level[~single & self.leaf[level]])
        ends = np.concatenate(ends)
        rows = np.concatenate([np.arange(a, b) for a, b in zip(self.low[ends], self.high[ends])]
                              or [np.empty(0, np.int64)])
        return (np.concatenate(balls), np.concatenate(owner), rows,
                squared(self.points[rows], entries).argmin(axis=1))

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points that each entry is nearest to."""
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        balls, owner, rows, nearest = self.owners(entries)
        np.add.at(sums, owner, self.sums[balls])
        np.add.at(counts, owner, self.sizes[balls])
        np.add.at(sums, nearest, self.points[rows])
        np.add.at(counts, nearest, 1)
        return sums, counts

    def labels(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance to it, for the points in the order they were given."""
        balls, owner, rows, nearest = self.owners(entries)
        label = np.zeros(len(self.points), np.int64)
        for a, b, entry in zip(self.low[balls], self.high[balls], owner):
            label[a:b] = entry
        label[rows] = nearest
        error = ((self.points - entries[label]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return label[back], error[back]


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, in whole numbers."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(axis=1)


# -- learning and coding -----------------------------------------------------------------

def plant(rows: DataFrame) -> DataFrame:
    """``rows`` in blocks, one for each Arrow batch, with a tree for every part of the vectors."""
    fields = dict(rows.dtypes)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch["v"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
                trees = [Tree(part).stored() for part in np.split(vectors, PARTS, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch[c].to_pylist()], pa.list_(batch[c].type)) for c in ("id", "label")]
                    + [pa.array([trees], pa.list_(pa.binary()))], ["ids", "labels", "trees"])

    return rows.mapInArrow(build, f"ids array<{fields['id']}>, labels array<{fields['label']}>, "
                                  "trees array<binary>")


def improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the average, rounded down, of the parts nearest to it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(trees):
                    more = Tree.loaded(tree.as_py()).totals(books[part])
                    sums[part] += more[0]
                    counts[part] += more[1]
        part, entry, at = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (part, entry, at, sums.ravel(), counts[part, entry])],
            ["part", "entry", "at", "total", "n"])

    found = (blocks.select("trees").mapInArrow(add, "part long, entry long, at long, total long, n long")
             .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    out = books.copy()
    for row in found.filter("n > 0").collect():  # one row for each number in the codebooks
        out[row.part, row.entry, row.at] = row.total // row.n
    return out


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of all vectors in ``blocks``."""
    kinds = {c: t.removeprefix("array<").removesuffix(">") for c, t in blocks.dtypes}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = [Tree.loaded(tree.as_py()).labels(books[part])
                         for part, tree in enumerate(batch["trees"][at])]
                digits = np.stack([label for label, _ in found], 1).astype(np.uint8).tobytes().hex()
                width = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][at].values, batch["labels"][at].values,
                     pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string()),
                     pa.array(sum(error for _, error in found))], ["id", "label", "code", "error"])

    return blocks.mapInArrow(look, f"id {kinds['ids']}, label {kinds['labels']}, code string, error long")


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
             label: str = "label") -> DataFrame:
    """A code for every sound vector (see ``whole_numbers``), from codebooks learned from all.

    Columns: the key; code, two hex digits for each of ``PARTS`` equal parts; error, the
    squared distance between vector and entries; label_error, the error of all vectors
    with the same label (nulls together); codebooks_sha256. The codebooks start as the
    parts of the vectors with the ``ENTRIES`` smallest keys. Equally near entries: the
    first counts. All vectors have the length of the first, a multiple of ``PARTS``;
    others are left out. An empty table gives an empty result.
    """
    rows = materialize(whole_numbers(vectors, key, vector, label), "whole_vectors")
    first = rows.orderBy("id", "v").limit(1).select(F.size("v")).collect()
    length = first[0][0] if first else PARTS
    if length % PARTS or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    rows = rows.filter(F.size("v") == length)
    start = [row.v for row in rows.orderBy("id", "v").limit(ENTRIES).collect()]
    books = np.array(start, np.int64).reshape(len(start), PARTS, length // PARTS).transpose(1, 0, 2)
    blocks = materialize(plant(rows), "part_trees")
    for _ in range(ROUNDS if start else 0):
        books = improved(blocks, books)
    out = materialize(coded(blocks, books), "vector_codes")
    totals = materialize(out.groupBy(F.col("label").alias("_label"))
                         .agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (out.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias(key), "code", "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
