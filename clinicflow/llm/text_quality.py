"""Text quality by ordinal cumulative-link regression.

Graded ratings are modelled as ``P(grade >= k) = sigmoid(w x - b_k)``: one set of
weights over hashed words and word shapes, and a threshold between each two
grades, in ascending order. The model gives every text its expected grade and
the probability of each grade or better, by which to select.

Only the fit uses a sample, of at most about ``SAMPLE`` rated texts. All texts
are scored, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.language import held_out
from clinicflow.llm.textbytes import pieces, shapes, text_bytes, words

#: Rated texts to fit on, on average, if there are more.
SAMPLE = 20_000
#: Hashed features, a power of two.
FEATURES = 1 << 18
#: Rated texts that must hold a feature for it to get a weight.
SUPPORT = 5
#: Standard errors by which the share above some threshold must differ between the
#: texts that hold a feature and all; with this many features, chance seldom gets there.
SIGNAL = 4
ROUNDS, RATE, SHRINK = 150, 0.05, 2e-5


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, distinct hashed features text by text, and the text of each."""
    data, starts = text_bytes(column)
    for low, high in pieces(starts):
        part, begins = data[starts[low]:starts[high]], starts[low:high + 1] - starts[low]
        found = []
        for take, kind in ((words, 0), (shapes, 1)):
            hashes, firsts = take(part, begins)
            hashed = (hashes >> np.uint64(20)) % np.uint64(FEATURES // 2) * np.uint64(2)
            of = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(firsts))
            found.append(of * np.uint64(FEATURES) + hashed + np.uint64(kind))
        both = np.unique(np.concatenate(found)).astype(np.int64)
        yield low, high, both % FEATURES, both // FEATURES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def fit(grades: np.ndarray, found: np.ndarray, texts: np.ndarray) -> "Model":
        """Maximum likelihood by gradient steps on whole numbers of grades from 0 up.

        ``found`` and ``texts`` are the features and the text that each is in.
        """
        top, n = int(grades.max()), len(grades)
        held = np.bincount(found, minlength=FEATURES)
        enough = np.zeros(FEATURES, bool)
        for k in range(top):
            better = (grades > k).astype(float)
            tilt = np.bincount(found, (better - better.mean())[texts], FEATURES)
            enough |= abs(tilt) >= SIGNAL * better.std() * np.sqrt(held)
        enough &= held >= SUPPORT
        found, texts = found[enough[found]], texts[enough[found]]
        # the first threshold, and the logarithms of the distances between the next
        reach = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
        first = -np.log(reach / (1 - reach))
        state = np.concatenate([np.zeros(FEATURES), first[:1],
                                np.log(np.maximum(np.diff(first), 0.1))])
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, ROUNDS + 1):
            weights, gaps = state[:FEATURES], np.exp(state[FEATURES + 1:])
            cuts = np.concatenate([[-np.inf], state[FEATURES] + np.cumsum([0, *gaps]), [np.inf]])
            score = np.bincount(texts, weights[found], n)
            below, above = _sigmoid(cuts[grades] - score), _sigmoid(cuts[grades + 1] - score)
            chance = np.maximum(above - below, 1e-12)
            slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
            by_score = (slope_above - slope_below) / n
            by_cut = (np.bincount(grades, slope_below, top + 1)[1:]
                      - np.bincount(grades, slope_above, top + 1)[:-1]) / n
            slope = np.concatenate([np.bincount(found, by_score[texts], FEATURES) + SHRINK * weights,
                                    [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            state = state - RATE * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return Model(state[:FEATURES],
                     state[FEATURES] + np.cumsum([0, *np.exp(state[FEATURES + 1:])]))

    def tails(self, found: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Probability of each grade from 1 up, or better (columns), for each text."""
        return _sigmoid(np.bincount(texts, self.weights[found], n)[:, None] - self.thresholds)


def train(rated: DataFrame, text: str = "text", grade: str = "grade", key: str = "doc_id",
          sample: int = SAMPLE) -> Model | None:
    """Fit on about ``sample`` rows of ``rated``, chosen by a hash of the key.

    ``grade`` counts from 0. Rows without text or grade are passed over. None if
    fewer than two grades are left.
    """
    rows = rated.select(F.col(key).alias("k"), F.col(text).alias("t"),
                        F.col(grade).cast("int").alias("g")).filter("t is not null and g >= 0")
    rate = min(1.0, sample / max(rows.count(), 1))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, found, texts in features(batch.column("t")):
                cuts = np.searchsorted(texts, np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("g").slice(low, high - low),
                     pa.array([found[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])],
                              pa.binary())], ["g", "f"])

    chosen = (rows.filter(F.pmod(F.xxhash64("k"), F.lit(1_000_003)) < rate * 1_000_003)
              .select("t", "g").mapInArrow(hashed, "g int, f binary").toPandas())
    if chosen["g"].nunique() < 2:
        return None
    found = [np.frombuffer(f, "<i4") for f in chosen["f"]]
    return Model.fit(chosen["g"].to_numpy(), np.concatenate(found),
                     np.repeat(np.arange(len(found)), [len(f) for f in found]))


def grade_texts(docs: DataFrame, model: Model, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key``, ``expected_grade`` and ``tails`` of every row of ``docs``.

    ``tails`` holds the probability of grade 1 or better, of grade 2 or better,
    and so on. A null text is graded like an empty one. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, found, texts in features(batch.column(1)):
                tails = shared.value.tails(found, texts, high - low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(tails.sum(axis=1)),
                     pa.array(list(tails), pa.list_(pa.float64()))], ["k", "expected_grade", "tails"])

    return docs.select(F.col(key).alias("k"), F.col(text)).mapInArrow(
        grade, f"k {dict(docs.dtypes)[key]}, expected_grade double, tails array<double>"
        ).withColumnRenamed("k", key)


def ratings(labels: DataFrame) -> DataFrame:
    """doc_id and grade: 0 toxic, 1 poor, 2 good; null where a label is missing."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, from 0 (toxic) over 1 (poor) to 2 (good).

    Learned from the rated documents that aren't held out. Columns: doc_id,
    held_out, expected_grade, p_clean (not toxic), p_good, and keep: whether good
    is the likelier case. Without ratings of two grades there are no rows.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    rated = ratings(spark.read.parquet(f"{base_dir}/labels.parquet"))
    model = train(docs.join(rated, "doc_id").filter(~held_out()))
    if model is None:
        return spark.createDataFrame([], "doc_id long, held_out boolean, expected_grade double, "
                                         "p_clean double, p_good double, keep boolean")
    tail = F.col("tails")
    return grade_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", tail[0].alias("p_clean"),
        tail[F.size(tail) - 1].alias("p_good"), (tail[F.size(tail) - 1] >= 0.5).alias("keep"))
