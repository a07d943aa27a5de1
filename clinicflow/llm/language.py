"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes deep, learned from
a bounded sample of labelled texts and frozen. A byte costs the logarithm of
its probability in the deepest context in which the language has seen it, plus
the escapes out of the deeper ones. The language that codes a text in the
fewest bits wins.

The trees of all languages are flattened into one sorted table per depth, from
context and byte to the bits in each language, so a whole batch of texts is
scored by a few searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.textbytes import pieces, text_bytes
from clinicflow.llm.workers import tidy

DEPTH = 3
#: Labelled texts learned from, for each language, on average.
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"

# ASCII other than letters becomes a space, so that layout tells nothing
_SYMBOL = np.arange(256, dtype=np.uint32)
_SYMBOL[:128][[not chr(b).isalpha() for b in range(128)]] = 32


def contexts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, every byte with the three before it, and each text's first such code.

    Texts are in lower case, runs of spaces count once, and each text starts
    after three spaces.
    """
    data, starts = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    for low, high in pieces(starts):
        symbols = _SYMBOL[data[starts[low]:starts[high]]]
        begins = starts[low:high + 1] - starts[low]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 32) | (symbols[:-1] != 32)
        keep[begins[:-1][begins[:-1] < len(keep)]] = True
        kept = np.concatenate([[0], np.cumsum(keep)])[begins]
        room = np.full(int(kept[-1]) + DEPTH * (high - low), 32, np.uint32)
        room[np.arange(kept[-1]) + DEPTH * np.repeat(np.arange(1, high - low + 1),
                                                     np.diff(kept))] = symbols[keep]
        codes = room.copy()
        for back in range(1, DEPTH + 1):
            codes[back:] |= room[:-back] << np.uint32(8 * back)
        inside = np.ones(len(room), bool)
        pads = kept[:-1] + DEPTH * np.arange(high - low)
        for back in range(DEPTH):
            inside[pads + back] = False
        yield low, high, codes[inside], kept


@dataclass
class Model:
    """Bits of every known context and byte, and of leaving every known context."""

    languages: list[str]
    codes: list[np.ndarray]    # per depth: context and byte, ascending
    bits: list[np.ndarray]     # per depth: language x code
    known: list[np.ndarray]    # per depth: contexts, ascending
    escapes: list[np.ndarray]  # per depth: language x context

    @staticmethod
    def learn(counts: pd.DataFrame) -> "Model":
        """From columns lang, code (three bytes and the next) and n."""
        languages = sorted(counts["lang"].unique())
        number = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
        full, n = counts["code"].to_numpy().astype(np.uint32), counts["n"].to_numpy(float)
        model = Model(languages, [], [], [], [])
        for depth in range(DEPTH + 1):
            part = full & np.uint32((1 << 8 * (depth + 1)) - 1) if depth < 3 else full
            codes, at = np.unique(part, return_inverse=True)
            seen = np.zeros((len(languages), len(codes)))
            np.add.at(seen, (number, at), n)
            known, context = np.unique(codes >> np.uint32(8), return_inverse=True)
            total, kinds = (np.zeros((len(languages), len(known))) for _ in range(2))
            for i in range(len(languages)):
                total[i] = np.bincount(context, seen[i], len(known))
                kinds[i] = np.bincount(context, seen[i] > 0, len(known))
            escape = np.log2(np.where(kinds > 0, (total + kinds) / np.maximum(kinds, 1), 1))
            if depth:
                shorter = codes & np.uint32((1 << 8 * depth) - 1)
                rest = model.bits[-1][:, np.searchsorted(model.codes[-1], shorter)]
            else:
                rest = np.full(seen.shape, 8.0)
            coded = np.log2(np.maximum((total + kinds)[:, context], 1) / np.maximum(seen, 1))
            model.codes.append(codes)
            model.bits.append(np.where(seen > 0, coded, escape[:, context] + rest))
            model.known.append(known)
            model.escapes.append(escape)
        model.bits = [b.astype(np.float32) for b in model.bits]
        return model

    def score(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits of each text (row) in each language (column)."""
        out = np.zeros((len(starts) - 1, len(self.languages)))
        texts = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        for depth in range(DEPTH, -1, -1):
            part = codes & np.uint32((1 << 8 * (depth + 1)) - 1) if depth < 3 else codes
            at = np.minimum(np.searchsorted(self.codes[depth], part), len(self.codes[depth]) - 1)
            found = self.codes[depth][at] == part
            left = ~found
            missed = part[left] >> np.uint32(8)
            where = np.minimum(np.searchsorted(self.known[depth], missed),
                               len(self.known[depth]) - 1)
            leaves = self.known[depth][where] == missed
            for i in range(len(self.languages)):
                out[:, i] += np.bincount(texts[found], self.bits[depth][i][at[found]], len(out))
                out[:, i] += np.bincount(texts[left], self.escapes[depth][i][where] * leaves,
                                         len(out))
            codes, texts = codes[left], texts[left]
        return out + 8 * np.bincount(texts, minlength=len(out))[:, None]

    def likeliest(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's likeliest language (by number), its probability and the bits it needs."""
        bits = self.score(codes, starts)
        least = bits.min(axis=1)
        return (bits.argmin(axis=1),
                1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), least)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, key: str = "doc_id",
          text: str = "text", lang: str = "lang") -> Model | None:
    """Learn from about ``per_language`` rows of each language, chosen by a hash of the key.

    Rows without text or language are passed over. None if nothing is left.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("lang")
                           ).filter("t is not null and lang is not null")
    share = {r["lang"]: per_language / r["n"]
             for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return None
    rate = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    chosen = rows.filter(F.pmod(F.xxhash64("k"), F.lit(1_000_003)) < rate * 1_000_003)

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, codes, starts in contexts(batch.column("t")):
                langs = batch.column("lang").slice(low, high - low).dictionary_encode()
                of = np.repeat(langs.indices.to_numpy(), np.diff(starts)).astype(np.uint64)
                both, n = np.unique(of << np.uint64(32) | codes, return_counts=True)
                names = langs.dictionary.take(pa.array(both >> np.uint64(32)))
                yield pa.RecordBatch.from_arrays(
                    [names.cast(pa.string()), pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                     pa.array(n)], ["lang", "code", "n"])

    counts = (chosen.select("t", "lang").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    return Model.learn(counts) if len(counts) else None


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``bits_per_byte`` of every row of ``docs``.

    ``score`` is the probability of the language among those learned, all
    equally likely beforehand. Texts that are null or have no letter, and all
    texts if there is no model, are ``und`` with score 0. Other columns of
    ``docs`` are ignored; equal rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @tidy
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, codes, starts in contexts(batch.column(1)):
                best, chance, least = shared.value.likeliest(codes, starts)
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2),
                     pa.array(np.array(shared.value.languages, object)[best], pa.string()),
                     pa.array(chance), pa.array(least / np.maximum(np.diff(starts), 1))],
                    ["k", "letters", "lang_pred", "score", "bits_per_byte"])

    letters: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), letters.alias("letters"))
    if model is None:
        found = rows.select("k", F.lit(False).alias("letters"), F.lit("").alias("lang_pred"),
                            F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    else:
        found = rows.mapInArrow(predict, f"k {dict(docs.dtypes)[key]}, letters boolean, "
                                "lang_pred string, score double, bits_per_byte double")
    return found.select(
        F.col("k").alias(key),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), "bits_per_byte")


def recognized(docs: DataFrame, model: Model | None, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in one of the learned languages.

    That is, it has a letter and its likeliest language a score of ``least`` or more (see
    ``identify``). The rows are judged where they are read, and keep all their columns.
    """
    if model is None:
        return docs.filter(F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    @tidy
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, codes, starts in contexts(batch.column(place)):
                chance = shared.value.likeliest(codes, starts)[1]
                yield batch.slice(low, high - low).filter(pa.array(chance >= least))

    return docs.filter(F.col(text).rlike(r"\p{L}")).mapInArrow(pick, docs.schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out.

    Columns: doc_id, held_out, lang_pred, score, bits_per_byte.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return identify(docs, train(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")
