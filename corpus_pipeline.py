"""From raw documents to token ids: language, duplicates, benchmarks, personal data, tokens.

Each stage takes what the one before kept, written as Parquet and read again. A run in
a folder of its own can be stopped and goes on after the last finished stage. All stages
but the last return the columns of the documents, further ones included, and keep null
and empty texts, except the first, which drops texts without a letter. An empty table
stays empty.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import byte_bpe, jaccard_join, language, phrase_index, surrogates
from clinicflow.session import materialize, run_folder
from clinicflow.sources.store import TableStore

#: A document stays if its language is at least this likely.
LIKELY = 0.5
#: Ids that every task may hold at once; with more, the documents are shuffled by id.
HELD = 1 << 20


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those named in ``ids``. Texts stay where they are if the ids are few."""
    ids = materialize(ids.select("doc_id"), "dropped_documents")
    return docs.join(F.broadcast(ids) if ids.count() <= HELD else ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is recognized; those without a letter go."""
    return language.recognized(docs, language.train(docs.filter(~language.held_out())), LIKELY)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near-duplicates."""
    return without(docs, jaccard_join.near_duplicates(docs).filter("class_id != doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no ten words in a row, nor a whole shorter item, with the benchmark."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return without(docs, phrase_index.contamination(docs, benchmark).filter("contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; n_chars follows the text.

    The key of the surrogates is drawn for each run and forgotten.
    """
    changed = surrogates.pseudonymize(docs, secrets.token_hex(32))
    length = F.when(F.size("pii_entities") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", length.cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, and the digest of what they decode to."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.vocabulary(spark), decoded=True)
    return encoded.select("doc_id", "n_tokens", "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Apply all stages to the documents.

    ``root`` holds what each stage kept; stages already finished there are not repeated.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    store = TableStore(spark, root or run_folder(spark, "corpus"))
    for name, stage in STAGES:
        if not store.exists(name):
            store.replace(name, stage(spark, docs, base_dir))
        docs = spark.read.parquet(*store.current_paths(name))
    return docs
