"""Byte-level BPE: texts to token ids with offsets, and ids back to bytes.

Each match of the split pattern is encoded by itself. Its bytes are written
with one printable character each, the form in which the tokenizers library
holds byte-level vocabularies. Words recur, so every task keeps the ids of the
matches it has met and asks the library only for new ones. Decoding looks up
the bytes of every id in the reversed byte table.

The vocabulary is a file of ranks: base64 of the token's bytes and its rank,
a line each. It has a fixed size, is read once and broadcast.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from clinicflow.llm.workers import tidy

# How a text is split before merging: contractions, words, numbers, symbols, spaces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Matches and bytes of ids that a task remembers before it starts afresh.
REMEMBERED, REMEMBERED_BYTES = 400_000, 64 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a rank file on the machine that starts the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else from U+0100 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return [c for _, c in sorted([(b, chr(b)) for b in printable]
                                 + [(b, chr(256 + i)) for i, b in enumerate(others)])]


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.characters = byte_characters()
        self.character_of = {i: c for i, c in enumerate(self.characters)}
        shown = {token: token.decode("latin-1").translate(self.character_of) for token in ranks}
        # any two tokens that together form a token merge, at the rank of what they form
        merges = [(rank, i, shown[token[:i]], shown[token[i:]]) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.tokenizer = Tokenizer(BPE(vocab={shown[t]: r for t, r in ranks.items()},
                                       merges=[m[2:] for m in sorted(merges)],
                                       cache_capacity=0, ignore_merges=True))
        back = {c: b for b, c in enumerate(self.characters)}
        self.bytes_of = {r: bytes(back[c] for c in shown[t]) for t, r in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        found = self.split(text)
        try:
            return b"".join(map(self.known.__getitem__, found))
        except KeyError:
            pass
        if len(self.known) > REMEMBERED or self.known_bytes > REMEMBERED_BYTES:
            self.forget()
        new = [m for m in set(found) if m not in self.known]
        as_bytes = [m.encode().decode("latin-1").translate(self.character_of) for m in new]
        for match, shown in zip(new, as_bytes):
            ids = np.array(self.tokenizer.encode(shown, add_special_tokens=False).ids, "<u4")
            self.known[match] = ids.tobytes()
            self.known_bytes += 4 * len(ids) + len(match)
        return b"".join(map(self.known.__getitem__, found))

    def forget(self) -> None:
        """Drop the ids of matches met so far."""
        self.known, self.known_bytes = {}, 0

    def decode(self, ids: bytes) -> bytes:
        """Bytes of ids that ``encode`` gave."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def ends(self, ids: bytes, text: str) -> list[int]:
        """For each token, the number of characters of ``text`` begun by its end."""
        sizes = [len(self.bytes_of[i]) for i in np.frombuffer(ids, "<u4").tolist()]
        begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        return np.concatenate([[0], np.cumsum(begins)])[np.cumsum(sizes, dtype=int)].tolist()


_codecs: dict[int, Codec] = {}


def _codec_of(shared) -> Codec:
    """The codec of this worker, made anew only for another vocabulary."""
    number = hash(frozenset(shared.value.items()))
    if number not in _codecs:
        _codecs.clear()
        _codecs[number] = Codec(shared.value)
    return _codecs[number]


def encode_texts(docs: DataFrame, ranks, key: str = "doc_id", text: str = "text",
                 offsets: bool = False, decoded: bool = False) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` of every text, in the order of the text.

    ``ids`` is binary: unsigned 32-bit integers, little-endian. With
    ``offsets``, ``token_ends`` holds the character at which each token ends;
    several tokens of one split character share it. With ``decoded``, a column of
    that name holds the bytes that the ids decode to. A null or empty text has
    no tokens. Other columns of ``docs`` are ignored; ``ranks`` is a broadcast
    of ``read_ranks``.
    """
    names = ["doc_key", "n_tokens", "ids", *["token_ends"] * offsets, *["decoded"] * decoded]

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_of(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [codec.encode(t) for t in texts]
                columns = [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                           pa.array(ids, pa.binary())]
                if offsets:
                    columns.append(pa.array([codec.ends(i, t) for i, t in zip(ids, texts)],
                                            pa.list_(pa.int32())))
                if decoded:
                    columns.append(pa.array([codec.decode(i) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
        codec.forget()

    kind = dict(docs.dtypes)[key]
    out = docs.select(F.col(key), F.col(text)).mapInArrow(
        encode, f"doc_key {kind}, n_tokens long, ids binary"
        + ", token_ends array<int>" * offsets + ", decoded binary" * decoded)
    return out.withColumnRenamed("doc_key", key)


def decode_ids(encoded: DataFrame, ranks) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its column ``ids`` (null: none).

    A cut through the ids may split a character. The bytes are then still
    exact; cast them to text only where a whole text was encoded, or join the
    bytes of the parts first.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_of(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                decoded = [codec.decode(i or b"") for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.binary())],
                    [*part.schema.names, "decoded"])

    kinds = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{kinds}, decoded binary")


def vocabulary(spark: SparkSession, folder: str | None = None):
    """The ranks of the multilingual vocabulary in ``folder`` ($TOKENIZER_DIR), broadcast."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return spark.sparkContext.broadcast(read_ranks(path))


def token_digests(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256 (lower-case hex).
    """
    ranks = vocabulary(spark, folder)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
