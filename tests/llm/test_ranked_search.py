"""Ranked search against a plain count of all scores. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clinicflow.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def expected(docs: dict[int, str | None], text: str | None, k: int) -> list[tuple[int, int]]:
    held = {key: Counter(words(t)) for key, t in docs.items() if words(t)}
    total, scores = sum(sum(c.values()) for c in held.values()), Counter()
    for term in set(words(text)):
        df = sum(term in c for c in held.values())
        weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
        for key, c in held.items():
            m = 50 + 50 * sum(c.values()) * len(held) // total
            scores[key] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * m))
    return sorted(((key, s) for key, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


def made_up_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    common = [f"w{i}" for i in range(60)]
    return [" ".join(common[min(int(rng.expovariate(0.1)), 59)] for _ in range(rng.randrange(1, 90)))
            for _ in range(count)]


DOCS = dict(enumerate([None, "", "?!", "Ärger ärger W3", "w3 " * 9000 + "rare", *["w1 w2 w3"] * 30,
                       *made_up_texts(400, 1)]))
ITEMS = [(1, "w1 w2 w3"), (2, "W3, w3; w50 rare"), (3, None), (4, "unheard"), (5, "ärger Ärger"),
         (None, "w9"), (1, "w1 w2 w3"), *enumerate(made_up_texts(20, 2), 10)]


@pytest.mark.parametrize("block_bytes, held", [(400, 0), (400, ranked_search.HELD),
                                               (ranked_search.BLOCK_BYTES, 0)])
def test_equals_a_plain_count(spark, monkeypatch, block_bytes, held):
    monkeypatch.setattr(ranked_search, "HELD", held)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "QUERIES", 10)
    docs = spark.createDataFrame(list(DOCS.items()), "doc_id long, text string").selectExpr(
        "*", "1 as part", "2 as term").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "3 as query", "4 as rank")
    got = ranked_search.search(ranked_search.build_index(docs).persist(), items, k=7).collect()
    want = [(key, rank, doc, score) for key, text in set(ITEMS)
            for rank, (doc, score) in enumerate(expected(DOCS, text, 7), 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs), items).collect() == []
    some = spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    assert ranked_search.search(ranked_search.build_index(some), items.limit(0)).collect() == []
