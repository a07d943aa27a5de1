"""Each operator against brute force, an exact round trip or held-out rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from clinicflow.llm import (byte_bpe, chat, chunk_dedup, jaccard_join, language, long_matches,
                            phrase_index, surrogates, text_quality, vector_search)

WORDS = [a + b for a in ("ba", "ko", "lu", "mer", "ti", "zan", "fro") for b in ("da", "nel", "rus", "vi", "xo")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and null, empty, wordless and short texts."""
    long, passage = prose(1, 300), prose(2, 60)
    texts = [long, long, long + " end", "new " + long, passage + prose(3, 90), prose(4, 80) + passage,
             None, "", "?!", "one", "one", "é" * 70, "x" + "é" * 70, prose(5, 4000)]
    texts += [prose(100 + i, 120) for i in range(30)]
    # extra columns with the names of the operators' own
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "1 as doc", "2 as piece", "3 as tokens").repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for key, text in texts_of(docs).items():
        words = "".join(c if c.isalnum() else " " for c in text).lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    for row in jaccard_join.near_duplicates(docs).collect():
        mine = sets[row.doc_id]
        links = [k for k, s in sets.items() if mine and k != row.doc_id
                 and len(mine & s) >= 0.8 * len(mine | s)]
        assert (row.n_links, row.class_id) == (len(links), min([row.doc_id, *links]))


def test_long_matches_equal_brute_force(docs):
    seen: set[bytes] = set()
    got = {r.doc_id: r for r in long_matches.remove_long_matches(docs, with_text=True).collect()}
    for key, text in sorted(texts_of(docs).items()):
        data = text.encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, s in enumerate(strings):
            gone[i:i + 50] |= s in seen
        seen.update(strings)
        assert got[key].kept == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert got[key].n_removed == gone.sum()


def test_repeated_passages_go_and_other_texts_stay(docs):
    got = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    texts = texts_of(docs)
    assert got[1].text == "" and got[3].n_removed > 0.9 * got[3].n_bytes
    assert 200 < got[5].n_removed <= len(prose(2, 60))
    assert all(got[k].text == texts[k] for k in (0, 4, 6, 7, 8, 13, *range(14, 44)))


def test_repeated_licence_lines_and_copies_of_any_length_go(spark):
    line = "Copyright the authors. All rights reserved."
    texts = ["A short text.", "A short text.", f"{prose(1, 9)}\n{line}", f"\n\n  {line}\r\n\n{prose(2, 9)}\n\n",
             f"{prose(3, 9)}\n\n{line}\n{prose(4, 9)}", f"{prose(5, 5)} {line}", "a\n\nb\n", "a\n\nb\n", " \n", " \n",
             None, "", f"\n{prose(6, 9)}\n \n{prose(7, 9)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    changed = {1: "", 3: f"{prose(2, 9)}\n\n", 4: f"{prose(3, 9)}\n\n{prose(4, 9)}", 7: "", 9: "", 10: ""}
    assert got == {i: changed.get(i, t) for i, t in enumerate(texts)}


def test_code_and_lists_stay_whole(spark):
    program = "def a(x):\n    if x:\n        return None\n    for i in x:\n        if i:\n            return None\n    return x\n"
    braces = "int main() {\n  if (a) {\n    b();\n  }\n  if (c) {\n    b();\n  }\n}\n"
    lists = ["- milk\n- bread\n- milk\n- eggs\n- bread\n", "- bread\n- eggs\n- milk\n"]
    texts = [program, braces, *lists, f"{program}{braces}", lists[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    assert [got[i] for i in range(4)] == texts[:4] and got[5] == ""


def test_passages_repeated_within_a_text_go(spark):
    passage, line = prose(1, 60), prose(2, 30)
    texts = [f"{prose(3, 40)} {passage} {prose(4, 40)} {passage} {prose(5, 40)}", f"{line}\n{prose(6, 9)}\n{line}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    assert 200 < got[0].n_removed <= len(passage) + 2 and passage in got[0].text
    assert got[1].text == f"{line}\n{prose(6, 9)}\n"


def test_phrases_and_near_phrases(spark, docs):
    words = prose(5, 4000).split()
    items = spark.createDataFrame(
        [("exact", " ".join(words[100:130])), ("edited", " ".join([*words[200:205], "so", *words[205:209]])),
         ("short", "One"), ("none", "so so so"), ("null", None), (None, "one")], "item_id string, text string")
    got = {r.doc_id: r for r in phrase_index.contamination(docs, items).collect()}
    assert (got[13].n_words, got[13].n_hit, got[13].n_items) == (4000, 30, 1)
    assert got[9].contaminated and got[10].n_items == 1 and not got[14].contaminated
    assert not any(r.contaminated for r in phrase_index.contamination(docs, items.limit(0)).collect())


def follows(text: list[str], item: list[str], at: int, slop: int) -> bool:
    """Whether ``item`` starts at ``at`` in ``text``, with up to ``slop`` words between neighbours."""
    return text[at] == item[0] and (len(item) == 1 or any(
        follows(text, item[1:], b, slop) for b in range(at + 1, min(at + 2 + slop, len(text)))))


@pytest.mark.parametrize("row_bytes", [40, 1 << 18])
def test_phrases_equal_brute_force_however_packed(spark, monkeypatch, row_bytes):
    monkeypatch.setattr(phrase_index, "ROW_BYTES", row_bytes)
    monkeypatch.setattr(phrase_index, "TOGETHER", 50)
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcd", k=rng.choice([0, 1, 3, 9, 30]))) for _ in range(120)]
    items = {i: rng.choices("abcd", k=rng.choice([1, 2, 4, 5, 7])) for i in range(12)}
    items |= {12: ["a", "a", "a", "a"], 13: [], 14: ["so", "so"]}
    docs = spark.createDataFrame(list(enumerate([*texts, None, "so"])), "doc_id long, text string").coalesce(1)
    asked = spark.createDataFrame([(str(i) if i else None, " ".join(w)) for i, w in items.items()],
                                  "item_id string, text string")
    got = {r.doc_id: r for r in phrase_index.contamination(docs, asked, window=4, slop=1).collect()}
    for key, text in enumerate([*texts, "", "so"]):
        words, hit, exact, near = text.split(), set(), set(), set()
        for i, item in items.items():
            for window in [item[j:j + 4] for j in range(max(1, len(item) - 3))] if item else []:
                for at in range(len(words)):
                    if follows(words, window, at, 0):
                        hit |= set(range(at, at + len(window)))
                        exact.add(i)
                    if follows(words, window, at, 1):
                        near.add(i)
        ids = ",".join(sorted(str(i) for i in exact if i))
        assert (got[key].n_words, got[key].n_hit) == (len(words), len(hit))
        assert (got[key].n_items, got[key].n_near_items) == (len(exact - {0}), len(near - {0}))
        assert got[key].items_sha256 == hashlib.sha256(ids.encode()).hexdigest()


def test_phrases_are_packed_and_searched_outside_the_driver(spark, docs, monkeypatch):
    items = spark.createDataFrame([(f"i{i}", prose(100 + i, 40)) for i in range(30)], "item_id string, text string")
    whole = sorted(phrase_index.contamination(docs, items).collect())
    assert sum(r.contaminated for r in whole) == 30
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 500)
    assert phrase_index.build_blocks(items, "item_id", "text").count() > 5
    monkeypatch.setattr(type(items), "toLocalIterator", None)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(phrase_index.contamination(docs, items).collect()) == whole
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_language_of_unseen_texts(spark):
    def text(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))

    rows = [(i, text(i, "aeioklm" if i % 2 else "uyöbdgt"), "aa" if i % 2 else "bb") for i in range(60)]
    rows += [(90, None, "aa"), (91, "12 !?", "aa"), (92, "aeio", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 40"))
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert all(got[i] == ("aa" if i % 2 else "bb") for i in range(60))
    assert (got[90], got[91], got[92]) == ("und", "und", "aa")
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_grades_of_unseen_texts(spark):
    rows = [(i, prose(i, 40) + (" awful", " dull", "")[i % 3], i % 3) for i in range(600)]
    rated = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, grade int")
    model = text_quality.train(rated.filter("doc_id < 450 or doc_id >= 900"))
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r.expected_grade for r in text_quality.grade_texts(rated, model).collect()}
    assert np.mean([round(got[i]) == i % 3 for i in range(450, 600)]) > 0.95 and len(got) == 602


def test_surrogates_are_distinct_consistent_and_of_the_same_form(spark):
    key = b"k" * 32
    assert {surrogates.permuted(i, 1000, key, "t") for i in range(1000)} == set(range(1000))
    for kind, one, other in [("email", "Ana.1@mail.example.com", "ana.1@mail.example.com"),
                             ("phone", "+1 (383) 555-6083", "13835556083"), ("name", "Ana", "ANA")]:
        first, second = surrogates.surrogate(kind, one, key), surrogates.surrogate(kind, other, key)
        assert first.lower() != one.lower()
        assert [c for c in first.lower() if c.isalnum()] == [c for c in second.lower() if c.isalnum()]
    card = surrogates.surrogate("card", "4111 1111 1111 1111", key)
    digits = card.replace(" ", "")
    assert surrogates.check_digit(digits[:-1]) == digits[-1] and card[4] == " "
    texts = ["mail ana.1@mail.example.com now", "number 1234567890123456 in 2024: 3.14", None, ""]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, pii_entities int")
    got = [r.text for r in surrogates.pseudonymize(docs.coalesce(1), "secret").collect()]
    assert "ana.1" not in got[0] and got[0].endswith(" now") and got[1:] == texts[1:]


def test_names_keep_their_surrogates_and_other_words_stay():
    # the people are made up for this test
    def change(text):
        return surrogates.replace_entities(text, b"k" * 32)[0]

    anna, weber = (surrogates.surrogate("name", w, b"k" * 32) for w in ("Anna", "Weber"))
    for text in ["Mrs Anna Weber called. Weber said Anna's car is here", "Weber came. Mr Weber went home",
                 "Prof. Dr. Anna Anna Anna Weber sat", "Herr und Frau Weber", "Frau von der Weber kam"]:
        assert change(text) == text.replace("Anna", anna).replace("Weber", weber)
    assert change("Dr. J. R. Weber sat").endswith(f". {weber} sat")
    got, found = surrogates.replace_entities("Mr O'Brien met O'Brien's son, 김 and Anna@mail.example.com", b"k" * 32)
    assert [e["kind"] for e in found] == ["name", "name", "email"] and found[0]["surrogate"] == found[1]["surrogate"]
    assert all(got[e["start"]:e["end"]] == e["surrogate"] for e in found)


def test_access_keys_of_letters_only_are_replaced():
    made_up = "AKIA" + "ABCDEFGH" * 2  # no real key
    got, found = surrogates.replace_entities(f"the key {made_up} is old", b"k" * 32)
    assert made_up not in got and [e["kind"] for e in found] == ["access_key"]


def test_tokens_equal_tiktoken_and_decode(spark):
    texts = ["Hello  wörld's 123\n\n", "中文 😀a", "aaaaaaaaaaaa----", "", None, " \t x", "ab" * 500]
    ranks = byte_bpe.vocabulary(spark)
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, offsets=True), ranks).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert r.decoded.decode() == text and (r.token_ends or [0])[-1] == len(text)


def test_top_k_equals_brute_force(spark):
    rng = np.random.RandomState(3)
    rows = [(i, (rng.randint(-9, 9, 40) / 16).tolist()) for i in range(300)]
    odd = [(900, None), (901, [float("nan")] * 40), (902, [None] * 40), (903, [])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0")).collect()}
    values = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    for query in range(0, 300, 50):
        best = sorted((-int(values[i] @ values[query]), i) for i in range(300) if i != query)[:5]
        assert [got[query, r + 1] for r in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 30


def test_chats_are_repaired_at_least_cost(spark):
    assert chat.repair(("user", "assistant"))[0] == 0
    assert chat.repair(("user", "user", "assistant")) == (chat.MERGE, (("user", (0, 1)), ("assistant", (2,))))
    assert chat.repair(("assistant",)) == (chat.INSERT, (("user", ()), ("assistant", (0,))))
    turns = spark.createDataFrame([(1, 0, "human", "hi <|end|>"), (1, 1, None, "yes"), (1, 1, None, "yes"),
                                   (2, None, "user", None), (None, 0, "user", "lost")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.chat for r in chat.format_chats(turns).collect()}
    assert got == {1: "<|user|>\nhi < |end|>\n<|end|>\n<|assistant|>\nyes\n<|end|>\n",
                   2: "<|user|>\n\n<|end|>\n"}


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns
