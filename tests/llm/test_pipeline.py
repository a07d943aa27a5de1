"""The corpus pipeline and its surrogates. All documents and credentials are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from clinicflow.llm import language, surrogates

ENGLISH = "the patient was seen by the doctor and went home with some advice on food and sleep number "
GERMAN = "der patient wurde vom arzt gesehen und ging mit einigen ratschlägen zu essen und schlaf nach hause nummer "


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    leak = "which of these seven green birds flies over the old wooden bridge at noon"
    rows = [(i, f"{text}{word} {word}x {i} " * 2, lang, 1, "x")
            for i, (text, lang, word) in enumerate([(ENGLISH, "en", "ash"), (GERMAN, "de", "rot")] * 12)]
    rows = [(i, t.replace("seen", f"s{i * 7919}n").replace("home", f"h{i * 31}e").replace("gesehen", f"g{i * 77}n")
             .replace("schlaf", f"s{i * 131}f"), *rest) for i, t, *rest in rows]
    rows += [(100, rows[0][1], "en", 1, None), (101, f"{ENGLISH} so {leak} he said", "en", 1, "x"),
             (102, None, None, None, None), (103, "12 34", "en", 5, "x"),
             (104, f"{ENGLISH} then write to ann.lee@mail.example.com today", "en", 1, "x")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, letters string") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_stopped_run_goes_on_after_its_last_stage(spark, base, tmp_path, monkeypatch):
    whole, stages, calls = {r.doc_id for r in corpus_pipeline.run(spark, base).collect()}, corpus_pipeline.STAGES, []
    assert whole == {*range(24), 104}

    def stops(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("benchmarks", stops), *stages[3:]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, base, str(tmp_path))
    counted = [(name, lambda *a, name=name, stage=stage: calls.append(name) or stage(*a)) for name, stage in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", counted)
    assert {r.doc_id for r in corpus_pipeline.run(spark, base, str(tmp_path)).collect()} == whole
    assert calls == [name for name, _ in stages[2:]]


@pytest.mark.parametrize("held", [0, corpus_pipeline.HELD])
def test_rows_without_an_id_stay(spark, monkeypatch, held):
    monkeypatch.setattr(corpus_pipeline, "HELD", held)
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "doc_id long, text string")
    assert corpus_pipeline.without(docs, docs.filter("doc_id = 1")).count() == 2


def test_documents_are_judged_where_they_are(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = language.train(docs)
    likely = {r.doc_id for r in language.identify(docs, model).filter("lang_pred != 'und' and score >= 0.5").collect()}
    kept = language.recognized(docs, model, 0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == likely
    assert language.recognized(docs, None, 0.5).count() == 0


def test_entities_of_any_length_are_replaced(spark):
    texts = [f"token={'k3Yz' * 25_000} end", f"token={'k3Yz' * 24_999}k3YY end", f"token={'0af9' * 25_000} end",
             f"{'ann.lee7' * 500}@mail.example.com end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.pseudonymize(docs.coalesce(1), "made-up secret").collect()]
    assert len(set(got)) == 4
    for old, new in zip(texts, got):
        assert len(old) == len(new) and old[6:300] != new[6:300] and new.endswith(" end")


def test_no_secret_is_the_same_twice(spark, base):
    def drawn() -> str:
        return surrogates.pseudonymized_documents(spark, base).filter("doc_id = 104").first().text

    assert "ann.lee" not in drawn() and drawn() != drawn()
