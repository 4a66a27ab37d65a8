"""Learned operators by held-out accuracy on words made up for the tests."""

import random

import numpy as np
import pytest

from hoopframe.llm import language, toxicity
from pyspark.sql import functions as F


def made_up_documents(spark, n=700):
    """Texts of random syllables; the toxic ones hold some compound of an
    invented insult, mostly one that no other text has."""
    rng = random.Random(6)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 400))]
        toxic = i % 4 == 0
        if toxic:
            for at in range(5, len(words), 30):
                words[at] = "zworx" + "".join(rng.choices(syllables, k=2))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_unseen_compounds_are_toxic(spark):
    docs = made_up_documents(spark)
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").filter(toxicity.taught()))
    held = docs.filter(~toxicity.taught()).select("toxic", toxicity.toxicity_score(model, F.col("text")).alias("s"))
    right = [(r.s >= 0.5) == bool(r.toxic) for r in held.collect()]
    assert len(right) > 100 and np.mean(right) > 0.95


def test_odd_texts_have_scores(spark, docs, no_docs, rows):
    known = made_up_documents(spark, 200)
    model = toxicity.fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    scores = docs.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()
    assert len(scores) == len(rows) and all(0 <= r.s <= 1 for r in scores)
    assert toxicity.fit_toxicity(no_docs, known.select("doc_id", "toxic")) is None
    kept = toxicity.without_toxic(docs, known.select("doc_id", "toxic").filter("false"))
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_slices_of_long_texts_score_like_the_whole(monkeypatch):
    model, text = toxicity.ToxicityModel(), " ".join(f"wörd{i}" for i in range(3000)).encode()
    margins = model.margins()
    whole = model.passage_margins(text, margins)
    monkeypatch.setattr(toxicity, "SLICE", 1 << 10)
    assert np.allclose(whole, model.passage_margins(text, margins), atol=2e-3)


def test_languages_of_held_out_texts(spark, docs, no_docs, rows):
    rng = random.Random(8)
    words = {"aa": "the and with house river of to".split(), "bb": "der und mit Haus Fluß von zu".split(),
             "cc": "и река дом с из к".split()}
    made = [(i, " ".join(rng.choices(words[lang], k=rng.randint(5, 80))), lang)
            for i, lang in enumerate(sorted(words) * 150)]
    known = spark.createDataFrame(made, "doc_id long, text string, lang string")
    network = language.fit_languages(known.filter("doc_id % 5 <> 0"))
    held = known.filter("doc_id % 5 = 0").select("lang", language.detect_language(network, F.col("text")).alias("f"))
    assert np.mean([r.lang == r.f.lang for r in held.collect()]) > 0.97
    odd = docs.select("text", language.detect_language(network, F.col("text")).alias("f")).collect()
    assert len(odd) == len(rows)
    for r in odd:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.f.lang == "und") == (not letters) and 0 <= r.f.score <= 1
    assert language.fit_languages(no_docs) is None
    assert docs.select(language.detect_language(None, F.col("text")).alias("f")).first().f.lang == "und"


def test_pair_tables_give_the_same_responses():
    network, rows = language.ByteNetwork(["a", "b"]), language.windows("Some text, längere Wörter. " * 20)
    places = language.WINDOW - max(language.WIDTHS) + 1
    features = np.concatenate([
        sum(k[i][rows[:, i:i + places]] for i in range(len(k))).max(1) for k in network.filters], 1)
    logits = np.maximum(features, 0) @ network.weights + network.bias
    p = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
    assert np.allclose(p, network.probabilities(rows, network.tables()), atol=1e-5)


def test_rare_classes_are_learnt_in_large_tables(spark, monkeypatch):
    """Three rows in 20,000 are of another class; the samples are small."""
    monkeypatch.setattr(language, "SAMPLE_ROWS", 60)
    rare = F.col("id").isin(5, 7000, 19000)
    docs = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.when(rare, "река и дом").otherwise("the river and the house").alias("text"),
        F.when(rare, "cc").otherwise("aa").alias("lang"), rare.cast("int").alias("toxic"))
    assert language.fit_languages(docs).languages == ["aa", "cc"]
    texts, toxic = toxicity.labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic"), rows=60)
    assert sum(toxic) == 3 and 40 < len(texts) < 130


def test_labels_of_other_documents_take_no_share(spark, monkeypatch):
    docs = made_up_documents(spark, 400)
    others = spark.range(10 ** 6, 10 ** 6 + 300_000).selectExpr("id AS doc_id", "CAST(id % 4 = 0 AS INT) AS toxic")
    texts, toxic = toxicity.labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic").union(others), rows=200)
    assert 150 < len(texts) < 330 and 80 < sum(toxic) <= 100
    with pytest.raises(ValueError):
        toxicity.fit_toxicity(docs.drop("toxic"), others)
    # Long texts alone still give a sample of both classes.
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 100)
    texts, toxic = toxicity.labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert {*toxic} == {0, 1} and len(texts) == 2
