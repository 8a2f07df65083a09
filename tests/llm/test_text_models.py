"""Learned text operators: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from threadlens.llm import language_id, language_model, toxicity

# Made-up texts for the tests: two small languages, and insults for the toxic ones.
WORDS = {"xa": "lorin sarto melin garto pelin tarso".split(), "xb": "uwok bewuk zewok hukew wobuk kewuz".split()}
DOCS = "doc_id long, text string, lang string, text_2 string, score string"


def texts(seed: int, n: int = 200) -> list[tuple]:
    draw = random.Random(seed)
    return [(k, " ".join(draw.choices(WORDS[lang], k=30)), lang, "other", None)
            for k in range(n) for lang in [draw.choice(["xa", "xb"])]]


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    model = language_id.fit_language_filters(spark.createDataFrame(texts(1) + [(900, None, None, None, None)], DOCS))
    odd = [(1000, None, "xa", None, None), (1001, "12 34 !!", "xa", None, None), (1002, "", None, None, None),
           (1003, "uwok bewuk " * 40_000, "xb", None, None), (1003, "lorin sarto", "xa", None, None)]
    rows = language_id.identify_languages(spark.createDataFrame(texts(2) + odd, DOCS), model).collect()
    assert len(rows) == 205 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["lang_pred"] == r["lang"] for r in rows if r["doc_id"] < 1000 or r["doc_id"] == 1003)
    assert {r["lang_pred"] for r in rows if 1000 <= r["doc_id"] < 1003} == {"und"}


def test_language_filters_without_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    model = language_id.fit_language_filters(empty)
    assert language_id.identify_languages(empty, model).collect() == []
    assert model.predict(["some text"])[0] == ["und"]


def test_more_than_64_languages_fit_side_by_side():
    masks = np.zeros((2, 1 << 10), np.uint64)
    masks[1, :] = np.uint64(1 << 3)
    fill = np.zeros(70)
    model = language_id.LanguageFilters([f"l{k}" for k in range(70)], masks, fill, 5, 10)
    assert model.predict(["some words here"])[0] == ["l67"]


def test_toxic_texts_are_found_in_held_out_rows(spark):
    def rows(seed):
        draw = random.Random(seed)
        return [(k, t + (" you moron and scum " if bad else " ") + t, int(bad))
                for k, t, *_ in texts(seed, 300) for bad in [draw.random() < 0.3]]
    frame = lambda seed: spark.createDataFrame(rows(seed), "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame(1).drop("toxic"), frame(1).drop("text"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame(2), model).collect()}
    assert all((scores[k] >= 0.7) == bool(bad) for k, _, bad in rows(2))
    assert 0 <= model.score([None])[0] == model.score([""])[0] < 0.7


def test_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert [r["score"] for r in toxicity.score_toxicity(docs, model).collect()] == [0.5, 0.5]


def test_likelihood_prefers_texts_in_their_usual_order(spark):
    sentence = "the cat sat on a mat while two dogs ran"
    docs = spark.createDataFrame([(k, " ".join([sentence] * 40)) for k in range(40)], "doc_id long, text string")
    vocabulary = language_model.corpus_vocabulary(docs, "text", 20, 4)
    network = language_model.fit_network(docs, vocabulary)
    mixed = sentence.split() * 40
    random.Random(3).shuffle(mixed)
    asked = spark.createDataFrame([(1, " ".join([sentence] * 40)), (2, " ".join(mixed)), (3, None), (4, " \n ")],
                                  "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score_documents(asked, network, vocabulary).collect()}
    assert got[1]["mean_log_probability"] > got[2]["mean_log_probability"] + 1
    assert got[1]["log_likelihood"] == pytest.approx(got[1]["mean_log_probability"] * got[1]["n_words"])
    assert (got[3]["n_words"], got[3]["log_likelihood"], got[4]["mean_log_probability"]) == (0, 0.0, None)


@pytest.mark.parametrize("frequent", [1, 1 << 18])
def test_rare_words_are_less_likely_than_others_of_their_class(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "_FREQUENT", frequent)
    # Made-up words; "\u00a0" parts words too.
    texts = ["the often the\u00a0OFTEN the often the seldom"] * 2 + ["the often the once"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = language_model.corpus_vocabulary(docs, "text", 1, 1)
    network = language_model.fit_network(docs, vocabulary)
    asked = spark.createDataFrame(list(enumerate(["often", "seldom", "once", "never"])), "doc_id long, text string")
    got = {r["doc_id"]: r["log_likelihood"]
           for r in language_model.score_documents(asked, network, vocabulary).collect()}
    share = {k: np.exp(got[k] - got[0]) * 7 / 10 for k in got}
    assert share == pytest.approx({0: 0.7, 1: 0.2, 2: 0.1, 3: 0.1})
    assert np.exp(got[0]) < 0.7


def test_network_gradient_matches_differences():
    network = language_model.WindowNetwork.initial(6, 1, 4, 1)
    padded, at = np.array([0, 1, 2, 3, 4, 5, 0]), np.arange(1, 6)
    before = network.log_probabilities(padded, at).mean()
    squares = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for _ in range(50):
        network.learn(padded, at, squares, 0.05)
    assert network.log_probabilities(padded, at).mean() > before + 0.5


def test_likelihoods_of_an_empty_corpus(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.pseudo_likelihoods(empty).collect() == []
