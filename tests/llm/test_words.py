"""Licence scan, document search and spelling groups against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from threadlens.llm import licenses, queries, search, spelling
from threadlens.sources.tables import table_path

LOWER = {code: code + 32 for code in range(65, 91)}
DOCS = "doc_id long, text string, spans string, n_words int"


def odd_texts():
    """Texts made up for the tests, with the id of each: null, empty, repeated, very long."""
    name = "Released under the MIT License."
    return [(1, name), (1, name), (1, "CC-BY-NC, cc by nc and CC BY SA"), (None, name), (2, None), (3, ""), (4, " .,;"),
            (5, "Apache License, Version 2.0; apache licence version 2"), (6, "word " * 30_000 + name),
            (7, "Under the Mit Lİcense. ünder the MIT license under the mit license"), (8, "under the mit")]


def test_license_names_are_found_word_by_word(spark):
    docs = spark.createDataFrame([(k, text, "x", 0) for k, text in odd_texts()], DOCS)
    expected = Counter()
    for k, text in odd_texts():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = sorted((at, label) for phrase, label in licenses.PHRASES for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        expected[k, len(words), tuple(places)] += 1
    found = Counter((r["doc_id"], r["n_words"], tuple((s["start"], s["label"]) for s in r["spans"] if s["kind"] == "base"))
                    for r in licenses.license_spans(docs).collect())
    assert found == expected
    assert licenses.license_spans(docs.limit(0)).collect() == []


def test_license_texts_may_differ_a_little(spark):
    notice = licenses.NOTICES[0][0].split()
    changed = notice[:9] + ["whatsoever", "and"] + notice[9:20] + notice[21:]
    half = notice[:len(notice) // 2]
    docs = spark.createDataFrame([(1, " ".join(["intro"] * 5 + changed + ["end"])), (2, " ".join(half)),
                                  (3, " ".join(notice + ["then"] * 3 + notice)), (4, " ".join(reversed(notice)))],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in licenses.license_spans(docs).collect()}
    assert [len(found[k]) for k in (1, 2, 3, 4)] == [1, 0, 2, 0]
    span = found[1][0]
    assert (span["start"], span["words"], span["label"]) == (5, len(changed), "mit") and 0.8 <= span["match"] < 1
    assert [s["start"] for s in found[3]] == [0, len(notice) + 3] and found[3][0]["match"] == 1


def test_license_report_columns(spark, tmp_path):
    spark.createDataFrame([(k, text, "x", 0) for k, text in odd_texts() if k in (5, 2)], DOCS).write.parquet(
        table_path(str(tmp_path), "documents"))
    rows = {r["doc_id"]: tuple(r)[1:] for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert rows == {5: (9, 1, 0, 0, "apache-2", "apache-2", 1.0), 2: (0, 0, None, None, "", "", 0.0)}


def ranked(docs, items, k):
    """Every document scored for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, counts) for key, counts in counted if counts]
    n, total = len(counted), sum(counts.total() for _, counts in counted)
    holding = Counter(term for _, counts in counted for term in counts)
    rows = []
    for item, text in items:
        scores = []
        for key, counts in counted:
            m = 75 + 25 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            scores += [(-score, key is None, key)] if score > 0 else []
        rows += [(item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k])]
    return Counter(rows)


@pytest.mark.parametrize("width", [8, 4096])
def test_search_equals_scoring_everything(spark, width):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "a_b", "x-9"]
    text = lambda: " ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.8))))
    docs = [(k, text()) for k in range(400)] + [(400 + k, "w1 w2 W3") for k in range(30)] + [(None, "w1 w2"), (None, "w1 w2"),
                                                                                          (900, None), (901, "")]
    items = [(k, text() + " w1 w1") for k in range(8)] + [(8, None), (9, "nowhere"), (None, "w2 w3"), (3, "w5")]
    frame = spark.createDataFrame([(k, t, "x", 0) for k, t in docs], "doc_id long, text string, score string, rank int")
    queries_ = spark.createDataFrame(items, "item_id long, text string")
    found = search.search(frame.repartition(5), queries_, k=20, width=width)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranked(docs, items, 20)
    assert search.search(frame.limit(0), queries_).collect() == search.search(frame, queries_.limit(0)).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_groups_equal_comparing_all_words(spark):
    rng = random.Random(9)
    words = {"".join(rng.choice("abcdé") for _ in range(rng.randint(6, 8))) for _ in range(500)}
    counts = {word: int(5 * rng.paretovariate(0.4)) for word in words} | {"é" * 3000: 7, "é" * 2999: 50}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {tuple(r) for r in found.collect()} == expected and len({form[w] for w in counts}) > 10


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Élan-vital ÉLAN élan9Strasse STRASSE", "x")] * 3 + [(None, None), ("", "y")]
    found = spelling.word_counts(spark.createDataFrame(texts, "text string, word string"), least_letters=4, least_count=3)
    # Only A-Z are lower-cased.
    assert {tuple(r) for r in found.collect()} == {("Élan", 6), ("élan", 3), ("vital", 3), ("strasse", 6)}
    assert spelling.spelling_variants(spelling.word_counts(spark.createDataFrame([], "text string"))).collect() == []
