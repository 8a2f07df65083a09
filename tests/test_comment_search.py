"""Ranked search over the keyword index of comments."""

from __future__ import annotations

import math

from threadlens.operators import comment_search as index


def _search(spark, rows, terms, **options):
    postings = index.comment_postings(spark.createDataFrame(rows, "id long, keyword string"))
    found = index.search_comments(spark.createDataFrame(terms, "phrase string, keyword string"), postings,
                                  index.comments_per_word(postings), index.corpus_size(postings), **options)
    return [(r["phrase"], r["rank"], r["id"], r["score"]) for r in found.orderBy("phrase", "rank").collect()]


def test_scores_by_rarity_uses_and_length(spark):
    rows = [(1, "rust"), (1, "rust"), (2, "rust"), (2, "code"), (2, "code"), (2, "code"), (3, "code"), (4, "rust")]
    score = lambda f, size: round(math.log(1 + 1.5 / 3.5) * 2.2 * f / (f + 0.3 + 0.9 * size / 2), 6)
    assert _search(spark, rows, [("Rust", "rust"), ("Rust", "rust"), ("none", "absent")]) == [
        ("Rust", 1, 1, score(2, 2)), ("Rust", 2, 4, score(1, 1)), ("Rust", 3, 2, score(1, 4))]


def test_ties_rank_by_id_and_only_the_best_are_kept(spark):
    rows = [(k, "rust") for k in (9, 3, 7)]
    assert [r[1:3] for r in _search(spark, rows, [("Rust", "rust")], k=2)] == [(1, 3), (2, 7)]


def test_more_keywords_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(index, "KEYWORDS_PER_TASK", 100)
    keywords = spark.range(2000).selectExpr("id div 10 AS id", "concat('word', id % 7) AS keyword")
    postings = index.comment_postings(keywords)
    assert postings.rdd.getNumPartitions() == 20
    assert postings.agg({"uses": "sum"}).first()[0] == 2000


def test_empty_index(spark):
    assert _search(spark, [], [("Rust", "rust")]) == []
