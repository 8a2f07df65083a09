"""Odd records, changed sources, large dictionaries and entity reports."""

from __future__ import annotations

import shutil

from threadlens.operators import dictionaries as dicts
from threadlens.operators import entities, reports, sentiment, text
from threadlens.operators.bronze import bad_messages, parse_comments
from threadlens.plans import queries
from threadlens.schemas import BRONZE_COMMENTS, MESSAGE


def test_text_after_a_value_is_never_an_item(spark):
    # Damaged records made up for the test, each with what is wrong; None stands for a good one.
    values = [('{"id":1}] junk', "syntax"), ('{"id":1},2]', "syntax"), ('{"id":1}} more', "syntax"), ('{"id":1},"b":2', "syntax"),
              ('{"id":1},"end"] x', "syntax"), ('{"id":1} {"id":2}', "syntax"), ("{'id':1}", "syntax"), ('{"id":"1"}', "bad_id"),
              ('[{"id":1}]', "not_object"), ("null", "not_object"), ("", "empty"), (' {"id":1, "new":[{}]} \n', None),
              ('{"text":"] } ,", "id":1}', None)]
    records = spark.createDataFrame([(None, value.encode(), "comments", 0, k, None, 0) for k, (value, _) in enumerate(values)], MESSAGE)
    parsed = {r["offset"]: r["id"] for r in parse_comments(records).collect()}
    assert parsed == {k: None if reason else 1 for k, (_, reason) in enumerate(values)}
    reasons = {r["offset"]: r["reason"] for r in bad_messages(records).collect()}
    assert reasons == {k: reason for k, (_, reason) in enumerate(values) if reason}


def test_reports_follow_changed_sources(spark, tmp_path):
    def land(offset, words):
        row = (offset, "comment", "ann", 0, words, 1, None, None, None, "2026-03-02 00:00:00", None, 1, 0, offset)
        spark.createDataFrame([row], BRONZE_COMMENTS).write.mode("append").parquet(f"{tmp_path}/bronze_comments.parquet")
    spark.createDataFrame([("good", 1), ("good", 1), ("bad", -1)], "word string, polarity int").write.parquet(
        f"{tmp_path}/sentiment_words.parquet")
    land(1, "good bad")
    assert [r["sentiment_result"] for r in queries.gold_comments_sentiment(spark, str(tmp_path)).collect()] == ["pos"]
    land(2, "bad")
    assert {(r["id"], r["sentiment_result"]) for r in queries.gold_comments_sentiment(spark, str(tmp_path)).collect()} == {
        (1, "pos"), (2, "neg")}
    assert queries.sentiment_distribution(spark, str(tmp_path)).count() == 2


def test_repeated_dictionary_words_count_alike_on_both_paths(spark):
    comments = spark.createDataFrame([(1, "a", 1, "fine bad mice", "2026-03-02 00:00:00")],
                                     "id long, author string, parent long, text_clean string, timestamp string")
    words = spark.createDataFrame([("fine", 1), ("Fine", 1), ("bad", -1)], "word string, polarity int")
    for lexicon in (dicts.lexicon(words), words):
        assert sentiment.comments_sentiment(comments, lexicon).first()["sentiment_result"] == "pos"
    forms = spark.createDataFrame([("mice", "mouse"), ("mice", "mickey")], "form string, lemma string")
    for lemmas in (dicts.lemma_map(forms), forms):
        found = text.extract_keywords(comments, [], lemmas).orderBy("pos").collect()
        assert [r["keyword"] for r in found] == ["fine", "bad", "mickey"]


def test_entity_reports(spark):
    mentions = spark.createDataFrame(
        [(1, "Orbitel", "ORG", "pos"), (1, "Orbitel", "ORG", "pos"), (2, "Orbitel", "ORG", "neg"), (2, "Tarr", "LOC", "neg"),
         (3, "Tarr", "PER", "neutral"), (4, None, None, "pos"), (5, "Ann", "PER", "pos"), (6, "Ann", "PER", "pos")],
        "id long, entity_text string, entity_type string, sentiment_result string")
    counts = entities.entity_counts(mentions)
    assert {tuple(r) for r in counts.collect()} == {("Orbitel", "ORG", 3), ("Tarr", "LOC", 1), ("Tarr", "PER", 1), ("Ann", "PER", 2)}
    assert {tuple(r) for r in reports.entity_type_totals(counts).collect()} == {("ORG", 3), ("LOC", 1), ("PER", 3)}
    assert [r["entity_text"] for r in reports.top_entities(counts, 2).collect()] == ["Orbitel", "Ann"]
    people = {r["entity_text"] for r in reports.top_entities_by_type(mentions).collect()}
    assert people == {"Orbitel", "Ann", "Tarr"}
    split = {(r["entity_text"], r["entity_type"]): tuple(r)[2:] for r in entities.entity_sentiment(mentions).collect()}
    assert split["Orbitel", "ORG"] == (3, 2, 1) and split["Tarr", "PER"] == (1, 0, 0)


def test_token_vectors(spark):
    tokens = spark.createDataFrame([(1, 0, 0, "Boat"), (1, 0, 1, "xyz")], "id long, sentence_pos int, token_pos int, token string")
    vectors = spark.createDataFrame([("boat", [1.0, 2.0])], "word string, vector array<float>")
    assert [r["vector"] for r in text.embed_tokens(tokens, vectors).orderBy("token_pos").collect()] == [[1.0, 2.0], [0.0, 0.0]]


def test_rows_with_equal_token_vectors_lie_together(spark):
    words = ["boat", "sea", "Boat", "wind", "sea", "boat", "Sea", "wind"]
    tokens = spark.createDataFrame([(i, 0, 0, w) for i, w in enumerate(words)],
                                   "id long, sentence_pos int, token_pos int, token string").coalesce(1)
    vectors = spark.createDataFrame([("boat", [1.0]), ("sea", [2.0])], "word string, vector array<float>")
    rows = text.embed_tokens(text.by_word(tokens), vectors).collect()
    assert sorted((r["id"], r["token"]) for r in rows) == list(enumerate(words))
    found = [r["vector"][0] for r in rows]
    assert sum(a != b for a, b in zip(found, found[1:])) == 2
