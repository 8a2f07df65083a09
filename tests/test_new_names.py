"""Names that the gazetteer lacks."""

from __future__ import annotations

from threadlens.operators.new_names import discover_entities

PHRASES = "phrase string, entity_type string"


def test_finds_names_but_not_stressed_words(spark):
    # Made-up sentences.
    texts = ["We met in Velm today", "We met in Port Ost today", "We met in Bay of Ost today", "It is Good today",
             "it is good", "so good", "he asked Ana Bell", "he asked Ida", "Velm and Ida met"]
    rows = spark.createDataFrame([(k, 0, t) for k, t in enumerate([*texts * 2, "we saw Velm or Ida once"])], "id long, sentence_pos int, sentence string")
    known = spark.createDataFrame([("Velm", "LOC"), ("Ana Bell", "PER")], PHRASES)
    got = {r["entity_text"]: (r["entity_type"], r["mentions"]) for r in discover_entities(rows, known, min_uses=2).collect()}
    assert got == {"Port Ost": ("LOC", 2), "Bay of Ost": ("LOC", 2), "Ida": ("PER", 5)}


def test_no_sentences_and_no_phrases(spark):
    rows = spark.createDataFrame([], "id long, sentence_pos int, sentence string")
    assert discover_entities(rows, spark.createDataFrame([], PHRASES)).collect() == []
