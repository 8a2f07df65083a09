"""Gazetteer tagging against a direct left-to-right scan written in Python."""

from __future__ import annotations

import regex

from threadlens.functions.text import TOKEN_PATTERN
from threadlens.operators import entities, models, text
from threadlens.plans import layers
from threadlens.plans.lake import Lake

TOKEN = regex.compile(TOKEN_PATTERN)


def scan(tokens, phrases):
    """Leftmost-longest, non-overlapping, case-sensitive matches: (start, length, type)."""
    longest = max((len(k) for k in phrases), default=0)
    out, i = [], 0
    while i < len(tokens):
        for n in range(min(longest, len(tokens) - i), 0, -1):
            key = tuple(tokens[i:i + n])
            if key in phrases:
                out.append((i, n, phrases[key]))
                i += n
                break
        else:
            i += 1
    return out


def _phrases(gaz):
    return {tuple(k.split(" ")): t for k, t in gaz.types.items()}


def test_nested_and_lower_case_phrases(spark):
    # Made-up phrases and sentences for the test.
    phrases = spark.createDataFrame([("Orbitel", "ORG"), ("Orbitel Labs", "ORG"),
                                     ("Isle of Tarr", "LOC"), ("Tarr", "LOC")],
                                    "phrase string, entity_type string")
    gaz = entities.Gazetteer.from_table(phrases)
    rows = spark.createDataFrame(
        [(1, 0, "Orbitel Labs hired from Orbitel, not orbitel labs."),
         (2, 0, "Isle of Tarr and Tarr and Isle of Man"), (3, 0, "")],
        "id long, sentence_pos int, sentence string")
    tags = {(r["id"], r["token_pos"]): r["tag"] for r in entities.tag_entities(rows, gaz).collect()}
    assert [tags[(1, i)] for i in range(8)] == ["B-ORG", "I-ORG", "O", "O", "B-ORG", "O", "O", "O"]
    assert [tags[(2, i)] for i in range(5)] == ["B-LOC", "I-LOC", "I-LOC", "O", "B-LOC"]
    chunks = sorted(tuple(r)[2:] for r in entities.chunk_entities(rows, gaz).collect())
    assert chunks == [(0, "Isle of Tarr", "LOC"), (0, "Orbitel Labs", "ORG"), (4, "Orbitel", "ORG"),
                      (4, "Tarr", "LOC")]


def test_matches_direct_scan_on_comments(spark, sf001):
    lake = Lake.open(spark, sf001)
    gaz = layers.gazetteer(lake)
    phrases = _phrases(gaz)
    sentences = text.split_sentences(layers.silver_comments(lake))
    got_chunks = sorted(tuple(r) for r in entities.chunk_entities(sentences, gaz).collect())
    got_tags = {(r["id"], r["sentence_pos"], r["token_pos"]): r["tag"]
                for r in entities.tag_entities(sentences, gaz).collect()}
    want_chunks, want_tags = [], {}
    for r in sentences.collect():
        toks = TOKEN.findall(r["sentence"])
        for i in range(len(toks)):
            want_tags[(r["id"], r["sentence_pos"], i)] = "O"
        for s, n, kind in scan(toks, phrases):
            want_chunks.append((r["id"], r["sentence_pos"], s, " ".join(toks[s:s + n]), kind))
            for j in range(n):
                want_tags[(r["id"], r["sentence_pos"], s + j)] = ("B-" if j == 0 else "I-") + kind
    assert got_chunks == sorted(want_chunks)
    assert got_tags == want_tags
    assert any(len(c[3].split(" ")) > 1 for c in got_chunks)


def test_comment_entities_keep_a_null_row(spark, sf001):
    lake = Lake.open(spark, sf001)
    mentions = layers.comment_mentions(lake)
    comments = layers.silver_comments(lake)
    assert mentions.select("id").distinct().count() == comments.count()
    chunks = entities.chunk_entities(text.split_sentences(comments), layers.gazetteer(lake))
    assert mentions.where("entity_text IS NOT NULL").count() == chunks.count()


def test_sentences_without_tokens_give_no_tagger_rows(spark):
    gazetteer = entities.Gazetteer({"Acme Labs": "ORG"})
    texts = spark.createDataFrame([(1, 0, "..."), (1, 1, "At Acme Labs"), (2, 0, "")], "id long, sentence_pos int, sentence string")
    rows = models.token_neighbours(texts, gazetteer).orderBy("token_pos").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (0, "At", None, "Acme", "O"), (1, "Acme", "At", "Labs", "B-ORG"), (2, "Labs", "Acme", None, "I-ORG")]
