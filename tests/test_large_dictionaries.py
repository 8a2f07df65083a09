"""Join-based paths for dictionaries too large to inline give the inlined results."""

from __future__ import annotations

from threadlens.operators import dictionaries as dicts
from threadlens.operators import sentiment, text
from threadlens.plans import layers
from threadlens.plans.lake import Lake


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_lexicon_join_path_matches_inline(spark, sf001):
    lake = Lake.open(spark, sf001)
    comments = layers.silver_comments(lake)
    words = lake.source("sentiment_words")
    inline = sentiment.comments_sentiment(comments, dicts.lexicon(words))
    joined = sentiment.comments_sentiment(comments, words)
    cols = ["id", "sentiment_result"]
    assert _rows(joined, cols) == _rows(inline, cols)


def test_keyword_join_path_matches_inline(spark, sf001):
    lake = Lake.open(spark, sf001)
    comments = layers.silver_comments(lake)
    stops, forms = lake.source("stop_words"), lake.source("lemma_forms")
    inline = text.extract_keywords(comments, dicts.word_set(stops), dicts.lemma_map(forms))
    joined = text.extract_keywords(comments, stops, forms)
    cols = ["id", "pos", "keyword"]
    assert _rows(joined, cols) == _rows(inline, cols)


def test_size_check_refuses_large_tables(spark):
    big = spark.range(20).selectExpr("cast(id as string) as word", "1 as polarity")
    try:
        dicts.lexicon(big, max_rows=10)
    except dicts.DictionaryTooLarge:
        return
    raise AssertionError("a table over the bound must not be collected")


def test_gazetteer_join_path_matches_inline(spark, sf001):
    from threadlens.operators import entities
    lake = Lake.open(spark, sf001)
    sentences = text.split_sentences(layers.silver_comments(lake))
    phrases = lake.source("entity_phrases")
    gaz = entities.Gazetteer.from_table(phrases)
    chunk_cols = ["id", "sentence_pos", "start_token", "entity_text", "entity_type"]
    assert _rows(entities.chunk_entities_joined(sentences, phrases), chunk_cols) == \
        _rows(entities.chunk_entities(sentences, gaz), chunk_cols)
    tag_cols = ["id", "sentence_pos", "token_pos", "token", "tag"]
    assert _rows(entities.tag_entities_joined(sentences, phrases), tag_cols) == \
        _rows(entities.tag_entities(sentences, gaz), tag_cols)


def test_streams_give_the_same_rows_with_joined_dictionaries(spark, sf001, tmp_path):
    from threadlens.plans import streams
    inline, joined = (Lake(spark, sf001, root=str(tmp_path / name)) for name in ("inline", "joined"))
    joined._memo |= {"polarity": joined.source("sentiment_words"), "lemmas": joined.source("lemma_forms"),
                     "stop_words": joined.source("stop_words")}
    for stream in (streams.sentiment_real_time, streams.keywords_real_time):
        want = stream(inline)
        assert want.count() and _rows(stream(joined), want.columns) == _rows(want, want.columns)
