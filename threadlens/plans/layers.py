"""Stored Silver and Gold tables of a :class:`~threadlens.plans.lake.Lake`.

Each function returns the stored table, building it on first use. The Gold
tables are the ones the dashboard reads; the Silver detail tables keep the raw
columns of the kept Bronze copy for the documented feature columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from threadlens.operators import features, reports, sentiment, silver, text
from threadlens.plans.lake import Lake
from threadlens.schemas import GOLD_SCHEMAS
from threadlens.sources.tables import read_or_empty


def silver_stories(lake: Lake) -> DataFrame:
    return lake.stored("silver", "stories",
                       lambda: silver.silver_stories(lake.source("bronze_stories")))


def silver_comments(lake: Lake) -> DataFrame:
    return lake.stored("silver", "comments",
                       lambda: silver.silver_comments(lake.source("bronze_comments")))


def story_details(lake: Lake) -> DataFrame:
    """Silver stories with the documented story columns."""
    return lake.stored("silver", "story_features", lambda: features.story_features(
        silver.silver_stories(lake.source("bronze_stories"), keep_raw=True)))


def comment_details(lake: Lake) -> DataFrame:
    """Silver comments with the documented comment columns and the quality score."""
    return lake.stored("silver", "comment_features", lambda: features.quality_score(
        features.comment_features(
            silver.silver_comments(lake.source("bronze_comments"), keep_raw=True))))


def gold_comments_sentiment(lake: Lake) -> DataFrame:
    return lake.stored("gold", "comments_sentiment", lambda: sentiment.comments_sentiment(
        silver_comments(lake), lake.polarity()))


def gold_sentiment_by_domain(lake: Lake) -> DataFrame:
    return lake.stored("gold", "sentiment_by_domain", lambda: sentiment.sentiment_by_domain(
        gold_comments_sentiment(lake), silver_stories(lake)))


def gold_table(lake: Lake, name: str) -> DataFrame:
    """A Gold table by name; one not yet written is empty, with its columns."""
    return read_or_empty(lake.spark, lake.path("gold", name), GOLD_SCHEMAS[name], lake.fmt)


def keywords(lake: Lake) -> DataFrame:
    """Long-form keywords of every Silver comment, stored for the keyword reports."""
    return lake.stored("silver", "comment_keywords", lambda: text.extract_keywords(
        silver_comments(lake), lake.stop_words(), lake.lemmas()))


def keyword_counts(lake: Lake, min_len: int = 3) -> DataFrame:
    return reports.keyword_counts(keywords(lake), min_len)


def gold_keywords(lake: Lake, k: int = 50) -> DataFrame:
    return lake.stored("gold", "keywords", lambda: reports.top_keywords(keyword_counts(lake), k))


def comment_index(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored search index of all comments: postings, comments per word, size of the corpus."""
    from threadlens.operators import comment_search as index
    postings = lake.stored("gold", "comment_postings", lambda: index.by_keyword(index.comment_postings(keywords(lake))))
    return (postings, lake.stored("gold", "comment_words", lambda: index.comments_per_word(postings)),
            lake.stored("gold", "comment_corpus", lambda: index.corpus_size(postings)))


def gazetteer(lake: Lake):
    """The inlined gazetteer, or the phrase table itself when it is over the size bound."""
    from threadlens.operators.dictionaries import DictionaryTooLarge
    from threadlens.operators.entities import Gazetteer

    def build():
        try:
            return Gazetteer.from_table(lake.source("entity_phrases"))
        except DictionaryTooLarge:
            return lake.source("entity_phrases")
    return lake.memo("gazetteer", build)


def tag_entities(lake: Lake) -> DataFrame:
    from threadlens.operators import entities
    gaz = gazetteer(lake)
    if isinstance(gaz, entities.Gazetteer):
        return entities.tag_entities(comment_sentences(lake), gaz)
    return entities.tag_entities_joined(comment_sentences(lake), gaz)


def chunk_entities(lake: Lake) -> DataFrame:
    from threadlens.operators import entities
    gaz = gazetteer(lake)
    if isinstance(gaz, entities.Gazetteer):
        return entities.chunk_entities(comment_sentences(lake), gaz)
    return entities.chunk_entities_joined(comment_sentences(lake), gaz)


def items(lake: Lake) -> DataFrame:
    """Every item id once (newest copy) from both Bronze tables."""
    from threadlens.operators.threads import latest_items
    return lake.stored("silver", "items", lambda: latest_items(
        lake.source("bronze_stories"), lake.source("bronze_comments")))


def resolved_comments(lake: Lake) -> DataFrame:
    """Silver comments with their root story, depth and measures; texts stay where they are."""
    from threadlens.operators.threads import resolve_story_id
    return lake.stored("silver", "comment_threads", lambda: resolve_story_id(
        features.comment_measures(lake.source("bronze_comments")), items(lake)))


def comment_sentences(lake: Lake) -> DataFrame:
    return text.split_sentences(silver_comments(lake))


def comment_mentions(lake: Lake) -> DataFrame:
    """One row per entity mention of each labelled comment (nulls when none)."""
    from threadlens.operators import entities
    keep = ("id", "author", "sentiment_result")
    gaz = gazetteer(lake)

    def build():
        scored = gold_comments_sentiment(lake)
        if isinstance(gaz, entities.Gazetteer):
            return entities.comment_entities(scored, gaz, keep=keep)
        found = chunk_entities(lake).select("id", "entity_text", "entity_type")
        return scored.select(*keep).join(found, "id", "left")
    return lake.stored("silver", "comment_entities", build)


def gold_entities(lake: Lake) -> DataFrame:
    from threadlens.operators.entities import entity_counts
    return lake.stored("gold", "entities", lambda: entity_counts(comment_mentions(lake)))


def sentiment_windows_backfill(lake: Lake) -> DataFrame:
    return lake.stored("gold", "sentiment_windows_backfill", lambda: sentiment.window_counts(
        gold_comments_sentiment(lake)))
