"""Dictionaries that change over time, and comments labelled with the state of their moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import normalize_token, tokens
from threadlens.operators.dictionaries import base_forms, polarities
from threadlens.operators.sentiment import NEG, NEUTRAL, POS

CHANGES = ("change_id long, changed_at timestamp, dictionary string, word string, removed boolean, "
           "polarity int, lemma string")


def word_versions(table: DataFrame, word: str, value: Column, changes: DataFrame, changed_value: Column
                  ) -> DataFrame:
    """``word, value, since, until``: every value of a word with the time it held.

    ``table`` is the dictionary before any of its ``changes``. A change replaces the word's
    value; one without a value takes the word out. Of changes made at one moment, that with the
    greatest ``change_id`` counts. ``since`` is null from the start on, ``until`` while it lasts.
    """
    first = table.select(F.col(word).alias("word"), value.alias("value"), F.lit(None).cast("timestamp").alias("since"),
                         F.lit(None).cast("long").alias("_change"))
    later = changes.select("word", F.when(~F.coalesce("removed", F.lit(False)), changed_value).alias("value"),
                           F.col("changed_at").alias("since"), F.col("change_id").alias("_change"))
    order = Window.partitionBy("word").orderBy(F.asc_nulls_first("since"), F.asc_nulls_first("_change"))
    return (first.unionByName(later).withColumn("until", F.lead("since").over(order))
            .where(F.col("value").isNotNull() & (F.col("until").isNull() | F.col("since").isNull()
                                                 | (F.col("since") < F.col("until"))))
            .select("word", "value", "since", "until"))


def _as_of(rows: DataFrame, word: str, versions: DataFrame, at: str, name: str) -> DataFrame:
    """Add as ``name`` the value that ``versions`` give a word at a row's time, or null."""
    values = versions.select(F.col("word").alias("_word"), F.col("value").alias(name), "since", "until")
    holds = ((F.col(word) == F.col("_word")) & (F.col("since").isNull() | (F.col("since") <= F.col(at)))
             & (F.col("until").isNull() | (F.col(at) < F.col("until"))))
    return rows.join(values, holds, "left").drop("_word", "since", "until")


def label_as_of(comments: DataFrame, sentiment_words: DataFrame, stop_words: DataFrame, lemma_forms: DataFrame,
                changes: DataFrame, at: str = "arrived_at") -> DataFrame:
    """``comments`` with ``sentiment_result`` and ``keywords`` by the dictionaries as of their ``at`` time.

    Every token is joined to the versions of its word, so dictionaries and their changes may
    have any size. Rows need a unique ``id``. Comments without keywords have an empty list.
    """
    of = lambda name: changes.where(F.col("dictionary") == name)
    polarity = word_versions(polarities(sentiment_words), "word", F.col("polarity"), of("sentiment_words"),
                             F.col("polarity").cast("long"))
    stops = word_versions(stop_words.select("word").distinct(), "word", F.lit(True), of("stop_words"), F.lit(True))
    lemmas = word_versions(base_forms(lemma_forms), "form", F.col("lemma"), of("lemma_forms"), F.col("lemma"))

    rows = comments.select("id", at, F.posexplode(tokens(F.col("text_clean"))).alias("_pos", "_token"))
    rows = rows.select("id", at, "_pos", F.lower("_token").alias("_said"), normalize_token(F.col("_token")).alias("_plain"))
    rows = _as_of(_as_of(_as_of(rows, "_said", polarity, at, "_polarity"), "_plain", stops, at, "_stop"),
                  "_plain", lemmas, at, "_lemma")
    keyword = F.when((F.col("_plain") != "") & F.col("_stop").isNull(),
                     F.struct("_pos", F.coalesce("_lemma", "_plain").alias("keyword")))
    # One comment's tokens are bounded by its own text.
    found = rows.groupBy("id").agg(F.sum("_polarity").alias("_score"), F.sort_array(F.collect_list(keyword)).alias("_keywords"))
    score = F.coalesce("_score", F.lit(0))
    return comments.join(found, "id", "left").select(
        *comments.columns, F.when(score > 0, POS).when(score < 0, NEG).otherwise(NEUTRAL).alias("sentiment_result"),
        F.coalesce("_keywords.keyword", F.array().cast("array<string>")).alias("keywords"))
