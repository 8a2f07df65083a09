"""Sentences, tokens, normalising, stop words, lemmas, keywords and token vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import normalize_token, sentences, tokens
from threadlens.operators.dictionaries import base_forms, bounded_broadcast, map_literal
from threadlens.sources.tables import stored_step


def split_sentences(comments: DataFrame, text: str = "text_clean", keep: list[str] | None = None
                    ) -> DataFrame:
    """One row per sentence: ``id, sentence_pos, sentence`` (plus ``keep`` columns)."""
    return comments.select("id", *(keep or []),
                           F.posexplode(sentences(text)).alias("sentence_pos", "sentence"))


def tokenize(sentence_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token of each sentence: ``id, sentence_pos, token_pos, token``."""
    return sentence_rows.select("id", "sentence_pos", *(keep or []),
                                F.posexplode(tokens("sentence")).alias("token_pos", "token"))


def normalize_tokens(token_rows: DataFrame) -> DataFrame:
    """Add ``normalized`` (lower case, letters only) and drop tokens left empty."""
    return (token_rows.withColumn("normalized", normalize_token(F.col("token")))
            .where(F.col("normalized") != ""))


def is_stop_word(c: Column, stop_words: list[str]) -> Column:
    """Whether a word is on the list, ignoring case (a hashed set lookup)."""
    if not stop_words:
        return F.lit(False)
    return F.lower(c).isin(stop_words)


def remove_stopwords(rows: DataFrame, stop_words: list[str] | DataFrame,
                     column: str = "normalized") -> DataFrame:
    """Drop rows whose word is a stop word; every other row stays, repeats included."""
    if isinstance(stop_words, list):
        return rows.where(~is_stop_word(F.col(column), stop_words))
    stops = stop_words.select(F.lower("word").alias("_s")).distinct()
    return rows.join(stops, F.lower(F.col(column)) == F.col("_s"), "left_anti")


def lemma_of(c: Column, lemmas: dict[str, str]) -> Column:
    """The dictionary base form of a word, or the word itself.

    Membership is a hashed set test, so the map is consulted only for known forms.
    """
    if not lemmas:
        return c
    return F.when(c.isin(list(lemmas)), F.element_at(map_literal(lemmas), c)).otherwise(c)


def lemmatize(rows: DataFrame, lemmas: dict[str, str] | DataFrame, column: str = "normalized"
              ) -> DataFrame:
    """Add ``lemma``: the base form of ``column``; unknown words pass through."""
    if isinstance(lemmas, dict):
        return rows.withColumn("lemma", lemma_of(F.col(column), lemmas))
    forms = base_forms(lemmas).select(F.col("form").alias("_f"), F.col("lemma").alias("_l"))
    return (rows.join(forms, F.col(column) == F.col("_f"), "left")
            .withColumn("lemma", F.coalesce(F.col("_l"), F.col(column))).drop("_f", "_l"))


def keyword_array(text: Column, stop_words: list[str], lemmas: dict[str, str]) -> Column:
    """Ordered keywords of a text: normalised tokens, stop words removed, lemmatised.

    Sentence breaks fall on spaces, which no token contains, so the tokens of the
    whole text equal the tokens of its sentences in order.
    """
    normalized = F.filter(F.transform(tokens(text), normalize_token), lambda t: t != "")
    kept = F.filter(normalized, lambda t: ~is_stop_word(t, stop_words))
    return F.transform(kept, lambda t: lemma_of(t, lemmas))


def extract_keywords(comments: DataFrame, stop_words: list[str] | DataFrame,
                     lemmas: dict[str, str] | DataFrame, keep: list[str] | None = None
                     ) -> DataFrame:
    """One row per keyword: ``id, timestamp, pos, keyword``; repeats are kept.

    With inlined (size-checked) dictionaries everything happens inside each row.
    Dictionaries too large to inline are passed as DataFrames (``word``; ``form,
    lemma``) and applied with joins, positions then coming from a window per id.
    """
    keep = keep if keep is not None else ["timestamp"]
    if isinstance(stop_words, list) and isinstance(lemmas, dict):
        return comments.select(
            "id", *keep, F.posexplode(keyword_array(F.col("text_clean"), stop_words, lemmas))
            .alias("pos", "keyword"))
    normalized = F.filter(F.transform(tokens(F.col("text_clean")), normalize_token),
                          lambda t: t != "")
    rows = comments.select("id", *keep, F.posexplode(normalized).alias("_at", "_n"))
    if isinstance(stop_words, list):
        rows = rows.where(~is_stop_word(F.col("_n"), stop_words))
    else:
        stops = stop_words.select(F.lower("word").alias("_s")).distinct()
        rows = rows.join(stops, F.lower(F.col("_n")) == F.col("_s"), "left_anti")
    if isinstance(lemmas, dict):
        rows = rows.withColumn("keyword", lemma_of(F.col("_n"), lemmas))
    else:
        forms = base_forms(lemmas).select(F.col("form").alias("_n"), F.col("lemma").alias("_l"))
        rows = rows.join(forms, "_n", "left").withColumn(
            "keyword", F.coalesce(F.col("_l"), F.col("_n")))
    order = Window.partitionBy("id").orderBy("_at")
    return rows.select("id", *keep, (F.row_number().over(order) - 1).cast("int").alias("pos"),
                       "keyword")


def by_word(token_rows: DataFrame) -> DataFrame:
    """The same tokens, stored so that equal words lie together in each file.

    Columns that follow from the word, such as its vector, then repeat from row to row, and a
    table with them takes a fraction of the space. Words are sorted by hash, which is faster
    than by letters.
    """
    return stored_step(token_rows.sortWithinPartitions(F.xxhash64(F.lower("token"))), "tokens-by-word")


def embed_tokens(token_rows: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """Attach the vector of each token's lower-cased form; unknown words get zeros."""
    if dim is None:
        first = vectors.select(F.size("vector").alias("d")).first()
        dim = int(first["d"]) if first else 0
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    table = bounded_broadcast(vectors.select(F.col("word").alias("_word"),
                                             F.col("vector").alias("_vector")))
    joined = token_rows.join(table, F.lower(F.col("token")) == F.col("_word"), "left")
    return joined.select(*token_rows.columns,
                         F.coalesce(F.col("_vector"), zeros).alias("vector"))
