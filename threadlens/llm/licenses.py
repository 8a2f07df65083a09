"""Find licence notices in texts by votes on diagonals.

All runs of three words of a text are joined to the runs of three words of known notices. A hit
votes for the diagonal ``place in the text - place in the notice``: a notice that stands
in a text unchanged puts all its votes on one diagonal, and one with words added or left
out spreads them over neighbouring diagonals, which are merged. A merged span counts if
enough of the notice's words are found in it.

Short names of licences have to stand word by word; longer notices may differ in a fifth
of their words.

Defined cases: null and empty texts have no words and no spans; rows with the same id are
separate documents; equal rows give equal results; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import store
from threadlens.operators.dictionaries import bounded_broadcast

# A word is a run of digits, letters a-z and characters beyond ASCII, in lower-cased text.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Names by which texts state their licence, with the licence's label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Further names of licences.
MORE_PHRASES = (
    ("gnu general public license", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("bsd 2 clause", "bsd"),
    ("bsd 3 clause", "bsd"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
)
# Opening sentences of licence texts.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except "
     "in compliance with the license you may obtain a copy of the license at", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted provided that the above copyright notice and this permission notice "
     "appear in all copies", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)


def license_words(text: Column | str) -> Column:
    """The words of a text, with only A-Z lower-cased; empty for null."""
    column = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(column, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(LICENSE_WORD), F.lit(0))


def known_notices(spark) -> DataFrame:
    """The notices of this module: ``notice`` (words joined by spaces), ``label``, ``kind``.

    The kind is ``base`` or ``name`` for names that must stand word by word, else ``text``.
    """
    rows = [F.struct(F.lit(words).alias("notice"), F.lit(label).alias("label"), F.lit(kind).alias("kind"))
            for kind, group in (("base", PHRASES), ("name", MORE_PHRASES), ("text", NOTICES))
            for words, label in group]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _run_at(words: str, place: Column) -> list[Column]:
    return [F.get(F.col(words), place + k) for k in range(RUN)]


def notice_runs(notices: DataFrame) -> DataFrame:
    """One row per run of three words of each notice, with its place and a hash of its words."""
    words = notices.select("notice", "label", "kind", F.split("notice", " ").alias("_said"))
    return (words.select("*", F.size("_said").alias("_length"), F.posexplode("_said").alias("_in_notice", "_first"))
            .where(F.col("_in_notice") <= F.col("_length") - RUN)
            .select("notice", "label", "kind", "_length", "_in_notice", F.xxhash64(*_run_at("_said", F.col("_in_notice"))).alias("_run"),
                    F.slice("_said", F.col("_in_notice") + 1, RUN).alias("_run_words")))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: DataFrame | None = None, similarity: float = 0.8, drift: int = 8) -> DataFrame:
    """``id_col``, ``n_words`` and ``spans`` of every document.

    A span has the ``label`` and ``kind`` of its notice, the ``start`` of its first word
    (from 0), the number of ``words`` and their ``match``: the share of the notice's (or, if
    longer, the span's) words that agree. Votes on up to ``drift`` neighbouring diagonals on
    either side are merged. Notices of fewer than three words are never found.
    """
    runs = bounded_broadcast(notice_runs(notices if notices is not None else known_notices(docs.sparkSession)))
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_content"), text.alias("_text"))
    # An outer explode, as Spark would find the words twice to skip texts without any.
    placed = (rows.select("_id", "_content", license_words("_text").alias("_words"))
              .select("_id", "_content", "_words", F.posexplode_outer("_words").alias("_at", "_word"))
              .withColumn("_run", F.xxhash64("_word", *_run_at("_words", F.col("_at"))[1:])))
    # Compared as a range, the words are looked at only where hashes agree.
    same_words = F.slice("_words", F.col("_at") + 1, RUN).between(F.col("_run_words"), F.col("_run_words"))
    # Sets of places, so that equal rows of the table don't vote twice.
    diagonals = store(
        placed.join(runs, (placed["_run"] == runs["_run"]) & same_words)
        .groupBy("_id", "_content", "notice", "label", "kind", "_length",
                 (F.col("_at") - F.col("_in_notice")).alias("_diagonal"))
        .agg(F.collect_set("_in_notice").alias("_places")), "notice-votes")
    spans = _word_by_word(diagonals).unionByName(_merged(diagonals, similarity, drift))
    found = spans.groupBy("_id", "_content").agg(
        F.array_sort(F.collect_list(F.struct("start", "words", "label", "kind", "match"))).alias("_spans"))
    count = F.coalesce(F.regexp_count(F.translate("_text", UPPER, LOWER), F.lit(LICENSE_WORD)), F.lit(0))
    sized = rows.select(F.col("_id").alias("_own"), F.col("_content").alias("_own_content"),
                        count.cast("long").alias("n_words"))
    joined = sized.join(found, F.col("_own").eqNullSafe(F.col("_id"))
                        & (F.col("_own_content") == F.col("_content")), "left")
    none = F.array().cast(found.schema["_spans"].dataType)
    return joined.select(F.col("_own").alias(id_col), "n_words", F.coalesce("_spans", none).alias("spans"))


def _word_by_word(diagonals: DataFrame) -> DataFrame:
    """Names whose every run of words lies on one diagonal."""
    return (diagonals.where((F.col("kind") != "text") & (F.size("_places") == F.col("_length") - RUN + 1))
            .select("_id", "_content", "label", "kind", F.col("_diagonal").cast("long").alias("start"),
                    F.col("_length").cast("long").alias("words"), F.lit(1.0).alias("match")))


def _merged(diagonals: DataFrame, similarity: float, drift: int) -> DataFrame:
    """Longer notices: the votes around each locally best diagonal, if enough words agree."""
    near = (Window.partitionBy("_id", "_content", "notice").orderBy("_diagonal")
            .rangeBetween(-drift, drift))
    own = F.struct(F.size("_places").alias("votes"), (-F.col("_diagonal")).alias("earliest"))
    hits = F.transform("_places", lambda p: F.struct((p + F.col("_diagonal")).alias("at"), p.alias("place")))
    merged = (diagonals.where("kind = 'text'")
              .withColumns({"_own": own, "_hits": hits})
              .withColumns({"_best": F.max("_own").over(near), "_all": F.flatten(F.collect_list("_hits").over(near))})
              .where(F.col("_own") == F.col("_best")))
    agreeing = F.array_distinct(F.flatten(F.transform(
        "_all", lambda hit: F.sequence(hit["place"], hit["place"] + RUN - 1))))
    start, end = F.array_min("_all")["at"], F.array_max("_all")["at"] + RUN
    return (merged.select("_id", "_content", "label", "kind", "_length", start.cast("long").alias("start"),
                          (end - start).cast("long").alias("words"), F.size(agreeing).alias("_agreeing"))
            .withColumn("match", F.col("_agreeing") / F.greatest("_length", "words"))
            .where(F.col("match") >= similarity)
            .select("_id", "_content", "label", "kind", "start", "words", "match"))
