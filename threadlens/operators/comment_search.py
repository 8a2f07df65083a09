"""A keyword index of comments and ranked search in it.

The index has three tables: ``postings`` (how often each comment holds each keyword, and how
many keywords it has), sorted by keyword so that a search reads only the files of its words;
``words`` (in how many comments each keyword occurs); and ``corpus`` (number and mean length of
the comments). It serves any phrase, as phrases are turned into keywords like comments are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Keywords that one task counts at once, which bounds its memory.
KEYWORDS_PER_TASK = 500_000


def comment_postings(keywords: DataFrame) -> DataFrame:
    """``keyword, id, uses, length`` from one row per keyword of each comment (``id, keyword``)."""
    whole = Window.partitionBy("id")
    tasks = max(1, -(-keywords.count() // KEYWORDS_PER_TASK))
    # Dealt by comment, both the uses of a keyword and the comment's length need no other shuffle.
    return (keywords.repartition(tasks, "id").groupBy("id", "keyword").agg(F.count(F.lit(1)).alias("uses"))
            .select("keyword", "id", "uses", F.sum("uses").over(whole).alias("length")))


def by_keyword(postings: DataFrame) -> DataFrame:
    """Postings in ranges of keywords; one that very many comments hold takes several ranges."""
    return postings.repartitionByRange("keyword", "id").sortWithinPartitions("keyword", "id")


def comments_per_word(postings: DataFrame) -> DataFrame:
    """``keyword, comments``: in how many comments each keyword occurs."""
    return postings.groupBy("keyword").agg(F.count(F.lit(1)).alias("comments"))


def corpus_size(postings: DataFrame) -> DataFrame:
    """One row with the number of ``all_comments`` that have keywords and their ``mean_length``."""
    return postings.agg(F.count_distinct("id").alias("all_comments"), F.sum("uses").alias("_uses")).select(
        "all_comments", F.try_divide("_uses", "all_comments").alias("mean_length"))


def search_comments(terms: DataFrame, postings: DataFrame, words: DataFrame, corpus: DataFrame, k: int = 10,
                    saturation: float = 1.2, length_weight: float = 0.75) -> DataFrame:
    """The ``k`` comments that match each phrase best: ``phrase, rank, id, score``.

    ``terms`` has one row per phrase and keyword. A comment scores more for rare keywords, for
    repeated ones (less and less, by ``saturation``) and for being short (by ``length_weight``).
    Equal scores rank by id; comments without any of a phrase's keywords don't match.
    """
    size = corpus.first()
    total, mean = size["all_comments"], size["mean_length"] or 1.0
    rarity = F.log(1 + (total - F.col("comments") + 0.5) / (F.col("comments") + 0.5))
    damping = saturation * (1 - length_weight + length_weight * F.col("length") / mean)
    gain = rarity * (saturation + 1) * F.col("uses") / (F.col("uses") + damping)
    asked = terms.select("phrase", "keyword").distinct().join(words, "keyword")
    scored = (postings.join(asked, "keyword").groupBy("phrase", "id")
              .agg(F.round(F.sum(gain), 6).alias("score")))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("phrase", "rank", "id", "score"))
