"""Lexicon sentiment and the sentiment reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import half_up_share, tokens
from threadlens.operators.bronze import utc_timestamp
from threadlens.operators.dictionaries import map_literal, polarities

POS, NEG, NEUTRAL = "pos", "neg", "neutral"


def lexicon_score(text: Column, polarity: dict[str, int]) -> Column:
    """Sum of the polarities of the lower-cased tokens found in the lexicon."""
    if not polarity:
        return F.lit(0)
    hits = F.filter(F.transform(tokens(text), F.lower), lambda t: t.isin(list(polarity)))
    table = map_literal(polarity)
    return F.aggregate(hits, F.lit(0), lambda acc, t: acc + F.element_at(table, t).cast("int"))


def lexicon_label(text: Column, polarity: dict[str, int]) -> Column:
    """``pos`` above zero, ``neg`` below, ``neutral`` otherwise."""
    score = lexicon_score(text, polarity)
    return F.when(score > 0, F.lit(POS)).when(score < 0, F.lit(NEG)).otherwise(F.lit(NEUTRAL))


def comments_sentiment(comments: DataFrame, polarity: dict[str, int] | DataFrame) -> DataFrame:
    """One label per comment.

    With the lexicon as a (size-checked) dict the label is computed row by row:
    no shuffle, and the same expression runs on streams. A lexicon too large to
    inline is passed as a ``word, polarity`` DataFrame instead: tokens are joined
    to it and the polarities summed per comment.
    """
    cols = ["id", "author", "parent", "text_clean", "timestamp"]
    if isinstance(polarity, dict):
        return comments.select(*cols, lexicon_label(F.col("text_clean"), polarity)
                               .alias("sentiment_result"))
    words = polarities(polarity).select(F.col("word").alias("_w"), F.col("polarity").alias("_p"))
    hits = comments.select("id", F.explode(F.transform(tokens(F.col("text_clean")), F.lower))
                           .alias("_w"))
    scores = hits.join(words, "_w").groupBy("id").agg(F.sum("_p").alias("_score"))
    score = F.coalesce(F.col("_score"), F.lit(0))
    return comments.join(scores, "id", "left").select(
        *cols, F.when(score > 0, F.lit(POS)).when(score < 0, F.lit(NEG)).otherwise(F.lit(NEUTRAL))
        .alias("sentiment_result"))


def label_counts(prefix: str = "") -> list[Column]:
    """Aggregates: total, positive and negative label counts."""
    label = F.col("sentiment_result")
    return [F.count(F.lit(1)).alias(f"{prefix}total"),
            F.count_if(label == POS).alias(f"{prefix}positive"),
            F.count_if(label == NEG).alias(f"{prefix}negative")]


def comments_with_story(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Direct comments joined to their story (``parent = id``); replies to comments and
    orphans drop out. Row-level: reports should count per parent before joining."""
    return comments.join(stories.select(F.col("id").alias("_story"), "title", "domain"),
                         comments["parent"] == F.col("_story")).drop("_story")


def sentiment_by_domain_sql(spark, scored: DataFrame, stories: DataFrame,
                            min_comments: int = 5, k: int = 20) -> DataFrame:
    """The domain report written in Spark SQL over temporary views.

    Same result as :func:`sentiment_by_domain`; the per-parent subquery keeps a
    hot thread to one row before the join.
    """
    from threadlens.sources.tables import sql_views
    sql_views(spark, comments_sentiment=scored, stories=stories)
    return spark.sql(f"""
        WITH per_parent AS (
          SELECT parent, count(*) AS n, count_if(sentiment_result = 'pos') AS p,
                 count_if(sentiment_result = 'neg') AS q
          FROM comments_sentiment GROUP BY parent)
        SELECT s.domain, sum(c.n) AS comment_count, sum(c.p) AS positive, sum(c.q) AS negative,
               CAST(floor((20000 * sum(c.p) + sum(c.n)) / (2 * sum(c.n))) / 100 AS DOUBLE)
                 AS positive_pct
        FROM per_parent c JOIN stories s ON c.parent = s.id
        WHERE s.domain IS NOT NULL AND s.domain <> ''
        GROUP BY s.domain HAVING sum(c.n) >= {int(min_comments)}
        ORDER BY comment_count DESC, s.domain ASC LIMIT {int(k)}""")


def domain_sentiment_daily(scored: DataFrame, stories: DataFrame) -> DataFrame:
    """Per UTC day and link domain: direct comments, label counts and positive share.

    Comments are counted per (parent, day) first, so a hot thread is one row per
    day before the join to stories.
    """
    day = F.to_date(F.substring("timestamp", 1, 10))  # the UTC day, whatever the session zone
    per_parent = (scored.where(F.col("timestamp").isNotNull())
                  .groupBy(F.col("parent").alias("_story"), day.alias("day"))
                  .agg(*label_counts("_")))
    linked = (stories.where(F.col("domain").isNotNull() & (F.col("domain") != ""))
              .select(F.col("id").alias("_story"), "domain"))
    per_day = per_parent.join(linked, "_story").groupBy("day", "domain").agg(
        F.sum("_total").alias("comment_count"), F.sum("_positive").alias("positive"),
        F.sum("_negative").alias("negative"))
    return per_day.select("day", "domain", "comment_count", "positive", "negative",
                          half_up_share("positive", "comment_count").alias("positive_pct"))


def sentiment_by_domain(scored: DataFrame, stories: DataFrame, min_comments: int = 5,
                        k: int = 20) -> DataFrame:
    """Which link domains draw the most positive direct discussion.

    Comments are first counted per parent, so a story with a huge thread becomes
    one row before the join and its key cannot skew the join or the domain
    aggregation. Replies to comments and orphans find no story and drop out.
    """
    per_parent = scored.groupBy(F.col("parent").alias("_story")).agg(*label_counts("_"))
    linked = (stories.where(F.col("domain").isNotNull() & (F.col("domain") != ""))
              .select(F.col("id").alias("_story"), "domain"))
    per_domain = (per_parent.join(linked, "_story")
                  .groupBy("domain")
                  .agg(F.sum("_total").alias("comment_count"),
                       F.sum("_positive").alias("positive"),
                       F.sum("_negative").alias("negative")))
    return (per_domain.where(F.col("comment_count") >= min_comments)
            .select("domain", "comment_count", "positive", "negative",
                    half_up_share("positive", "comment_count").alias("positive_pct"))
            .orderBy(F.col("comment_count").desc(), F.col("domain").asc())
            .limit(k))


def story_sentiment(scored: DataFrame, stories: DataFrame) -> DataFrame:
    """Direct-discussion sentiment of every story that has direct comments."""
    per_parent = scored.groupBy(F.col("parent").alias("story_id")).agg(*label_counts("_"))
    return (per_parent.join(stories.select(F.col("id").alias("story_id"), "title", "domain"),
                            "story_id")
            .select("story_id", "title", "domain",
                    F.col("_total").alias("total_comments"),
                    F.col("_positive").alias("positive_count"),
                    F.col("_negative").alias("negative_count"),
                    half_up_share("_positive", "_total").alias("positive_ratio")))


def author_sentiment(scored: DataFrame, min_comments: int = 3) -> DataFrame:
    """Label counts per author with at least ``min_comments``; the share is in percent."""
    return (scored.groupBy("author").agg(*label_counts("_"))
            .where(F.col("_total") >= min_comments)
            .select("author", F.col("_total").alias("total_comments"),
                    F.col("_positive").alias("positive_count"),
                    F.col("_negative").alias("negative_count"),
                    half_up_share("_positive", "_total").alias("positive_ratio")))


def author_rank(author_stats: DataFrame, k: int = 20) -> DataFrame:
    """Rank by rounded share, then volume; ties share a rank and leave a gap.

    The filter sits directly on the rank, so Spark keeps at most the top ranks of
    each partition before gathering them for the global ordering.
    """
    window = Window.orderBy(F.col("positive_ratio").desc(), F.col("total_comments").desc())
    return author_stats.withColumn("rank", F.rank().over(window)).where(F.col("rank") <= k)


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Comments per label."""
    return scored.groupBy("sentiment_result").agg(F.count(F.lit(1)).alias("count"))


def event_time(df: DataFrame, column: str = "timestamp") -> Column:
    """The comment's ``timestamp`` text read as a UTC instant."""
    return utc_timestamp(F.col(column))


def window_counts(scored: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Tumbling-window label counts over every comment, however late."""
    return shape_windows(scored.groupBy(F.window(event_time(scored), size).alias("window"))
                         .agg(*label_counts("_")))


def shape_windows(counted: DataFrame) -> DataFrame:
    """Flatten a windowed count into the sentiment window columns."""
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col("_total").alias("total_comments"), F.col("_positive").alias("positive_count"),
        F.col("_negative").alias("negative_count"),
        half_up_share("_positive", "_total").alias("positive_ratio"))
