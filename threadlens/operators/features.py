"""The documented Silver columns: raw text, counts, flags and a quality score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.silver import live_comments, silver_comments, valid_ids, with_clean_text
from threadlens.sources.tables import stored_step


def _non_empty_array(c: str):
    return F.coalesce(F.size(F.col(c)) > 0, F.lit(False))


def story_features(stories: DataFrame) -> DataFrame:
    """Silver stories (built with raw columns) with the documented story columns."""
    return stories.select(
        "id", "author", "title", "url", "domain", "score",
        F.col("descendants").alias("comment_count"), F.col("text").alias("text_raw"),
        "text_clean",
        (F.col("url").isNotNull() & (F.col("url") != "")).alias("has_url"),
        (F.col("text_clean") != "").alias("has_text"), "type")


def words(text_clean) -> F.Column:
    """The pieces of a cleaned text split on single spaces."""
    return F.split(text_clean, " ", -1)


def comment_features(comments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver comments (built with raw columns) with word and character counts and flags.

    Columns named in ``keep`` stay too.
    """
    return comments.select(
        "id", "author", "parent", "timestamp", F.col("text").alias("text_raw"), "text_clean",
        F.size(words(F.col("text_clean"))).alias("word_count"),
        F.length("text_clean").alias("char_count"),
        (F.col("text_clean") != "").alias("has_text"),
        _non_empty_array("kids").alias("has_replies"),
        F.coalesce(F.col("deleted"), F.lit(False)).alias("is_deleted"),
        F.coalesce(F.col("dead"), F.lit(False)).alias("is_dead"), *keep)


def quality_score(features: DataFrame, max_words: int = 100) -> DataFrame:
    """Quality between 0 and 1 from length, word variety and replies.

    ``points = 6 * min(words, 100) + 3 * (100 * distinct div words) + 100 * replied``,
    in integers so the score is exact, and ``quality_score = points / 1000``.
    """
    distinct = F.size(F.array_distinct(words(F.col("text_clean"))))
    wc = F.col("word_count")
    variety = F.floor(F.lit(100) * F.col("distinct_words") / wc).cast("int")
    points = F.when(wc == 0, F.lit(0)).otherwise(
        F.lit(6) * F.least(wc, F.lit(max_words)) + F.lit(3) * variety
        + F.when(F.col("has_replies"), F.lit(100)).otherwise(F.lit(0)))
    return (features.withColumn("distinct_words", distinct.cast("int"))
            .withColumn("points", points.cast("int"))
            .withColumn("quality_score", (F.col("points") / F.lit(1000)).cast("double")))


MEASURES = ("id", "parent", "timestamp", "word_count", "quality_score", "points")


def comment_measures(bronze: DataFrame) -> DataFrame:
    """``MEASURES`` of every Silver comment, without its text.

    Every copy is measured where it is read, so that texts are not shuffled to find the newest
    one. Only where several copies are equally new but measure differently do their texts
    decide, as in :func:`~threadlens.operators.silver.silver_comments`.
    """
    version = ("_kafka_offset", "_batch_id")
    copies = with_clean_text(live_comments(valid_ids(bronze))).withColumnRenamed("by", "author")
    measured = quality_score(comment_features(copies, version)).select(*MEASURES, "has_text", *version)
    newest = Window.partitionBy("id").orderBy(*[F.desc(c) for c in version])
    found = stored_step(
        measured.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").select(*MEASURES, "has_text").distinct()
        .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("id"))), "comment-measures")
    settled = found.where("_copies = 1 and has_text").select(*MEASURES)
    tied = found.where("_copies > 1").select("id").distinct()
    if tied.isEmpty():
        return settled
    by_text = silver_comments(bronze.join(tied, "id", "left_semi"), keep_raw=True)
    return settled.unionByName(quality_score(comment_features(by_text)).select(*MEASURES))


def high_quality_comments(scored: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Comments whose quality score is strictly above ``threshold``."""
    return (scored.where(F.col("quality_score") > F.lit(threshold))
            .select("id", "author", "word_count", "quality_score", "text_clean"))


def describe_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, one row per column.

    ``columns`` maps the reported name to the source column. All statistics come
    from one aggregation pass with partial aggregation before the shuffle.
    """
    aggs = []
    for name, src in columns.items():
        c = F.col(src).cast("double")
        aggs += [F.count(c).alias(f"{name}__n"), F.avg(c).alias(f"{name}__mean"),
                 F.stddev_samp(c).alias(f"{name}__sd"), F.min(c).alias(f"{name}__min"),
                 F.max(c).alias(f"{name}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__n").alias("n"),
                     F.col(f"{name}__mean").alias("mean"), F.col(f"{name}__sd").alias("stddev"),
                     F.col(f"{name}__min").alias("min"), F.col(f"{name}__max").alias("max"))
            for name in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
