"""The life of a story: its versions, repostings, time on the front page and late comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.bronze import utc_timestamp
from threadlens.operators.silver import dedup_by_id, tie_breakers, valid_ids

VERSIONED = ["title", "url", "text", "score", "descendants"]


def story_history(bronze: DataFrame) -> DataFrame:
    """Every version of each story with the time it was current.

    A version starts at the first copy and at each later copy that differs from the one
    before it in a column of ``VERSIONED``; ``valid_to`` is null for the latest.
    """
    copies = dedup_by_id(valid_ids(bronze), order=tie_breakers(bronze.columns),
                         key=["id", "_kafka_offset", "_batch_id"])
    by_arrival = Window.partitionBy("id").orderBy("_kafka_offset", "_batch_id")
    state = F.struct(*VERSIONED)
    first = (copies.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(by_arrival)))
             .where("_changed"))
    return first.select("id", F.row_number().over(by_arrival).alias("version"), *VERSIONED,
                        F.col("_ingested_at").alias("valid_from"),
                        F.lead("_ingested_at").over(by_arrival).alias("valid_to"))


def page_of(url: Column) -> Column:
    """The page behind a web address, whatever its scheme, ``www.``, fragment or tracking
    parameters; null for other addresses."""
    rest = F.regexp_extract(F.trim(url), r"^(?i:https?)://([^#]*)", 1)
    address = F.substring_index(rest, "?", 1)
    host = F.substring_index(address, "/", 1)
    path = F.substr(address, F.length(host) + 1)
    parameters = F.filter(F.split(F.substr(rest, F.length(address) + 2), "&"),
                          lambda p: (p != "") & ~p.startswith("utm_") & ~p.startswith("ref="))
    page = F.concat(
        F.regexp_replace(F.concat(F.regexp_replace(F.lower(host), r"^www\.", ""), path), r"/+\z", ""),
        F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&")))
        .otherwise(""))
    return F.when(F.trim(url).rlike(r"^(?i:https?)://"), page)


def story_reposts(stories: DataFrame) -> DataFrame:
    """Pages posted more than once: their first and their highest-scored story."""
    earliest = F.struct(F.col("timestamp").isNull(), "timestamp", "id")
    highest = F.struct(F.col("score").isNull(), -F.col("score").cast("long"), "id")
    return (stories.withColumn("page", page_of(F.col("url"))).where("page <> ''")
            .groupBy("page")
            .agg(F.count(F.lit(1)).alias("stories"), F.min_by("id", earliest).alias("first_id"),
                 F.min_by("id", highest).alias("top_id"),
                 F.sum(F.coalesce("descendants", F.lit(0))).alias("comments"))
            .where("stories >= 2"))


def _listings(snapshots: DataFrame) -> DataFrame:
    """One row per place of a ranking list: ``snapshot_id, taken_at, rank`` (from 1) and ``id``."""
    return snapshots.select("snapshot_id", "taken_at", F.posexplode("ids").alias("_at", "id")).select(
        "snapshot_id", "taken_at", (F.col("_at") + 1).alias("rank"), "id")


def front_page_life(snapshots: DataFrame, stories: DataFrame) -> DataFrame:
    """How soon each listed story reached the front page, how high it rose and how long it stayed."""
    per_snapshot = _listings(snapshots).groupBy("id", "snapshot_id").agg(
        F.min("taken_at").alias("_first"), F.max("taken_at").alias("_last"),
        F.min(F.struct("rank", "taken_at")).alias("_best"))
    life = per_snapshot.groupBy("id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"), F.min("_best").alias("_best"))
    waited = F.unix_timestamp("first_seen") - F.unix_timestamp(utc_timestamp(F.col("timestamp")))
    return life.join(stories.select("id", "title", "timestamp"), "id").select(
        "id", "title", "snapshots", "first_seen", "last_seen", F.col("_best.rank").alias("best_rank"),
        F.col("_best.taken_at").alias("best_at"), F.floor(waited / 60).alias("minutes_to_front"))


def late_comment_report(stories: DataFrame, resolved: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Comments by the age of their story, per best front-page rank.

    ``late_comments`` counts those of that age or older: what closing threads at that age
    would lose. Stories that were never listed form the null rank.
    """
    best = _listings(snapshots).groupBy("id").agg(F.min("rank").alias("story_rank"))
    ranked = stories.select("id", "timestamp").join(best, "id", "left")
    sizes = ranked.groupBy(F.col("story_rank").alias("_rank")).agg(F.count(F.lit(1)).alias("stories"))
    seconds = lambda column: F.unix_timestamp(utc_timestamp(F.col(column)))
    # Comments of one second count once each, in one row, before the join.
    written = (resolved.where("story_id is not null and timestamp is not null")
               .groupBy("story_id", F.col("timestamp").alias("_written"))
               .agg(F.count(F.lit(1)).alias("_n")))
    age = F.greatest(F.lit(0), F.floor((seconds("_written") - seconds("timestamp")) / 3600).cast("int"))
    counted = (written.join(ranked.where("timestamp is not null"), F.col("story_id") == F.col("id"))
               .groupBy("story_rank", age.alias("age_hours")).agg(F.sum("_n").alias("comments")))
    older = Window.partitionBy("story_rank").orderBy(F.desc("age_hours"))
    return (counted.withColumn("late_comments", F.sum("comments").over(older))
            .join(sizes, F.col("story_rank").eqNullSafe(F.col("_rank")))
            .select("story_rank", "age_hours", "stories", "comments", "late_comments",
                    (F.col("late_comments") / F.col("stories")).alias("late_per_story")))
