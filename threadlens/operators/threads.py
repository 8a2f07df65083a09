"""Thread structure: root story of every comment and per-story comment statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.silver import dedup_by_id, valid_ids

STORY, COMMENT = "story", "comment"


def latest_items(stories: DataFrame, comments: DataFrame,
                 columns: tuple[str, ...] = ("type", "by", "time", "kids")) -> DataFrame:
    """Every item id once, from its newest copy, tagged with the table it came from.

    Columns are ``id, source ('story' or 'comment'), parent`` and ``columns``.
    Deleted and dead comments are items too.
    """
    def side(df: DataFrame, source: str) -> DataFrame:
        parent = F.col("parent") if source == COMMENT else F.lit(None).cast("long")
        return valid_ids(df).select("id", F.lit(source).alias("source"), parent.alias("parent"),
                                    *columns, "_kafka_offset", "_batch_id")
    both = side(stories, STORY).unionByName(side(comments, COMMENT))
    return dedup_by_id(both).drop("_kafka_offset", "_batch_id")


def resolve_story_id(comments: DataFrame, items: DataFrame, max_depth: int = 50,
                     checkpoint: bool = True) -> DataFrame:
    """Add ``story_id`` and ``depth``: the first story reached by following parents.

    Pointer doubling: every comment item starts pointing at its parent, one link
    away; each round, a still-unresolved pointer jumps to where its target points,
    doubling the links covered. About log2(max_depth) rounds resolve every chain;
    a chain that hits a missing item or needs more than ``max_depth`` links (a
    cycle, for instance) resolves to null. Only unresolved pointers take part in
    a round, and each round's state is checkpointed to cut the lineage.
    """
    kind = items.select(F.col("id").alias("_node"), F.col("source").alias("_kind"))

    def classify(state: DataFrame) -> DataFrame:
        # status: 'story' when the target is a story, 'dead' when it names nothing
        # (or too many links were needed), 'open' when it is another comment.
        joined = state.join(kind, state["target"] == kind["_node"], "left")
        status = (F.when(F.col("depth") > max_depth, F.lit("dead"))
                  .when(F.col("_kind") == STORY, F.lit("story"))
                  .when(F.col("_kind") == COMMENT, F.lit("open"))
                  .otherwise(F.lit("dead")))
        return joined.select("node", "target", "depth", status.alias("status"))

    state = classify(items.where(F.col("source") == COMMENT)
                     .select(F.col("id").alias("node"), F.col("parent").alias("target"),
                             F.lit(1).alias("depth")))
    state = _cut(state, checkpoint)
    rounds = 0
    while state.where(F.col("status") == "open").limit(1).count() > 0:
        rounds += 1
        if 2 ** (rounds - 1) > max_depth + 1:
            break
        done = state.where(F.col("status") != "open")
        hop = state.select(F.col("node").alias("_via"), F.col("target").alias("_to"),
                           F.col("depth").alias("_d"), F.col("status").alias("_s"))
        moved = (state.where(F.col("status") == "open")
                 .join(hop, F.col("target") == F.col("_via"), "left")
                 .select("node", F.coalesce("_to", "target").alias("target"),
                         (F.col("depth") + F.coalesce("_d", F.lit(max_depth + 1))).alias("depth"),
                         F.coalesce("_s", F.lit("dead")).alias("status")))
        moved = moved.withColumn("status", F.when(F.col("depth") > max_depth, F.lit("dead"))
                                 .otherwise(F.col("status")))
        state = _cut(done.unionByName(moved), checkpoint)
    # Stories join the state as roots zero links from themselves, so each
    # comment's parent (its first link) needs a single lookup.
    roots = items.where(F.col("source") == STORY).select(
        F.col("id").alias("node"), F.col("id").alias("target"), F.lit(0).alias("depth"),
        F.lit("story").alias("status"))
    final = state.unionByName(roots).select(
        F.col("node").alias("_node"), F.col("target").alias("_root"),
        F.col("depth").alias("_rd"), F.col("status").alias("_rs"))
    joined = comments.join(final, comments["parent"] == final["_node"], "left")
    reached = (F.col("_rs") == "story") & (F.col("_rd") + 1 <= max_depth)
    return joined.select(*[comments[c] for c in comments.columns],
                         F.when(reached, F.col("_root")).cast("long").alias("story_id"),
                         F.when(reached, F.col("_rd") + 1).cast("int").alias("depth"))


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    return df.checkpoint(eager=True) if checkpoint else df


def story_comment_stats(resolved: DataFrame) -> DataFrame:
    """Per root story: comment count, average word count and average quality."""
    return (resolved.where(F.col("story_id").isNotNull()).groupBy("story_id")
            .agg(F.count(F.lit(1)).alias("actual_comments"),
                 F.avg("word_count").alias("avg_word_count"),
                 F.avg("quality_score").alias("avg_quality")))


def stories_with_stats(stories: DataFrame, stats: DataFrame) -> DataFrame:
    """Every story with its comment statistics; a story without comments gets nulls."""
    return (stories.select("id", "title", "score")
            .join(stats.withColumnRenamed("story_id", "id"), "id", "left")
            .select("id", "title", "score", "actual_comments", "avg_word_count", "avg_quality"))


def top_story_discussions(stories: DataFrame, resolved: DataFrame, k: int = 10) -> DataFrame:
    """Top discussions by score, grouping stories that share title and score.

    Comments are summed per story before the join, so a hot thread is one row.
    """
    per_story = (resolved.where(F.col("story_id").isNotNull()).groupBy("story_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("points").alias("_points")))
    joined = stories.select(F.col("id").alias("story_id"), "title", "score") \
        .join(per_story, "story_id", "left")
    grouped = joined.groupBy("title", "score").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("comment_count"),
        F.sum("_points").alias("_points"))
    return (grouped.select("title", "score", "comment_count",
                           F.when(F.col("comment_count") > 0,
                                  F.col("_points") / F.col("comment_count") / F.lit(1000))
                           .cast("double").alias("avg_quality"))
            .orderBy(F.col("score").desc_nulls_last(), F.col("comment_count").desc(),
                     F.col("title").asc_nulls_last())
            .limit(k))


def missing_items(stories: DataFrame, comments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every id that items or rankings refer to but that never landed.

    ``replies`` counts the comments that have it as parent, ``listed_by`` the items that have it
    among their kids, ``snapshots`` the rankings that list it, each once; ``best_rank`` is its
    best place in a ranking. References to landed items go before anything is counted.
    """
    def named(rows: DataFrame, kind: str, target, source: str, rank=None) -> DataFrame:
        rank = F.lit(None) if rank is None else rank
        return rows.select(target.alias("id"), F.lit(kind).alias("kind"), F.col(source).alias("_by"),
                           rank.cast("int").alias("_rank"))

    kids = lambda rows: named(valid_ids(rows).select("id", F.explode("kids").alias("_kid")), "kid", F.col("_kid"), "id")
    ranked = snapshots.select("snapshot_id", F.posexplode("ids").alias("_at", "_id"))
    references = (named(valid_ids(comments), "reply", F.col("parent"), "id").unionByName(kids(stories)).unionByName(kids(comments))
                  .unionByName(named(ranked, "rank", F.col("_id"), "snapshot_id", F.col("_at") + 1)))
    landed = valid_ids(stories).select("id").unionByName(valid_ids(comments).select("id")).distinct()
    once = (references.where(F.col("id").isNotNull()).join(landed, "id", "left_anti")
            .groupBy("id", "kind", "_by").agg(F.min("_rank").alias("_rank")))
    return once.groupBy("id").agg(
        F.count_if(F.col("kind") == "reply").alias("replies"), F.count_if(F.col("kind") == "kid").alias("listed_by"),
        F.count_if(F.col("kind") == "rank").alias("snapshots"), F.min("_rank").alias("best_rank"))


def thread_descendants(stories: DataFrame, resolved: DataFrame) -> DataFrame:
    """Direct and whole-thread comment counts of every story, beside ``descendants``."""
    direct = resolved.groupBy(F.col("parent").alias("story_id")).agg(
        F.count(F.lit(1)).alias("_direct"))
    whole = (resolved.where(F.col("story_id").isNotNull()).groupBy("story_id")
             .agg(F.count(F.lit(1)).alias("_all")))
    base = stories.select(F.col("id").alias("story_id"), "descendants")
    return (base.join(direct, "story_id", "left").join(whole, "story_id", "left")
            .select("story_id", F.coalesce("_direct", F.lit(0)).cast("long").alias("direct_comments"),
                    F.coalesce("_all", F.lit(0)).cast("long").alias("all_comments"),
                    "descendants"))


def reply_pairs(comments: DataFrame, items: DataFrame) -> DataFrame:
    """Who replies to whom: replies per (author, parent's author).

    Replies are counted per (author, parent) before the parent's author is looked
    up, so a comment or story with a huge number of replies is one row per
    replying author at the join. Parents that name no item drop out; null
    authors on either side form their own groups.
    """
    per_parent = comments.groupBy("author", F.col("parent").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    owners = items.select(F.col("id").alias("_p"), F.col("by").alias("parent_author"))
    return (per_parent.join(owners, "_p").groupBy("author", "parent_author")
            .agg(F.sum("_n").cast("long").alias("replies")))
