"""Discussions in the order in which a reader sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.threads import COMMENT, STORY
from threadlens.sources.tables import stored_step

# Place of a reply that its parent doesn't list.
UNLISTED = 2**31 - 1


def _listed_places(items: DataFrame) -> DataFrame:
    """``parent, id, place``: where each item first stands in its parent's ``kids``."""
    return (items.select(F.col("id").alias("parent"), F.posexplode("kids").alias("_at", "id"))
            .groupBy("parent", "id").agg(F.min("_at").alias("place")))


def _with_place(replies: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``_place``, which orders a reply among those to the same parent."""
    place = F.struct(F.coalesce("place", F.lit(UNLISTED)).alias("listed"), F.col("id").alias("id"))
    return replies.join(places, ["parent", "id"], "left").withColumn("_place", place).drop("place")


def thread_paths(items: DataFrame, places: DataFrame, max_depth: int = 50) -> DataFrame:
    """``id, path`` of every item whose thread starts with a story.

    The path holds the places passed on the way from the story to the item; a story's is
    empty. Paths are put together by pointer doubling: in each round, an item's path is
    preceded by that of the item it has reached so far, so about log2(``max_depth``)
    joins build paths of any depth. Items more than ``max_depth`` links deep have none.
    """
    stories = items.where(F.col("source") == STORY).select("id")
    comments = items.where((F.col("source") == COMMENT) & F.col("parent").isNotNull()).select("id", "parent")
    rooted = stories.select(F.col("id").alias("_reached"), F.lit(True).alias("_at_story"))
    state = stored_step(
        _with_place(comments, places).select("id", F.col("parent").alias("_reached"), F.array("_place").alias("path"))
        .join(rooted, "_reached", "left").withColumn("_at_story", F.coalesce("_at_story", F.lit(False))), "thread-paths")
    while not state.where("not _at_story").isEmpty():
        onward = state.select(F.col("id").alias("_reached"), F.col("_reached").alias("_next"),
                              F.col("path").alias("_before"), F.col("_at_story").alias("_done"))
        moved = (state.where("not _at_story").join(onward, "_reached")
                 .select("id", F.col("_next").alias("_reached"), F.concat("_before", "path").alias("path"),
                         F.col("_done").alias("_at_story")).where(F.size("path") <= max_depth))
        state = stored_step(state.where("_at_story").unionByName(moved.select(
            *[F.col(c) for c in state.columns])), "thread-paths")
    none = F.array().cast(state.schema["path"].dataType)
    return state.select("id", "path").unionByName(stories.select("id", none.alias("path")))


def thread_view(comments: DataFrame, resolved: DataFrame, items: DataFrame) -> DataFrame:
    """Every comment of a story's thread with its 1-based ``position`` in display order.

    A comment is followed by all replies below it before the next one with the same
    parent. Replies to one item stand in the order of its ``kids``; those it doesn't list
    come last, by id. Items that are not among ``comments``, such as deleted ones, hold their
    place without getting a row. ``resolved`` gives the ``story_id`` and ``depth`` of each comment.

    Rows are numbered in two steps, so that one story with very many comments is spread over
    many tasks: all rows are sorted by range, numbered within each range, and then
    moved on by what the ranges before hold of the same story.
    """
    places = stored_step(_listed_places(items), "listed-places")
    parents = thread_paths(items, places).select(F.col("id").alias("parent"), F.col("path").alias("_above"))
    rooted = comments.join(resolved.where("story_id is not null").select("id", "story_id", "depth"), "id")
    placed = (_with_place(rooted.select("id", "parent", "story_id", "depth"), places).join(parents, "parent")
              .select("story_id", F.concat("_above", F.array("_place")).alias("_path"), "id", "depth"))
    ranged = stored_step(placed.repartitionByRange("story_id", "_path")
                         .withColumn("_range", F.spark_partition_id()), "thread-order")
    before = Window.partitionBy("story_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ranged.groupBy("story_id", "_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("story_id", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")))
    within = F.row_number().over(Window.partitionBy("story_id", "_range").orderBy("_path"))
    numbered = (ranged.withColumn("_within", within).join(earlier, ["story_id", "_range"])
                .select("id", "story_id", (F.col("_earlier") + F.col("_within")).alias("position"), "depth"))
    return numbered.join(comments.select("id", "author", "text_clean"), "id").select(
        "story_id", "position", "id", "depth", "author", "text_clean")
