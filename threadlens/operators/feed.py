"""Front-page feed replay: which stories and replies a poller of the ranking captures.

The poller walks snapshots in time order; in each it takes the first ``n`` ranked
ids, captures every story it has not seen, and for each newly captured story its
first ``m`` direct replies that it has not seen. Here the walk is expressed over
all snapshots at once: every capture opportunity is an event with a sort key
``(taken_at, snapshot_id, rank, reply position)``, and an item is captured by its
earliest valid event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.silver import dedup_by_id
from threadlens.operators.threads import STORY


def is_story(items: DataFrame):
    """A story item: from the story table with type ``story``."""
    return (F.col("source") == STORY) & (F.col("type") == "story")


def lookup_items(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Every ranked id that names an item, with its type, author and time."""
    ranked = snapshots.select("snapshot_id", F.posexplode("ids").alias("_p", "id"))
    return (ranked.join(items.select("id", "type", "by", "time"), "id")
            .select("snapshot_id", (F.col("_p") + 1).cast("int").alias("pos"), "id", "type",
                    "by", "time"))


def feed_stories(snapshots: DataFrame, items: DataFrame, n: int = 100,
                 keep_time: bool = False) -> DataFrame:
    """Per snapshot, the story items among the first ``n`` ranked ids.

    The cut comes before the filter, so fewer than ``n`` rows per snapshot is normal.
    """
    extra = ["taken_at"] if keep_time else []
    ranked = snapshots.select("snapshot_id", *extra,
                              F.posexplode(F.slice("ids", 1, n)).alias("_p", "id"))
    stories = items.where(is_story(items)).select("id")
    return ranked.join(stories, "id").select(
        "snapshot_id", *extra, (F.col("_p") + 1).cast("int").alias("rank"), "id")


def feed_comments(items: DataFrame, n: int = 30) -> DataFrame:
    """For each story item, its first ``n`` kids in array order that are items."""
    kids = (items.where(is_story(items))
            .select(F.col("id").alias("story_id"), F.posexplode(F.slice("kids", 1, n))
                    .alias("_p", "id")))
    return (kids.join(items.select("id", "type"), "id")
            .select("story_id", (F.col("_p") + 1).cast("int").alias("pos"), "id", "type"))


def unseen_items(snapshots: DataFrame, items: DataFrame, n: int = 100) -> DataFrame:
    """Per snapshot, the ranked stories that no earlier snapshot ranked."""
    cands = feed_stories(snapshots, items, n, keep_time=True)
    first = cands.groupBy("id").agg(F.min(F.struct("taken_at", "snapshot_id")).alias("_f"))
    return first.select(F.col("_f.snapshot_id").alias("snapshot_id"), "id")


def feed_capture(snapshots: DataFrame, items: DataFrame, n_stories: int = 100,
                 n_comments: int = 30, checkpoint: bool = True
                 ) -> DataFrame:
    """Replay the poller: one row per captured item with where and under what it was caught.

    A story's first ranked appearance captures it unless an earlier reply event
    already captured that id; only stories captured as stories fetch replies. That
    rule is a fixpoint: membership of a story depends only on stories ranked
    before it, so iterating converges (in one round when replies are comments).
    """
    cands = feed_stories(snapshots, items, n_stories, keep_time=True)
    story_events = cands.groupBy("id").agg(
        F.min(F.struct("taken_at", "snapshot_id", "rank", F.lit(0).alias("q"))).alias("key"))
    story_events = _cut(story_events, checkpoint)
    kids = (items.where(is_story(items))
            .select(F.col("id").alias("story_id"),
                    F.posexplode(F.slice("kids", 1, n_comments)).alias("_q", "id"))
            .join(items.select("id"), "id")
            .select("story_id", "id", (F.col("_q") + 1).cast("int").alias("q")))

    def reply_events(captured: DataFrame) -> DataFrame:
        return (captured.select(F.col("id").alias("story_id"), F.col("key").alias("_sk"))
                .join(kids, "story_id")
                .select("id", "story_id",
                        F.struct(F.col("_sk.taken_at").alias("taken_at"),
                                 F.col("_sk.snapshot_id").alias("snapshot_id"),
                                 F.col("_sk.rank").alias("rank"), F.col("q")).alias("key")))

    def step(captured: DataFrame) -> DataFrame:
        first_reply = reply_events(captured).groupBy("id").agg(F.min("key").alias("_rk"))
        kept = story_events.join(first_reply, "id", "left").where(
            F.col("_rk").isNull() | (F.col("key") < F.col("_rk")))
        return _cut(kept.select("id", "key"), checkpoint)

    captured = story_events
    while True:
        nxt = step(captured)
        if nxt.count() == captured.count() and nxt.join(captured, "id", "left_anti").limit(1).count() == 0:
            break
        captured = nxt
    events = (captured.select("id", F.col("id").alias("story_id"), "key",
                              F.lit("story").alias("kind"))
              .unionByName(reply_events(captured).withColumn("kind", F.lit("comment"))))
    first = events.groupBy("id").agg(F.min(F.struct("key", "kind", "story_id")).alias("_e"))
    return first.select(F.col("_e.key.snapshot_id").alias("snapshot_id"), "id",
                        F.col("_e.kind").alias("kind"), F.col("_e.story_id").alias("story_id"))


def captured_items(captured: DataFrame, stories: DataFrame, comments: DataFrame) -> DataFrame:
    """The newest copy of every captured item with all its fields, and the ``kind`` it was captured as."""
    kinds = captured.select("id", "kind")
    copies = stories.unionByName(comments, allowMissingColumns=True)
    return dedup_by_id(copies.join(kinds.select("id"), "id", "left_semi")).join(kinds, "id")


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    return df.checkpoint(eager=True) if checkpoint else df
