"""Influence of authors: a weighted rank over the graph of who replies to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.tables import stored_step

DAMPING = 0.85


def reply_graph(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """``source, target, replies``: how often an author replied to another one.

    Replies are counted per (author, parent) before the parent's author is looked up, so
    a thread with very many replies is one row per author at the join. Replies to oneself,
    to unknown items, and from or to unknown authors are left out.
    """
    per_parent = (comments.where(F.col("author").isNotNull() & F.col("parent").isNotNull())
                  .groupBy(F.col("author").alias("source"), F.col("parent").alias("id"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    owners = (stories.select("id", F.col("author").alias("target"))
              .unionByName(comments.select("id", F.col("author").alias("target")))
              .where(F.col("target").isNotNull()).distinct())
    return (per_parent.join(owners, "id").where(F.col("source") != F.col("target"))
            .groupBy("source", "target").agg(F.sum("_n").alias("replies")))


def author_influence(graph: DataFrame, precision: float = 1e-4, steps: int = 4) -> DataFrame:
    """``author, replies_received, influence`` of everyone who wrote or received a reply.

    An author passes 85% of their influence on to those they reply to, in proportion to the
    replies. The rest, and all the influence of authors who never reply, is shared equally.
    Influences sum to 1.

    What is shared equally only scales the result. So every author starts with one unit,
    the units travel along the replies, 15% less at each step, and all that passes an author
    is added up; at the end the sums are scaled. Units that reach an author without replies
    stop there. The steps end once the last one adds less than ``precision`` times 0.15 to
    every author's sum. A step is one join and one aggregation; ``steps`` of them run before
    the state is stored.
    """
    totals = graph.groupBy("source").agg(F.sum("replies").alias("_all"))
    links = stored_step(graph.join(totals, "source").select(
        "source", "target", "replies", (DAMPING * F.col("replies") / F.col("_all")).alias("_share")), "reply-links")
    state = (links.select(F.col("target").alias("author"), "replies")
             .unionByName(links.select(F.col("source").alias("author"), F.lit(0).cast("long").alias("replies")))
             .groupBy("author").agg(F.sum("replies").alias("replies_received"))
             .withColumns({"_sum": F.lit(1.0), "_moving": F.lit(1.0)}))
    while True:
        for _ in range(steps):
            state = _step(links, state)
        state = stored_step(state, "author-influence")
        added = state.agg(F.max(F.col("_moving") / F.col("_sum"))).first()[0]
        if (added or 0.0) < precision * (1 - DAMPING):
            break
    whole = state.agg(F.sum("_sum")).first()[0]
    return state.select("author", "replies_received", (F.col("_sum") / F.lit(whole)).alias("influence"))


def _step(links: DataFrame, state: DataFrame) -> DataFrame:
    """Pass on what moved in the step before.

    The joins always shuffle: to broadcast the authors would send all of them through the driver
    at each step.
    """
    moving = state.where("_moving > 0").select(F.col("author").alias("source"), "_moving")
    arrived = (links.hint("merge").join(moving, "source")
               .groupBy(F.col("target").alias("author")).agg(F.sum(F.col("_share") * F.col("_moving")).alias("_new")))
    new = F.coalesce("_new", F.lit(0.0))
    return state.hint("merge").join(arrived, "author", "left").select(
        "author", "replies_received", (F.col("_sum") + new).alias("_sum"), new.alias("_moving"))
