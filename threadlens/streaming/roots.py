"""The story that each comment belongs to, kept up to date as items land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from threadlens.operators.silver import dedup_by_id, valid_ids
from threadlens.operators.threads import COMMENT, STORY
from threadlens.sources.tables import read_or_empty, stored_step
from threadlens.streaming.dedup import EPOCH
from threadlens.streaming.runner import start

ROOTED = StructType([StructField("id", LongType()), StructField("story_id", LongType()), StructField("depth", IntegerType()),
                     StructField("resolved_in", LongType()), StructField(EPOCH, LongType())])
WAITING = StructType([StructField(name, LongType()) for name in ("id", "parent", "load", EPOCH, "_slot")])


def landed_items(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Both Bronze tables (batches or streams) as one: what the thread roots are made from."""
    def side(rows: DataFrame, kind: str, parent) -> DataFrame:
        return valid_ids(rows).select("id", F.lit(kind).alias("kind"), parent.alias("parent"),
                                      F.col("_batch_id").alias("load"), F.col("_kafka_offset").alias("_offset"))
    return side(stories, STORY, F.lit(None).cast("long")).unionByName(side(comments, COMMENT, F.col("parent")))


class ThreadRoots:
    """A stored table of comments with their story, to which each micro-batch adds.

    An item's first copy decides. A comment whose thread is complete gets a row that never changes
    again. Comments that wait for an item above them are kept apart; a micro-batch resolves only
    these and its own new comments. Each micro-batch writes its own partitions and reads none that a
    repetition of it has written, so it can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _rooted(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/rooted", ROOTED)

    def _waiting(self, epoch: int) -> DataFrame:
        """Comments that were waiting after a micro-batch."""
        return read_or_empty(self.spark, f"{self.path}/waiting", WAITING).where(
            (F.col("_slot") == epoch % 3) & (F.col(EPOCH) == epoch)).select("id", "parent", "load")

    def _write(self, rows: DataFrame, name: str, partition: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition)
         .parquet(f"{self.path}/{name}"))

    def update(self, batch: DataFrame, epoch: int) -> None:
        """Take in the rows of :func:`landed_items` of one micro-batch."""
        before = self._rooted().where(F.col(EPOCH) < epoch)
        waiting = self._waiting(epoch - 1)
        first = dedup_by_id(batch, order=[F.desc("kind"), "load", "_offset", F.asc_nulls_last("parent")])
        new = stored_step(first.join(before.select("id"), "id", "left_anti").join(waiting.select("id"), "id", "left_anti"),
                          "landed-items")
        stories = new.where(F.col("kind") == STORY).select(
            "id", F.col("id").alias("story_id"), F.lit(0).alias("depth"), F.col("load").alias("resolved_in"))
        open_comments = waiting.unionByName(new.where(F.col("kind") == COMMENT).select("id", "parent", "load"))
        rooted, left = self._resolve(open_comments, before.drop(EPOCH).unionByName(stories))
        self._write(rooted.unionByName(stories).withColumn(EPOCH, F.lit(epoch).cast("long")), "rooted", EPOCH)
        self._write(left.select("id", "parent", "load", F.lit(epoch).cast("long").alias(EPOCH),
                                F.lit(epoch % 3).cast("long").alias("_slot")), "waiting", "_slot")

    @staticmethod
    def _resolve(comments: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Comments whose thread is complete, with their root, and the others.

        Each round, a comment that has not reached a known root moves on to where the comment
        that it has reached points, which doubles the links covered.
        """
        known = roots.select(F.col("id").alias("_reached"), "story_id", F.col("depth").alias("_more"), "resolved_in")
        state = stored_step(
            comments.select("id", F.col("parent").alias("_reached"), "load", F.lit(1).alias("depth"))
            .join(known, "_reached", "left")
            .select("id", F.coalesce("story_id", "_reached").alias("_reached"), F.greatest("load", "resolved_in").alias("latest"),
                    (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("story_id").isNotNull().alias("_done")),
            "thread-roots")
        covered, total = 1, state.count()
        # Chains still open after so many links go round in a circle.
        while covered < 2 * total:
            onward = state.select(F.col("id").alias("_reached"), F.col("_reached").alias("_next"), F.col("latest").alias("_latest"),
                                  F.col("depth").alias("_more"), F.col("_done").alias("_at_story"))
            moved = state.where("not _done").join(onward, "_reached").select(
                "id", F.col("_next").alias("_reached"), F.greatest("latest", "_latest").alias("latest"),
                (F.col("depth") + F.col("_more")).alias("depth"), F.col("_at_story").alias("_done"))
            if moved.isEmpty():
                break
            # What reached an item that hasn't landed drops out here and waits.
            state, covered = stored_step(state.where("_done").unionByName(moved), "thread-roots"), 2 * covered
        done = state.where("_done").select("id", F.col("_reached").alias("story_id"), F.col("depth").cast("int").alias("depth"),
                                           F.col("latest").alias("resolved_in"))
        return done, comments.join(done.select("id"), "id", "left_anti")

    def comments(self, epoch: int | None = None) -> DataFrame:
        """``id, story_id, depth, resolved_in`` of every comment; nulls while its thread is incomplete."""
        waiting = read_or_empty(self.spark, f"{self.path}/waiting", WAITING)
        last = waiting.agg(F.max(EPOCH)).first()[0] if epoch is None else epoch
        # A micro-batch that left nothing waiting is known by its resolved rows.
        last = max(last if last is not None else -1, self._rooted().agg(F.max(EPOCH)).first()[0] or 0)
        null = lambda kind: F.lit(None).cast(kind)
        return self._rooted().where("depth > 0").drop(EPOCH).unionByName(self._waiting(last).select(
            "id", null("long").alias("story_id"), null("int").alias("depth"), null("long").alias("resolved_in")))


def thread_root_stream(stories: DataFrame, comments: DataFrame, path: str, checkpoint: str, once: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the :class:`ThreadRoots` at ``path`` up to date with both Bronze streams."""
    roots = ThreadRoots(stories.sparkSession, path)
    return start(landed_items(stories, comments).writeStream.foreachBatch(roots.update), checkpoint, once=once,
                 processing_time=processing_time)
