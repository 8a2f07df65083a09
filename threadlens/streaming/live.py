"""All streams of the site at once, from topic records to the live Gold windows."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType, TimestampType)

from threadlens.operators.silver import live_comments, non_empty_text, tie_breakers, valid_ids, with_clean_text
from threadlens.operators.versions import label_as_of
from threadlens.schemas import BRONZE_COMMENTS, COMMENT_ITEM, STORY_ITEM
from threadlens.sources.streams import table_stream, topic_stream
from threadlens.sources.tables import read_or_empty
from threadlens.streaming import windows
from threadlens.streaming.dedup import EPOCH, first_copy_sink
from threadlens.streaming.ingest import bronze_append
from threadlens.streaming.runner import make_folder, start

PRODUCED = StructField("_produced_at", TimestampType())
LIVE_COMMENTS = StructType([
    StructField("id", LongType()), StructField("author", StringType()), StructField("parent", LongType()),
    StructField("text_clean", StringType()), StructField("timestamp", StringType()),
    StructField("arrived_at", TimestampType())])
LABELLED = StructType([StructField("id", LongType()), StructField("arrived_at", TimestampType()),
                       StructField("timestamp", StringType()), StructField("sentiment_result", StringType()),
                       StructField("keywords", ArrayType(StringType()))])


class LiveStreams:
    """The site's streams, which run side by side until they are stopped.

    Both topics are appended to Bronze; new comments go from there to Silver, each once and as it
    first arrived; Silver comments are labelled; labels and keywords are counted in event-time
    windows. Each step reads the table of the one before as a stream and has its own
    checkpoint, so after a stop or a failure each goes on where it was.

    ``records`` holds a folder of records per topic (``stories``, ``comments``) or, with
    ``fmt="kafka"``, names the servers. ``dictionaries`` returns the tables ``sentiment_words``,
    ``stop_words``, ``lemma_forms`` and ``changes``. It is called for every micro-batch, so edits
    take effect while the streams run. All tables lie below ``root``.
    """

    def __init__(self, spark: SparkSession, records: str, root: str,
                 dictionaries: Callable[[], dict[str, DataFrame]], fmt: str = "parquet",
                 processing_time: str = "1 second"):
        self.spark, self.records, self.root, self.fmt = spark, records.rstrip("/"), root.rstrip("/"), fmt
        self.dictionaries, self.every = dictionaries, processing_time
        self.queries: dict[str, StreamingQuery] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def _stream(self, table: str, schema: StructType, partition: str = EPOCH) -> DataFrame:
        """A table's new rows; the column that it is partitioned by has to come last."""
        make_folder(self.spark, self.path(table))
        fields = [f for f in schema if f.name != partition] + [StructField(partition, LongType())]
        return table_stream(self.spark, self.path(table), StructType(fields))

    def start(self) -> "LiveStreams":
        """Start or resume every stream."""
        steps = {"bronze_stories": lambda: self._bronze("stories", STORY_ITEM),
                 "bronze_comments": lambda: self._bronze("comments", COMMENT_ITEM),
                 "silver_comments": self._silver, "labelled_comments": self._labelled,
                 "sentiment_real_time": self._sentiment, "keywords_real_time": self._keywords}
        for name, begin in steps.items():
            if name not in self.queries or not self.queries[name].isActive:
                self.queries[name] = begin()
        return self

    def stop(self, patience: float = 60.0) -> None:
        """Stop every stream, from the first step to the last.

        Each may finish its micro-batch for ``patience`` seconds; one that is cut off is repeated
        after the next start.
        """
        until = time.monotonic() + patience
        for query in self.queries.values():
            while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
                time.sleep(0.05)
            query.stop()

    def wait_until_idle(self) -> None:
        """Block until all records that have arrived so far have passed every step."""
        for query in self.queries.values():
            query.processAllAvailable()

    def table(self, name: str, schema: StructType) -> DataFrame:
        """A table as it stands, empty before its first rows."""
        return read_or_empty(self.spark, self.path(name), schema).select(schema.fieldNames())

    def comments(self) -> DataFrame:
        """The live Silver comments."""
        return self.table("silver/comments", LIVE_COMMENTS)

    def labelled(self) -> DataFrame:
        """The live comments' labels and keywords."""
        return self.table("gold/labelled_comments", LABELLED)

    def _bronze(self, topic: str, schema: StructType) -> StreamingQuery:
        source = self.records if self.fmt == "kafka" else f"{self.records}/{topic}"
        if self.fmt != "kafka":
            make_folder(self.spark, source)
        return bronze_append(topic_stream(self.spark, source, topic, fmt=self.fmt), schema, self.path(f"bronze/{topic}"),
                             self._checkpoint(f"bronze_{topic}"), processing_time=self.every, keep=(PRODUCED.name,))

    def _silver(self) -> StreamingQuery:
        bronze = self._stream("bronze/comments", StructType([*BRONZE_COMMENTS, PRODUCED]), "_batch_id")
        live = with_clean_text(live_comments(valid_ids(bronze)))
        order = lambda: [F.col("_produced_at").asc(), F.col("_kafka_partition").asc(), F.col("_kafka_offset").asc(),
                         *tie_breakers(live.columns)]
        finish = lambda first: non_empty_text(first).select(
            "id", F.col("by").alias("author"), "parent", "text_clean", "timestamp", F.col("_produced_at").alias("arrived_at"))
        # No horizon: a comment sent again after months must not come up as a new one.
        return first_copy_sink(live, "id", order, "_produced_at", self.path("silver/comments"),
                               self._checkpoint("silver_comments"), None, finish, processing_time=self.every)

    def _labelled(self) -> StreamingQuery:
        path = self.path("gold/labelled_comments")

        def write(batch: DataFrame, epoch: int) -> None:
            rows = label_as_of(batch, **self.dictionaries()).select(*LABELLED.fieldNames(), F.lit(epoch).alias(EPOCH))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(path)

        return start(self._stream("silver/comments", LIVE_COMMENTS).writeStream.foreachBatch(write),
                     self._checkpoint("labelled_comments"), processing_time=self.every)

    def _sentiment(self) -> StreamingQuery:
        counted = windows.count_labels(self._stream("gold/labelled_comments", LABELLED))
        return windows.stream_append_sink(counted, self.path("gold/sentiment_real_time"),
                                          self._checkpoint("sentiment_real_time"), processing_time=self.every)

    def _keywords(self) -> StreamingQuery:
        words = self._stream("gold/labelled_comments", LABELLED).select("timestamp", F.explode("keywords").alias("keyword"))
        return windows.stream_complete_sink(windows.count_keywords(words), self.path("gold/keywords_real_time"),
                                            self._checkpoint("keywords_real_time"), processing_time=self.every)
