"""Topic records to Bronze, one partition per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.bronze import to_bronze
from threadlens.schemas import BRONZE_COMMENTS, BRONZE_STORIES, COMMENT_ITEM, STORY_ITEM
from threadlens.sources.streams import topic_stream
from threadlens.streaming.runner import holds_files, path_exists, start


def bronze_append(messages: DataFrame, item_schema, path: str, checkpoint: str,
                  once: bool = False, fmt: str = "parquet", batch_offset: int = 0,
                  processing_time: str | None = None, keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each non-empty micro-batch of records to a Bronze table.

    Rows are parsed, time-stamped and written to the partition of their
    micro-batch (``_batch_id``) with dynamic overwrite, so a retried batch
    replaces its own rows instead of appending them twice. No deduplication
    happens here: a re-sent item lands as another row. ``batch_offset`` is added
    to the micro-batch number, to continue the numbering of earlier loads. ``keep`` names
    further columns of the parsed records to store, such as ``_produced_at``.
    """
    spark = messages.sparkSession
    if not path_exists(spark, f"{checkpoint}/commits") and holds_files(spark, path):
        raise ValueError(f"{path} already holds data but {checkpoint} is a new checkpoint; "
                         "batch numbers would restart and overwrite earlier loads")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_bronze_batch(batch, batch_id + batch_offset, item_schema, path, fmt, keep)

    return start(messages.writeStream.foreachBatch(write_batch), checkpoint, once=once,
                 processing_time=processing_time)


def write_bronze_batch(batch: DataFrame, batch_id: int, item_schema, path: str,
                       fmt: str = "parquet", keep: tuple[str, ...] = ()) -> None:
    """Write one micro-batch of records as Bronze partition ``_batch_id``; skip it if empty.

    Writing the same batch again replaces that partition, so a retry is harmless.
    """
    if batch.isEmpty():
        return
    rows = to_bronze(batch, item_schema, F.lit(batch_id), keep=keep)
    (rows.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch_id").save(path))


def ingest_bronze_stream(spark: SparkSession, story_source: str, comment_source: str,
                         bronze_root: str, checkpoint_root: str, fmt: str = "parquet",
                         once: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream both topics from their earliest offsets into Bronze stories and comments.

    Each topic has its own query and checkpoint, so each resumes where it stopped.
    With ``fmt="kafka"`` the sources are bootstrap servers; otherwise they are
    folders (or files) of landed topic records.
    """
    stories = topic_stream(spark, story_source, "stories", fmt=fmt)
    comments = topic_stream(spark, comment_source, "comments", fmt=fmt)
    q1 = bronze_append(stories, STORY_ITEM, f"{bronze_root}/stories", f"{checkpoint_root}/stories",
                       once=once)
    q2 = bronze_append(comments, COMMENT_ITEM, f"{bronze_root}/comments",
                       f"{checkpoint_root}/comments", once=once)
    return q1, q2


def read_bronze(spark: SparkSession, path: str, kind: str = "comments") -> DataFrame:
    """Read a streamed Bronze table back in Bronze column order."""
    schema = BRONZE_COMMENTS if kind == "comments" else BRONZE_STORIES
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
