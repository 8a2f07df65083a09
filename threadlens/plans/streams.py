"""Streaming jobs of a lake, run as scheduled available-now queries.

Each job keeps its checkpoint at a fixed place in the lake, so running it again
resumes from where the last run stopped instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from threadlens.operators.sentiment import comments_sentiment
from threadlens.operators.text import extract_keywords
from threadlens.schemas import BRONZE_COMMENTS, SILVER_COMMENTS
from threadlens.sources.streams import table_stream, topic_stream
from threadlens.sources.tables import table_path
from threadlens.streaming import ingest, silver, windows
from threadlens.streaming.runner import path_exists, run_to_end, start
from threadlens.plans.lake import Lake


def _checkpoint(lake: Lake, name: str) -> str:
    return lake.path("checkpoints", name)


def ingest_bronze(lake: Lake, batch_offset: int = 0) -> tuple[str, str]:
    """Land both topic tails in streamed Bronze tables; returns their paths."""
    spark = lake.spark
    root = lake.path("stream", "bronze")
    for kind, topic, schema in (("stories", "story_messages", ingest.STORY_ITEM),
                                ("comments", "comment_messages", ingest.COMMENT_ITEM)):
        messages = topic_stream(spark, table_path(lake.source_dir, topic), kind, fmt="parquet")
        run_to_end(ingest.bronze_append(messages, schema, f"{root}/{kind}",
                                        _checkpoint(lake, f"bronze_{kind}"), once=True,
                                        batch_offset=batch_offset))
    return f"{root}/stories", f"{root}/comments"


def streamed_bronze_comments(lake: Lake) -> DataFrame:
    _, comments = ingest_bronze(lake)
    return ingest.read_bronze(lake.spark, comments, "comments")


def silver_comment_stream(lake: Lake) -> DataFrame:
    """Append-only Silver comments fed from Bronze comments as a stream."""
    path = lake.path("stream", "silver_comments")
    sources = [table_stream(lake.spark, p, BRONZE_COMMENTS)
               for p in lake.bronze_paths["bronze_comments"]]
    bronze = sources[0]
    for other in sources[1:]:
        bronze = bronze.unionByName(other)
    run_to_end(silver.silver_comment_stream(bronze, path, _checkpoint(lake, "silver_comments"),
                                            once=True))
    return lake.spark.read.parquet(path).select(*silver.SILVER_COLUMNS)


def _silver_source(lake: Lake) -> DataFrame:
    silver_comment_stream(lake)
    schema = StructType(SILVER_COMMENTS.fields + [StructField("_epoch", LongType())])
    return table_stream(lake.spark, lake.path("stream", "silver_comments"), schema).drop("_epoch")


def _derived_stream(lake: Lake, name: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``derive`` makes of each Silver micro-batch, stored and read on as a stream.

    All joins are allowed within a micro-batch, so dictionaries may have any size. A retried
    micro-batch replaces its own rows.
    """
    path = lake.path("stream", name)
    shape = derive(lake.spark.createDataFrame([], SILVER_COMMENTS)).schema
    schema = StructType(shape.fields + [StructField("_epoch", LongType())])

    def write(batch: DataFrame, epoch: int) -> None:
        (derive(batch).withColumn("_epoch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(path))

    run_to_end(start(_silver_source(lake).writeStream.foreachBatch(write), _checkpoint(lake, name),
                     once=True))
    return table_stream(lake.spark, path, schema).drop("_epoch")


def sentiment_real_time(lake: Lake) -> DataFrame:
    """5-minute tumbling sentiment windows appended to Gold as each window closes."""
    path = lake.path("gold", "sentiment_real_time")
    polarity = lake.polarity()
    if isinstance(polarity, dict):
        out = windows.sentiment_windows(_silver_source(lake), polarity)
    else:
        out = windows.count_labels(_derived_stream(
            lake, "labelled_comments", lambda batch: comments_sentiment(batch, polarity)))
    run_to_end(windows.stream_append_sink(out, path, _checkpoint(lake, "sentiment_real_time"),
                                          once=True))
    return lake.spark.read.parquet(path)


def keywords_real_time(lake: Lake, mode: str = "complete", min_len: int = 0) -> DataFrame:
    """Sliding keyword windows written to Gold.

    ``complete`` replaces the whole table on every trigger and keeps every
    window's state; ``append`` writes each window once the watermark closes it
    and lets the state of closed windows go.
    """
    name = "keywords_real_time" if mode == "complete" else f"keywords_real_time_{mode}"
    path = lake.path("gold", name)
    stops, lemmas = lake.stop_words(), lake.lemmas()
    if isinstance(stops, list) and isinstance(lemmas, dict):
        out = windows.keyword_windows(_silver_source(lake), stops, lemmas, min_len=min_len)
    else:
        out = windows.count_keywords(_derived_stream(
            lake, "comment_keywords", lambda batch: extract_keywords(batch, stops, lemmas)),
            min_len=min_len)
    sink = windows.stream_complete_sink if mode == "complete" else windows.stream_append_sink
    run_to_end(sink(out, path, _checkpoint(lake, name), once=True))
    return lake.spark.read.parquet(path)


def stream_dedup_items(lake: Lake) -> DataFrame:
    """Each comment item of the comment topic once, first copy winning."""
    path = lake.path("stream", "comment_items")
    messages = topic_stream(lake.spark, table_path(lake.source_dir, "comment_messages"),
                            "comments", fmt="parquet")
    run_to_end(silver.item_dedup_stream(messages, path, _checkpoint(lake, "comment_items"),
                                        once=True))
    return lake.spark.read.parquet(path).select(*silver.ITEM_COLUMNS)


def model_on_stream(lake: Lake, model, name: str = "text_model",
                    prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply a fitted text model to the Silver comment stream; returns what it wrote.

    ``prepare`` makes the model's input of each micro-batch, where that takes joins.
    """
    from threadlens.operators.models import apply_text_model
    path = lake.path("stream", name)
    source = _derived_stream(lake, f"{name}_input", prepare) if prepare else _silver_source(lake)
    out = apply_text_model(model, source)
    run_to_end(start(out.writeStream.outputMode("append").format("parquet").option("path", path),
                     _checkpoint(lake, name), once=True))
    return lake.spark.read.parquet(path) if path_exists(lake.spark, path) else None
