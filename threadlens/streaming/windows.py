"""Event-time windows over the Silver comment stream, written to Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.sentiment import comments_sentiment, event_time, label_counts, shape_windows
from threadlens.operators.text import extract_keywords
from threadlens.streaming.runner import start


def with_event_time(stream: DataFrame, delay: str = "10 minutes", column: str = "timestamp"
                    ) -> DataFrame:
    """Add ``event_time`` (the UTC reading of ``column``) and a watermark on it."""
    return stream.withColumn("event_time", event_time(stream, column)).withWatermark(
        "event_time", delay)


def _require_inline(*dictionaries) -> None:
    if not all(isinstance(d, (dict, list)) for d in dictionaries):
        raise ValueError("streams label rows one by one and need dictionaries small enough "
                         "to inline")


def sentiment_windows(comments: DataFrame, polarity: dict[str, int], size: str = "5 minutes",
                      delay: str = "10 minutes") -> DataFrame:
    """Tumbling-window label counts; in append mode a window appears once, when closed."""
    _require_inline(polarity)
    return count_labels(comments_sentiment(comments, polarity), size, delay)


def count_labels(scored: DataFrame, size: str = "5 minutes", delay: str = "10 minutes"
                 ) -> DataFrame:
    """Tumbling-window counts of comments that carry their label."""
    counted = with_event_time(scored, delay).groupBy(F.window("event_time", size).alias("window")).agg(*label_counts("_"))
    return shape_windows(counted)


def keyword_windows(comments: DataFrame, stop_words: list[str], lemmas: dict[str, str],
                    size: str = "10 minutes", slide: str = "2 minutes",
                    delay: str = "10 minutes", min_len: int = 0) -> DataFrame:
    """Sliding-window keyword occurrences; each occurrence falls in size/slide windows."""
    _require_inline(stop_words, lemmas)
    return count_keywords(extract_keywords(comments, stop_words, lemmas), size, slide, delay, min_len)


def count_keywords(keywords: DataFrame, size: str = "10 minutes", slide: str = "2 minutes",
                   delay: str = "10 minutes", min_len: int = 0) -> DataFrame:
    """Sliding-window counts of extracted keywords."""
    words = with_event_time(keywords, delay)
    if min_len:
        words = words.where(F.length("keyword") >= min_len)
    counted = words.groupBy(F.window("event_time", size, slide).alias("window"), "keyword").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "keyword", "count")


def stream_append_sink(stream: DataFrame, path: str, checkpoint: str, once: bool = False,
                       fmt: str = "parquet", processing_time: str | None = None) -> StreamingQuery:
    """Append rows as they become final; the file sink commits each batch once."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", path)
    return start(writer, checkpoint, once=once, processing_time=processing_time)


def stream_complete_sink(stream: DataFrame, path: str, checkpoint: str, once: bool = False,
                         fmt: str = "parquet", processing_time: str | None = None) -> StreamingQuery:
    """Replace the whole table with the full result on every trigger."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(path)

    writer = stream.writeStream.outputMode("complete").foreachBatch(replace)
    return start(writer, checkpoint, once=once, processing_time=processing_time)
