"""Append-only Silver comments and first-copy comment items, fed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.bronze import parse_comments
from threadlens.operators.silver import (earliest_first, live_comments, tie_breakers, valid_ids,
                                        with_clean_text)
from threadlens.streaming.dedup import first_copy_sink

SILVER_COLUMNS = ["id", "author", "parent", "text_clean", "timestamp", "_ingested_at"]
ITEM_COLUMNS = ["id", "type", "by", "time", "text", "parent", "deleted", "dead", "partition",
                "offset"]


def _silver_rows(first: DataFrame) -> DataFrame:
    return (first.where(F.length("text_clean") > 0)
            .select("id", F.col("by").alias("author"), "parent", "text_clean", "timestamp",
                    "_ingested_at"))


def silver_comment_stream(bronze: DataFrame, output_path: str, checkpoint: str,
                          horizon: str = "48 hours", once: bool = False) -> StreamingQuery:
    """Live Bronze comments, each id once (first copy by load, then offset), cleaned.

    Unlike the batch rebuild, the first live copy wins, so a re-sent edit is
    ignored; that keeps the output append-only for the windowed streams below it.
    An id whose first live copy cleans to '' is never emitted.
    """
    live = with_clean_text(live_comments(valid_ids(bronze)))
    return first_copy_sink(live, "id", lambda: earliest_first(live.columns), "_ingested_at",
                           output_path, checkpoint,
                           horizon, finish=_silver_rows, once=once)


def _produce_order() -> list:
    return [F.col("_produced_at").asc(), F.col("partition").asc(), F.col("offset").asc(),
            *tie_breakers(ITEM_COLUMNS + ["kids"])]


def item_dedup_stream(messages: DataFrame, output_path: str, checkpoint: str,
                      horizon: str = "48 hours", once: bool = False) -> StreamingQuery:
    """Each comment item of a topic once: earliest produce time, then partition, offset."""
    parsed = valid_ids(parse_comments(messages))
    return first_copy_sink(parsed, "id", _produce_order, "_produced_at", output_path,
                           checkpoint, horizon, finish=lambda df: df.select(*ITEM_COLUMNS),
                           once=once)
