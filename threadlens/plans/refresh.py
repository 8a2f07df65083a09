"""The whole pipeline in one call: topic records to Bronze, Silver and six Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from threadlens.plans import layers, streams
from threadlens.plans.lake import Lake
from threadlens.sources.tables import layer_counts, read_or_empty, table_path

OFFSET = StructType([StructField("first_load", LongType())])


def batch_offset(lake: Lake) -> int:
    """The number of the first streamed load: one after the last stored one.

    It is written at the first run and kept, so a retried load keeps its number although
    Bronze has grown in the meantime.
    """
    path = lake.path("refresh", "batch_offset")
    known = read_or_empty(lake.spark, path, OFFSET).first()
    if known is None:
        last = (lake.source("bronze_stories").select("_batch_id")
                .unionByName(lake.source("bronze_comments").select("_batch_id"))
                .agg(F.max("_batch_id")).first()[0])
        known = [(last or 0) + 1]
        lake.spark.createDataFrame([tuple(known)], OFFSET).write.mode("overwrite").parquet(path)
    return known[0]


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topic tails after the stored Bronze loads, then rebuild every layer.

    The streamed loads are numbered after the last stored load, so Bronze stays
    one append-only history; Silver takes the newest copy of each id across both,
    which also absorbs the overlap between the last stored loads and the tail.
    Returns the row count of each Gold table.
    """
    base = Lake.open(spark, source_dir)
    ingest_lake = Lake(spark, source_dir, root=f"{base.root}/refresh")
    stories_tail, comments_tail = streams.ingest_bronze(ingest_lake, batch_offset=batch_offset(base))
    lake = Lake(spark, source_dir, root=f"{base.root}/refresh", bronze_paths={
        "bronze_stories": [table_path(source_dir, "bronze_stories"), stories_tail],
        "bronze_comments": [table_path(source_dir, "bronze_comments"), comments_tail]})
    gold = {
        "comments_sentiment": layers.gold_comments_sentiment(lake),
        "entities": layers.gold_entities(lake),
        "keywords": layers.gold_keywords(lake),
        "sentiment_by_domain": layers.gold_sentiment_by_domain(lake),
        "sentiment_real_time": streams.sentiment_real_time(lake),
        "keywords_real_time": streams.keywords_real_time(lake),
    }
    return layer_counts(**gold)
