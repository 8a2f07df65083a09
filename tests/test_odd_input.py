"""Records and increments that once stopped a job or left wrong rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from threadlens.functions.text import tokens
from threadlens.operators.bronze import to_bronze
from threadlens.plans import queries, upsert
from threadlens.schemas import BRONZE_COMMENTS, BRONZE_STORIES, COMMENT_ITEM
from threadlens.sources.tables import table_path

from .test_silver import comment

NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_a_very_long_hyphen_chain_is_one_token(spark):
    chain = "-".join(["part"] * 50_000)
    row = spark.createDataFrame([(f"one {chain} two",)], "text string").select(tokens("text").alias("t")).first()
    assert row["t"] == ["one", chain, "two"]


def test_bad_records_land_without_stopping_the_load(spark):
    values = ['{"id":5,"time":1772409600}', '{"id":5} trailing', '{"id":6,"time":1772409600000000}',
              '[{"id":7}]', '{"id":8', "null", "", None]
    messages = spark.createDataFrame(
        [(None if v is None else v.encode(), 0, n, NOW) for n, v in enumerate(values)],
        "value binary, partition int, offset long, timestamp timestamp")
    rows = {r["_kafka_offset"]: (r["id"], r["timestamp"])
            for r in to_bronze(messages, COMMENT_ITEM, F.lit(1)).collect()}
    assert rows == {0: (5, "2026-03-02 00:00:00"), 1: (None, None), 2: (6, None),
                    **{n: (None, None) for n in range(3, 8)}}


def test_merge_removes_rows_of_ranges_that_become_empty(spark):
    rows = [comment(5, "low"), comment(15, "high"),
            comment(5, "<p></p>", offset=1, batch=2), comment(15, "<p></p>", offset=2, batch=3)]
    bronze = spark.createDataFrame(rows, BRONZE_COMMENTS)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert.build_table(bronze.where("_batch_id = 1"), f"{folder}/t", range_size=10)
    one = upsert.merge_increment(spark, f"{folder}/t", bronze.where("_batch_id = 2"),
                                 bronze.where("_batch_id <= 2"), f"{folder}/s1", range_size=10)
    assert [r["id"] for r in one.collect()] == [15]
    none = upsert.merge_increment(spark, f"{folder}/t", bronze.where("_batch_id = 3"), bronze,
                                  f"{folder}/s2", range_size=10)
    assert none.collect() == []


def test_silver_builds_see_new_source_rows(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], BRONZE_STORIES).write.parquet(table_path(source, "bronze_stories"))
    path = table_path(source, "bronze_comments")
    spark.createDataFrame([comment(1)], BRONZE_COMMENTS).write.parquet(path)
    assert queries.silver_comments_build(spark, source).count() == 1
    spark.createDataFrame([comment(2)], BRONZE_COMMENTS).write.mode("append").parquet(path)
    assert queries.silver_comments_build(spark, source).count() == 2
