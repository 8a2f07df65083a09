"""Streaming jobs: ingest, first-copy dedup, late rows, restarts and retried batches."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time

from pyspark.sql import functions as F

from threadlens.plans import queries, streams
from threadlens.plans.lake import Lake
from threadlens.schemas import COMMENT_ITEM, MESSAGE, SILVER_COMMENTS
from threadlens.sources.streams import file_stream
from threadlens.streaming import dedup, ingest, windows
from threadlens.streaming.runner import run_to_end


def parsed_id(value: bytes):
    """The id a record carries when its value is a JSON object with an integer id."""
    try:
        item = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(item, dict):
        return None
    v = item.get("id")
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_ingest_lands_every_record_once(spark, sf001):
    lake = Lake.open(spark, sf001)
    landed = queries.ingest_bronze_stream(spark, sf001)
    records = lake.source("comment_messages").collect()
    rows = {(r["_kafka_partition"], r["_kafka_offset"]): r for r in landed.collect()}
    assert len(rows) == len(records) == landed.count()
    for rec in records:
        row = rows[(rec["partition"], rec["offset"])]
        want = parsed_id(rec["value"])
        if want is None:
            assert row["id"] is None
        else:
            assert row["id"] == want
            t = json.loads(rec["value"].decode("utf-8")).get("time")
            if isinstance(t, int):
                assert row["timestamp"] == dt.datetime.fromtimestamp(
                    t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    per_batch = landed.groupBy("_batch_id").agg(F.countDistinct("_ingested_at").alias("n"))
    assert per_batch.where("n <> 1").count() == 0
    # A second run resumes from the checkpoint and lands nothing new.
    assert queries.ingest_bronze_stream(spark, sf001).count() == len(records)


def test_retried_batch_replaces_its_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    batch = Lake.open(spark, sf001).source("comment_messages").limit(50)
    ingest.write_bronze_batch(batch, 7, COMMENT_ITEM, out)
    ingest.write_bronze_batch(batch, 7, COMMENT_ITEM, out)
    ingest.write_bronze_batch(batch.limit(0), 8, COMMENT_ITEM, out)
    landed = spark.read.parquet(out)
    assert landed.count() == 50 and [r[0] for r in landed.select("_batch_id").distinct().collect()] == [7]


def test_new_checkpoint_on_a_filled_table_is_refused(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.write_bronze_batch(Lake.open(spark, sf001).source("comment_messages").limit(5), 0,
                              COMMENT_ITEM, out + "/bronze")
    messages = file_stream(spark, f"{sf001}/comment_messages.parquet", MESSAGE)
    try:
        ingest.bronze_append(messages, COMMENT_ITEM, out + "/bronze", out + "/ck", once=True)
    except ValueError:
        return
    raise AssertionError("a new checkpoint over a filled table must be refused")


def test_large_micro_batches_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 50)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(4000).selectExpr("id % 3000 AS id", "timestamp_seconds(id) AS at")
    rows.write.parquet(out + "/rows")
    run_to_end(dedup.first_copy_sink(file_stream(spark, out + "/rows", rows.schema), "id", lambda: [F.col("at")],
                                     "at", out + "/first", out + "/checkpoint", once=True))
    first = spark.read.parquet(out + "/first")
    assert first.count() == 3000 and first.where("unix_timestamp(at) = id").count() == 3000
    assert first.select(F.input_file_name()).distinct().count() == 80


def test_item_dedup_keeps_first_copy(spark, sf001):
    lake = Lake.open(spark, sf001)
    got = {r["id"]: (r["partition"], r["offset"]) for r in queries.stream_dedup_items(spark, sf001).collect()}
    first = {}
    for rec in lake.source("comment_messages").collect():
        i = parsed_id(rec["value"])
        if i is None:
            continue
        k = (rec["timestamp"], rec["partition"], rec["offset"])
        if i not in first or k < first[i][0]:
            first[i] = (k, (rec["partition"], rec["offset"]))
    assert got == {i: v[1] for i, v in first.items()}
    # Restart: nothing new is emitted.
    assert streams.stream_dedup_items(lake).count() == len(got)


def test_silver_stream_restart_appends_nothing(spark, sf001):
    first = queries.silver_comment_stream(spark, sf001)
    n = first.count()
    assert first.select("id").distinct().count() == n
    assert queries.silver_comment_stream(spark, sf001).count() == n
    assert queries.sentiment_real_time(spark, sf001).count() == \
        queries.sentiment_real_time(spark, sf001).count()


def _minute_rows(minutes, start_id):
    base = dt.datetime(2026, 3, 2)
    return [(start_id + i, "u", 1, "great", (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"),
             base) for i, m in enumerate(minutes)]


def test_late_rows_are_dropped_in_append_mode(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, minutes in enumerate([[1, 2, 6], [30], [3], [4, 40]]):
        spark.createDataFrame(_minute_rows(minutes, 100 * n), SILVER_COMMENTS).coalesce(1) \
            .write.parquet(f"{folder}/in/part{n}")
        time.sleep(1.1)
    stream = spark.readStream.schema(SILVER_COMMENTS).option("maxFilesPerTrigger", 1) \
        .parquet(f"{folder}/in/*")
    out = windows.sentiment_windows(stream, {"great": 1})
    run_to_end(windows.stream_append_sink(out, f"{folder}/out", f"{folder}/ck", once=True))
    got = sorted((r["window_start"].minute, r["total_comments"])
                 for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [(0, 3), (5, 1)]


def test_sliding_counts_cover_five_windows(spark, sf001):
    kw = queries.keywords_real_time(spark, sf001)
    silver_stream = queries.silver_comment_stream(spark, sf001)
    lake = Lake.open(spark, sf001)
    from threadlens.operators.text import extract_keywords
    occurrences = extract_keywords(silver_stream, lake.stop_words(), lake.lemmas()) \
        .where("timestamp IS NOT NULL").count()
    assert kw.agg(F.sum("count")).first()[0] == 5 * occurrences


def test_append_mode_keywords_are_the_closed_windows(spark, sf001):
    lake = Lake.open(spark, sf001)
    complete = streams.keywords_real_time(lake)
    appended = streams.keywords_real_time(lake, mode="append")
    latest = queries.silver_comment_stream(spark, sf001).agg(F.max("timestamp")).first()[0]
    cutoff = dt.datetime.strptime(latest, "%Y-%m-%d %H:%M:%S") - dt.timedelta(minutes=10)
    closed = complete.where(F.col("window_end") <= F.lit(cutoff))
    cols = ["window_start", "keyword", "count"]
    assert sorted(map(tuple, appended.select(cols).collect())) == \
        sorted(map(tuple, closed.select(cols).collect()))
