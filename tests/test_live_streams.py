"""Streams that run together: their rows, their restart, and state that expires."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from threadlens.operators.versions import CHANGES, label_as_of
from threadlens.schemas import KEYWORD_WINDOWS, MESSAGE, SENTIMENT_WINDOWS
from threadlens.streaming.dedup import first_copy_sink
from threadlens.streaming.live import LiveStreams
from threadlens.streaming.runner import run_to_end

START = datetime(2026, 3, 9, 12, tzinfo=timezone.utc)


def record(offset, minute, number, text, parent=1, **fields):
    """A comment record made up for the test, written and produced at the given minute."""
    at = START + timedelta(minutes=minute)
    item = {"id": number, "type": "comment", "by": f"a{number}", "time": int(at.timestamp()), "text": text, "parent": parent}
    return (None, json.dumps(item | fields).encode(), "comments", 0, offset, at, 0)


def changes(spark, *rows):
    return spark.createDataFrame(
        [(k, START + timedelta(minutes=m), d, w, removed, polarity, lemma)
         for k, (m, d, w, removed, polarity, lemma) in enumerate(rows)], CHANGES)


def test_streams_run_together_resume_and_take_edits(spark, tmp_path):
    records, edits = f"{tmp_path}/records", f"{tmp_path}/edits"
    changes(spark, (-5, "sentiment_words", "fine", False, 1, None)).write.parquet(edits)
    words = {"sentiment_words": spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int"),
             "stop_words": spark.createDataFrame([("the",)], "word string"),
             "lemma_forms": spark.createDataFrame([("cats", "cat")], "form string, lemma string")}
    streams = LiveStreams(spark, records, f"{tmp_path}/live", lambda: words | {"changes": spark.read.parquet(edits)})

    def send(*rows):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{records}/comments")
    streams.start()
    try:
        # 3 is blank when it first comes; 4 is deleted until it comes again.
        send(record(0, 0, 2, "The <i>good</i> cats"), record(1, 1, 3, " <p> "), record(2, 2, 4, None, deleted=True))
        streams.wait_until_idle()
        changes(spark, (9, "sentiment_words", "good", True, None, None), (9, "stop_words", "cats", False, None, None)
                ).write.mode("append").parquet(edits)
        send(record(3, 10, 5, "good fine cats"), record(4, 11, 2, "edited"), record(5, 11, 3, "no longer blank"))
        streams.wait_until_idle()
        streams.stop()
        assert not any(query.isActive for query in streams.queries.values())
        send(record(6, 12, 4, "bad"), record(7, 60, 6, "later"))
        streams = LiveStreams(spark, records, f"{tmp_path}/live", streams.dictionaries).start()
        streams.wait_until_idle()
    finally:
        streams.stop()
    assert {(r["id"], r["text_clean"]) for r in streams.comments().collect()} == {
        (2, "The good cats"), (4, "bad"), (5, "good fine cats"), (6, "later")}
    labels = {r["id"]: (r["sentiment_result"], r["keywords"]) for r in streams.labelled().collect()}
    # The edit of minute 9 leaves the comment of minute 0 as it was.
    assert labels == {2: ("pos", ["good", "cat"]), 5: ("pos", ["good", "fine"]), 4: ("neg", ["bad"]), 6: ("neutral", ["later"])}
    closed = streams.table("gold/sentiment_real_time", SENTIMENT_WINDOWS).orderBy("window_start").collect()
    assert [(r["total_comments"], r["positive_count"], r["negative_count"]) for r in closed] == [(1, 1, 0), (2, 1, 1)]
    counted = streams.table("gold/keywords_real_time", KEYWORD_WINDOWS).where("keyword = 'cat'")
    assert counted.count() == 5 and streams.spark.read.parquet(f"{tmp_path}/live/bronze/comments").count() == 8


def test_words_count_as_of_the_comment(spark):
    comments = spark.createDataFrame([(k, text, START + timedelta(minutes=m)) for k, (m, text) in enumerate([
        (0, "Nice Nice bad"), (5, "nice"), (6, "nice"), (9, "nice"), (0, ""), (5, "it's 5 mice")])],
        "id long, text_clean string, arrived_at timestamp")
    edits = changes(spark, (5, "sentiment_words", "nice", False, -1, None), (5, "sentiment_words", "nice", False, 1, None),
                    (6, "sentiment_words", "nice", False, None, None), (9, "sentiment_words", "nice", False, -1, None),
                    (5, "lemma_forms", "mice", False, None, "mouse"), (0, "elsewhere", "nice", True, None, None))
    found = label_as_of(comments, spark.createDataFrame([("nice", 1), ("bad", -1)], "word string, polarity int"),
                        spark.createDataFrame([("its",)], "word string"),
                        spark.createDataFrame([], "form string, lemma string"), edits)
    assert [(r["sentiment_result"], r["keywords"]) for r in found.orderBy("id").collect()] == [
        ("pos", ["nice", "nice", "bad"]), ("pos", ["nice"]), ("neutral", ["nice"]), ("neg", ["nice"]),
        ("neutral", []), ("neutral", ["mouse"])]


def test_expired_keys_leave_the_state(spark, tmp_path):
    """One micro-batch an hour: each sends a new key and repeats that of the hour before."""
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "out", "checkpoint"))
    for hour in range(13):
        rows = [(k, START + timedelta(hours=hour)) for k in (hour, hour - 1, hour - 1)]
        spark.createDataFrame(rows, "id long, at timestamp").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long, at timestamp").parquet(source)
        run_to_end(first_copy_sink(stream, "id", lambda: ["at"], "at", out, checkpoint, "3 hours", once=True, merge_every=2))
    emitted = [r["id"] for r in spark.read.parquet(out).collect()]
    assert sorted(emitted) == list(range(-1, 13))
    stored = [r["id"] for part in ("merged", "recent") for r in spark.read.parquet(f"{checkpoint}/seen/{part}").collect()]
    assert min(stored) >= 5 and set(stored) >= {10, 11, 12}
