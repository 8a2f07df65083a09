"""Erasing withdrawn comments and publishing captured items, run twice and after a failure."""

from __future__ import annotations

import pytest

from threadlens.operators.bronze import encode_messages
from threadlens.plans import queries
from threadlens.plans.lake import Lake
from threadlens.plans.purge import purge_deleted_comments
from threadlens.schemas import BRONZE_COMMENTS
from threadlens.sources.records import publish, published_records
from threadlens.sources.tables import table_scan


def bronze_row(number, text, by="ann", deleted=None, offset=0, batch=1):
    return (number, "comment", by, 1_772_000_000, text, 1, None, deleted, None, "2026-03-02 00:00:00", None, batch, 0, offset)


@pytest.fixture
def lake(spark, tmp_path):
    # Comments made up for the test. 1 and 3 million are withdrawn, 2 is back again, 4 was never read.
    rows = [bronze_row(1, "good words", offset=1), bronze_row(1, None, None, True, 5),
            bronze_row(2, None, None, True, 2), bronze_row(2, "here again", offset=6),
            bronze_row(3_000_000, "alone in its range", offset=3), bronze_row(3_000_000, None, None, True, 7),
            bronze_row(3_000_000, "late", offset=7), bronze_row(4, None, None, True, 8), bronze_row(None, "no id", offset=9)]
    spark.createDataFrame(rows, BRONZE_COMMENTS).write.parquet(str(tmp_path / "source/bronze_comments.parquet"))
    spark.createDataFrame([("good", 1)], "word string, polarity int").write.parquet(
        str(tmp_path / "source/sentiment_words.parquet"))
    return Lake(spark, str(tmp_path / "source"), root=str(tmp_path / "lake"))


def test_purge_erases_withdrawn_comments_everywhere(spark, lake):
    first = {tuple(r) for r in purge_deleted_comments(lake).collect()}
    assert first == {(1, 2, 1, True), (3_000_000, 3, 2, True), (4, 1, 0, False)}
    bronze = {(r["id"], r["by"], r["text"], r["_kafka_offset"]) for r in table_scan(spark, lake.path("bronze", "comments")).collect()}
    assert bronze == {(1, None, None, 1), (1, None, None, 5), (2, None, None, 2), (2, "ann", "here again", 6),
                      (3_000_000, None, None, 3), (3_000_000, None, None, 7), (4, None, None, 8), (None, "ann", "no id", 9)}
    for layer, name in (("silver", "comments"), ("gold", "comments_sentiment")):
        assert [r["id"] for r in table_scan(spark, lake.path(layer, name)).collect()] == [2]
    again = Lake(spark, lake.source_dir, root=lake.root)
    assert {tuple(r) for r in purge_deleted_comments(again).collect()} == {
        (number, rows, 0, False) for number, rows, _, _ in first}


def test_a_failed_publication_goes_on_without_repeats(spark, tmp_path):
    items = spark.createDataFrame([(n, n % 2) for n in range(40)], "id long, kind int")
    topic = (items["kind"] == 1).cast("string")
    records = encode_messages(items, topic, ["id"])
    target, topics = str(tmp_path / "records"), ("true", "false")
    # The first run stops after one topic and a part of the other.
    publish(records.where("topic = 'true' or cast(key as string) < '20'"), target, topics)
    publish(records, target, topics)
    keys = [bytes(r["key"]).decode() for t in topics for r in published_records(spark, target, t).collect()]
    assert sorted(keys) == sorted(map(str, range(40)))
    # A key that moved to the other topic was published already.
    publish(encode_messages(items, (items["kind"] == 0).cast("string"), ["id"]), target, topics)
    assert sum(published_records(spark, target, t).count() for t in topics) == 40


def test_captured_items_come_back_unchanged(spark, sf001):
    found = queries.publish_captured_items(spark, sf001)
    captured = {r["id"]: r["kind"] for r in queries.feed_capture(spark, sf001).collect()}
    rows = found.collect()
    assert {r["id"]: {"stories": "story", "comments": "comment"}[r["topic"]] for r in rows} == captured
    assert len(rows) == len(captured) and all(r["key"] == str(r["id"]) for r in rows)
    texts = {r["id"]: r["text"] for r in Lake.open(spark, sf001).source("bronze_stories").select("id", "text").collect()}
    assert all(r["text"] == texts[r["id"]] for r in rows if r["topic"] == "stories")
    assert queries.publish_captured_items(spark, sf001).count() == len(captured)
