"""Story reports, quarantine and catching up, on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from threadlens.operators import stories
from threadlens.operators.bronze import bad_messages
from threadlens.plans import layers, queries
from threadlens.plans.lake import Lake


def test_reposts_are_found_under_any_form_of_address(spark):
    rows = [(1, "https://www.Site.org/A/?utm_x=1#top", "2026-03-02 00:00:02", 5, 3),
            (2, " HTTP://site.org/A ", "2026-03-02 00:00:01", None, None),
            (3, "http://site.org/A?ref=z&&", None, 5, 1),
            (4, "http://site.org/a", "2026-03-02 00:00:00", 9, 1),
            (5, "http://site.org?q=1&utm_m=2&r=/", None, 1, 1),
            (6, "https://SITE.org/?q=1&r=/", None, 2, 1),
            (7, "ftp://site.org/A", None, 1, 1), (8, None, None, 1, 1), (9, "http://", None, 1, 1),
            (10, "https://#x", None, 1, 1)]
    frame = spark.createDataFrame(rows, "id long, url string, timestamp string, score int, descendants int")
    got = {r["page"]: tuple(r)[1:] for r in stories.story_reposts(frame).collect()}
    assert got == {"site.org/A": (3, 2, 1, 4), "site.org?q=1&r=/": (2, 5, 6, 2)}


def test_bad_messages_name_the_first_reason(spark):
    # Deliberately damaged records, made up for the test.
    cases = {b'{"id": 5}': None, b' \n{"x": "\\u00e9", "id": 9223372036854775807} ': None,
             None: "empty", b"": "empty", b'{"id": 5, "by": "\xff"}': "encoding", b'{"id": 5': "syntax",
             b'{"id": 5} x': "syntax", b'{"id": 5}] [1': "syntax", b"  ": "syntax", b"{'id': 5}": "syntax",
             b"null": "not_object", b'[{"id": 5}]': "not_object", b'"text"': "not_object",
             b'{"id": "5"}': "bad_id", b'{"id": null}': "bad_id", b"{}": "bad_id",
             b'{"id": 9223372036854775808}': "bad_id", b'{"id": 5.5}': "bad_id"}
    frame = spark.createDataFrame(
        [("stories", 0, n, bytearray(v) if v is not None else None) for n, v in enumerate(cases)],
        "topic string, partition int, offset long, value binary")
    got = {r["offset"]: r["reason"] for r in bad_messages(frame).collect()}
    assert got == {n: reason for n, reason in enumerate(cases.values()) if reason}


def test_quarantine_covers_what_ingest_cannot_read(spark, sf001):
    bad = queries.quarantine_bad_messages(spark, sf001).where("topic = 'comments'").count()
    assert 0 < bad == queries.ingest_bronze_stream(spark, sf001).where("id is null").count()


def test_catching_up_lands_each_record_once(spark, sf001):
    lake = Lake.open(spark, sf001)
    got = queries.bronze_catch_up(spark, sf001)
    place = ["_kafka_partition", "_kafka_offset"]
    records = lake.source("bronze_comments").select(place).union(
        lake.source("comment_messages").select("partition", "offset")).distinct()
    assert got.count() == records.count() == got.select(place).distinct().count()
    assert records.join(got, place, "left_anti").count() == 0


def test_gold_tables_are_read_by_name(spark, sf001):
    got = {r["table_name"]: r for r in queries.gold_tables_by_name(spark, sf001).collect()}
    assert len(got) == 6 and got["keywords_real_time"]["num_rows"] == got["sentiment_real_time"]["num_rows"] == 0
    assert got["keywords"]["num_rows"] == 50 and got["keywords"]["columns"] == ["keyword", "count"]


def test_late_comments_match_a_plain_count(spark, sf001):
    lake = Lake.open(spark, sf001)
    best = {}
    for r in lake.source("rank_snapshots").collect():
        for rank, story in enumerate(r["ids"], 1):
            best[story] = min(rank, best.get(story, rank))
    posted = {r["id"]: r["timestamp"] for r in layers.silver_stories(lake).collect()}
    ages = defaultdict(Counter)
    for r in layers.resolved_comments(lake).where("story_id is not null").collect():
        if r["timestamp"] and posted.get(r["story_id"]):
            waited = datetime.fromisoformat(r["timestamp"]) - datetime.fromisoformat(posted[r["story_id"]])
            ages[best.get(r["story_id"])][max(0, int(waited.total_seconds() // 3600))] += 1
    size = Counter(best.get(s) for s in posted)
    want = {(rank, age, size[rank], n, sum(m for other, m in found.items() if other >= age))
            for rank, found in ages.items() for age, n in found.items()}
    got = queries.late_comment_report(spark, sf001).drop("late_per_story").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
