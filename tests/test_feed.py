"""Feed replay against a plain sequential poller, on the tables and on made-up snapshots."""

from __future__ import annotations

import datetime as dt

from threadlens.operators import feed
from threadlens.plans import layers
from threadlens.plans.lake import Lake


def poll(snapshots, items, n_stories=100, n_comments=30):
    """Walk snapshots in order, capturing each item once, as the poller does."""
    captured = {}
    for snap in sorted(snapshots, key=lambda s: (s["taken_at"], s["snapshot_id"])):
        for sid in snap["ids"][:n_stories]:
            item = items.get(sid)
            if item is None or item["source"] != "story" or item["type"] != "story":
                continue
            if sid in captured:
                continue
            captured[sid] = (snap["snapshot_id"], sid, "story", sid)
            for kid in (item["kids"] or [])[:n_comments]:
                if kid in items and kid not in captured:
                    captured[kid] = (snap["snapshot_id"], kid, "comment", sid)
    return sorted(captured.values())


def _items_dict(items_df):
    return {r["id"]: r.asDict() for r in items_df.collect()}


def test_capture_matches_sequential_poller(spark, sf001):
    lake = Lake.open(spark, sf001)
    items = layers.items(lake)
    snaps = [r.asDict() for r in lake.source("rank_snapshots").collect()]
    got = sorted(tuple(r) for r in feed.feed_capture(lake.source("rank_snapshots"), items).collect())
    assert got == poll(snaps, _items_dict(items))
    assert any(r[2] == "comment" for r in got)


def test_capture_when_a_story_is_also_a_reply(spark):
    # Made-up snapshots: story 2 is listed among story 1's replies, and story 4 among the
    # replies of story 3, which is itself captured as a reply first.
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    items = spark.createDataFrame([
        (1, "story", "story", [11, 2]), (2, "story", "story", [21]),
        (3, "story", "story", [4]), (4, "story", "story", [41]),
        (5, "story", "story", [3]), (11, "comment", "comment", None),
        (21, "comment", "comment", None), (41, "comment", "comment", None),
        (9, "story", "job", None)],
        "id long, source string, type string, kids array<long>")
    snaps = spark.createDataFrame([
        (1, t0, [9, 1, 2, 99]), (2, t0 + dt.timedelta(minutes=30), [5, 3, 4, 2]),
        (3, t0 + dt.timedelta(minutes=60), [4, 2, 1])],
        "snapshot_id long, taken_at timestamp, ids array<long>")
    got = sorted(tuple(r) for r in feed.feed_capture(snaps, items).collect())
    want = poll([r.asDict() for r in snaps.collect()], _items_dict(items))
    assert got == want
    assert (1, 2, "comment", 1) in got and (2, 3, "comment", 5) in got


def test_unseen_and_feed_stories(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    items = spark.createDataFrame([(1, "story", "story", None), (2, "story", "story", None),
                                   (3, "story", "poll", None)],
                                  "id long, source string, type string, kids array<long>")
    snaps = spark.createDataFrame([(7, t0, [1, 3, 1, 42]), (6, t0 + dt.timedelta(hours=1), [2, 1])],
                                  "snapshot_id long, taken_at timestamp, ids array<long>")
    ranked = sorted(tuple(r) for r in feed.feed_stories(snaps, items, n=3).collect())
    assert ranked == [(6, 1, 2), (6, 2, 1), (7, 1, 1), (7, 3, 1)]
    assert sorted(tuple(r) for r in feed.unseen_items(snaps, items).collect()) == [(6, 2), (7, 1)]
