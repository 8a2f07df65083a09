"""Silver rules on small Bronze rows built here, and the incremental merge laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from threadlens.operators import features, silver
from threadlens.schemas import BRONZE_COMMENTS, BRONZE_STORIES

T = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def comment(i, text="some text", deleted=None, dead=None, offset=0, batch=1, by="u", kids=None):
    return (i, "comment", by, 1772409600, text, 1, kids, deleted, dead, "2026-03-02 00:00:00", T,
            batch, 0, offset)


def story(i, url=None, text=None, offset=0, batch=1, score=1):
    return (i, "story", "s", 1772409600, "title", url, text, score, 0, None,
            "2026-03-02 00:00:00", T, batch, 0, offset)


def test_comment_rules(spark):
    rows = [
        comment(None, "bad"),                                   # unparsable message
        comment(1, "kept"),                                     # null flags
        comment(2, "gone", deleted=True),
        comment(3, "gone", dead=True),
        comment(4, "<p> </p>"),                                 # empty once cleaned
        comment(5, "live copy", offset=1),                      # then a deleted copy
        comment(5, None, deleted=True, offset=2),
        comment(6, "older", offset=1), comment(6, "<p></p>", offset=2),   # newest cleans to ''
        comment(7, "same", offset=3), comment(7, "same", offset=3),       # load written twice
    ]
    out = silver.silver_comments(spark.createDataFrame(rows, BRONZE_COMMENTS))
    got = {r["id"]: r["text_clean"] for r in out.collect()}
    assert got == {1: "kept", 5: "live copy", 7: "same"}


def test_comments_are_measured_without_moving_texts(spark):
    rows = [comment(1, "one two two"), comment(1, "older text", offset=-1), comment(2, "gone", deleted=True),
            comment(3, "older", offset=1), comment(3, "<p></p>", offset=2),
            comment(4, "b text", offset=3), comment(4, "a longer text", offset=3),    # equally new
            comment(5, "same", kids=[9]), comment(5, "same", kids=[9]), comment(None, "bad")]
    bronze = spark.createDataFrame(rows, BRONZE_COMMENTS)
    whole = features.quality_score(features.comment_features(silver.silver_comments(bronze, keep_raw=True)))
    found = features.comment_measures(bronze)
    assert _rows(found) == _rows(whole.select(*features.MEASURES)) and found.count() == 3
    one = features.comment_measures(bronze.where("id = 1")).first()
    assert (one["word_count"], one["points"]) == (3, 216)


def test_dedup_first_lets_a_deletion_win(spark):
    rows = [comment(5, "live copy", offset=1), comment(5, None, deleted=True, offset=2)]
    out = silver.silver_comments(spark.createDataFrame(rows, BRONZE_COMMENTS), dedup_first=True)
    assert out.count() == 0


def test_story_rules(spark):
    rows = [story(1, "https://www.a.com/x", offset=1, score=3),
            story(1, "https://www.a.com/x", offset=2, score=5),
            story(2, None, None), story(None)]
    out = {r["id"]: r for r in silver.silver_stories(
        spark.createDataFrame(rows, BRONZE_STORIES)).collect()}
    assert set(out) == {1, 2}
    assert out[1]["score"] == 5 and out[1]["domain"] == "a.com"
    assert out[2]["text_clean"] == "" and out[2]["domain"] is None


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_matches_rebuild_and_is_idempotent(spark):
    loads = [
        comment(1, "first", batch=1, offset=1), comment(2, "two", batch=1, offset=2),
        comment(1, "edited", batch=2, offset=5), comment(3, "three", batch=2, offset=6),
        comment(2, "<p></p>", batch=3, offset=9), comment(4, "four", batch=3, offset=10),
        comment(3, None, deleted=True, batch=3, offset=11),
    ]
    bronze = spark.createDataFrame(loads, BRONZE_COMMENTS)
    full = silver.silver_comments(bronze)
    start = silver.silver_comments(bronze.where("_batch_id <= 1"))
    one_step = silver.upsert_comments(start, bronze.where("_batch_id > 1"), bronze)
    assert _rows(one_step) == _rows(full)
    two_steps = silver.upsert_comments(
        silver.upsert_comments(start, bronze.where("_batch_id = 2"), bronze.where("_batch_id <= 2")),
        bronze.where("_batch_id = 3"), bronze)
    assert _rows(two_steps) == _rows(full)
    again = silver.upsert_comments(one_step, bronze.where("_batch_id > 1"), bronze)
    assert _rows(again) == _rows(full)
    assert {r["id"] for r in full.collect()} == {1, 3, 4}
    assert full.where(F.col("id") == 1).first()["text_clean"] == "edited"


def test_range_merge_rewrites_only_touched_ranges(spark, tmp_path):
    import glob
    import os
    from threadlens.plans import upsert
    loads = [comment(1, "a", batch=1, offset=1), comment(2_000_001, "b", batch=1, offset=2),
             comment(1, "a2", batch=2, offset=3), comment(5_000_000, "c", batch=2, offset=4)]
    bronze = spark.createDataFrame(loads, BRONZE_COMMENTS)
    path = str(tmp_path / "silver")
    upsert.build_table(bronze.where("_batch_id <= 1"), path, range_size=1_000_000)
    untouched = sorted(glob.glob(os.path.join(path, "_id_range=2", "*.parquet")))
    stamps = [os.path.getmtime(f) for f in untouched]
    merged = upsert.merge_increment(spark, path, bronze.where("_batch_id > 1"), bronze,
                                    str(tmp_path / "stage"), range_size=1_000_000)
    assert _rows(merged) == _rows(silver.silver_comments(bronze))
    assert sorted(glob.glob(os.path.join(path, "_id_range=2", "*.parquet"))) == untouched
    assert [os.path.getmtime(f) for f in untouched] == stamps
    again = upsert.merge_increment(spark, path, bronze.where("_batch_id > 1"), bronze,
                                   str(tmp_path / "stage2"), range_size=1_000_000)
    assert _rows(again) == _rows(silver.silver_comments(bronze))
