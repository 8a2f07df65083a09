"""Forecasts of which stories reach the front page."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from threadlens.operators import front_page
from threadlens.plans import queries
from tests.conftest import data_dir


def test_signals_hold_only_what_landed_within_the_hour(spark):
    # Made-up items: story 1 is posted at 10,000 s.
    at = lambda seconds: datetime.fromtimestamp(seconds, timezone.utc)
    stories = spark.createDataFrame([(1, "story", 10_000, "Show: x", "http://a"), (2, "job", 10_000, None, None)],
                                    "id long, type string, time long, title string, url string")
    copies = spark.createDataFrame([(1, 10_000, 3, at(10_100)), (1, 10_000, 7, at(13_599)), (1, 10_000, 99, at(13_600))],
                                   "id long, time long, score int, _ingested_at timestamp")
    comments = spark.createDataFrame(
        [(11, 1, 10_500, at(11_000)), (11, 1, 10_500, at(11_200)), (12, 1, 11_000, at(13_600)), (13, None, 1, at(2))],
        "id long, parent long, time long, _ingested_at timestamp")
    got = {r["id"]: r for r in front_page.first_hour_signals(stories, copies, comments).collect()}
    counts = lambda row: [round(2.718281828459045 ** row[c] - 1) for c in ("points", "score_age", "comments")]
    assert counts(got[1]) == [7, 3599, 1] and counts(got[2]) == [0, 0, 0]
    assert (got[1]["is_show"], got[1]["has_url"], got[2]["is_job"], got[2]["has_score"]) == (1, 1, 1, 0)


def test_only_the_top_of_a_ranking_counts(spark):
    ranks = spark.createDataFrame([([5, 6, 7],), ([6, None],), (None,)], "ids array<long>")
    assert {r["id"] for r in front_page.front_page_stories(ranks, 2).collect()} == {5, 6}


def test_forecast_without_examples_of_both_outcomes(spark):
    rows = spark.createDataFrame([(1, True), (2, True)], "id long, hit boolean")
    assert [r["probability"] for r in front_page.forecast(rows, "hit", F.lit(True)).collect()] == [0.75, 0.75]
    assert [r["probability"] for r in front_page.forecast(rows, "hit", F.lit(False)).collect()] == [0.5, 0.5]


def test_forecast_ranks_held_out_stories(spark):
    out = queries.forecast_front_page(spark, data_dir("sf0.1"))
    rows = out.collect()
    assert sorted(rows) == sorted(queries.forecast_front_page(spark, data_dir("sf0.1")).collect())
    held = [r for r in rows if r["id"] % 11 < 2]
    hits, others = ([r["probability"] for r in held if r["on_front_page"] is made] for made in (True, False))
    won = sum((h > o) + (h == o) / 2 for h in hits for o in others) / (len(hits) * len(others))
    assert won >= 0.80, won
