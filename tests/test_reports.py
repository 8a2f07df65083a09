"""Report rules on small rows built here: thresholds, ties, nulls against zeros."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators import feed, reports, sentiment, threads


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id long, author string, parent long, text_clean string, "
                                       "timestamp string, sentiment_result string")


def test_sentiment_by_domain_keeps_busy_domains(spark):
    labels = ["pos"] * 4 + ["neg", "neutral"]
    rows = [(i, "u", 1, "t", "2026-03-02 00:00:00", lab) for i, lab in enumerate(labels)]
    rows += [(100 + i, "u", 2, "t", "2026-03-02 00:00:00", "pos") for i in range(4)]
    rows += [(200, "u", 999, "t", "2026-03-02 00:00:00", "pos")]          # orphan
    stories = spark.createDataFrame([(1, "a.com"), (2, "b.com"), (3, "")], "id long, domain string")
    out = sentiment.sentiment_by_domain(_scored(spark, rows), stories).collect()
    assert [tuple(r) for r in out] == [("a.com", 6, 4, 1, 66.67)]


def test_author_rank_shares_ranks_and_leaves_gaps(spark):
    counts = {"u1": (4, 4), "u2": (3, 3), "u3": (3, 3), "u4": (2, 3), "u5": (2, 2)}
    rows = []
    for author, (pos, total) in counts.items():
        rows += [(len(rows) + i, author, 1, "t", "2026-03-02 00:00:00",
                  "pos" if i < pos else "neutral") for i in range(total)]
    stats = sentiment.author_sentiment(_scored(spark, rows))
    ranked = {r["author"]: r["rank"] for r in sentiment.author_rank(stats, k=20).collect()}
    assert ranked == {"u1": 1, "u2": 2, "u3": 2, "u4": 4}
    top = sentiment.author_rank(stats, k=2).collect()
    assert sorted(r["author"] for r in top) == ["u1", "u2", "u3"]


def test_null_authors_form_one_group(spark):
    rows = [(i, None, 1, "t", "2026-03-02 00:00:00", "pos") for i in range(3)]
    rows += [(10, "b", 1, "t", "2026-03-02 00:00:00", "pos")]
    comments = _scored(spark, rows)
    assert [tuple(r) for r in reports.active_authors(comments).collect()] == [(None, 3), ("b", 1)]
    assert sentiment.author_sentiment(comments).collect()[0]["author"] is None


def test_story_without_comments_null_in_stats_zero_in_discussions(spark):
    stories = spark.createDataFrame([(1, "A", 10), (2, "B", 20)], "id long, title string, score int")
    resolved = spark.createDataFrame([(5, 1, 1, 10, 500), (6, 1, 1, 20, 700)],
                                     "id long, parent long, story_id long, word_count int, points int")
    resolved = resolved.withColumn("quality_score", F.col("points") / 1000)
    stats = threads.story_comment_stats(resolved)
    with_stats = {r["id"]: r for r in threads.stories_with_stats(stories, stats).collect()}
    assert with_stats[2]["actual_comments"] is None and with_stats[2]["avg_quality"] is None
    assert with_stats[1]["actual_comments"] == 2 and abs(with_stats[1]["avg_quality"] - 0.6) < 1e-12
    top = {r["title"]: r for r in threads.top_story_discussions(stories, resolved).collect()}
    assert top["B"]["comment_count"] == 0 and top["B"]["avg_quality"] is None


def test_keyword_length_filter_only_in_batch_counts(spark):
    kws = spark.createDataFrame([(1, "go"), (1, "run"), (2, "run")], "id long, keyword string")
    assert [tuple(r) for r in reports.keyword_counts(kws).collect()] == [("run", 2)]
    assert reports.keyword_counts(kws, min_len=0).count() == 2


def test_feed_comments_takes_first_thirty_in_array_order(spark):
    kids = list(range(1000, 1031))[::-1]
    items = spark.createDataFrame(
        [(1, "story", "story", kids)] + [(k, "comment", "comment", None) for k in kids],
        "id long, source string, type string, kids array<long>")
    out = feed.feed_comments(items).orderBy("pos").collect()
    assert len(out) == 30 and [r["id"] for r in out] == kids[:30]


def test_sentiment_totals_handles_no_windows(spark):
    empty = spark.createDataFrame([], "total_comments long, positive_count long, negative_count long")
    assert tuple(reports.sentiment_totals(empty).first()) == (0, 0, 0, 0.0, 0.0)


def test_histogram_single_value_and_counts(spark):
    same = spark.createDataFrame([(0.5,), (0.5,)], "quality_score double")
    assert [tuple(r) for r in reports.quality_histogram(same).collect()] == [(1, 0.5, 0.5, 2)]
    spread = spark.createDataFrame([(float(i) / 10,) for i in range(11)], "quality_score double")
    hist = reports.quality_histogram(spread, bins=5).orderBy("bin").collect()
    assert sum(r["count"] for r in hist) == 11 and hist[-1]["count"] == 3


def test_sql_domain_report_equals_dataframe_report(spark, sf001):
    from threadlens.plans import layers
    from threadlens.plans.lake import Lake
    lake = Lake.open(spark, sf001)
    scored, stories = layers.gold_comments_sentiment(lake), layers.silver_stories(lake)
    a = [tuple(r) for r in sentiment.sentiment_by_domain(scored, stories).collect()]
    b = [tuple(r) for r in sentiment.sentiment_by_domain_sql(spark, scored, stories).collect()]
    assert a == b


def test_comments_with_story_drops_replies_and_orphans(spark):
    comments = spark.createDataFrame([(1, 10), (2, 1), (3, 999)], "id long, parent long")
    stories = spark.createDataFrame([(10, "t", "a.com")], "id long, title string, domain string")
    rows = sentiment.comments_with_story(comments, stories).collect()
    assert [(r["id"], r["domain"]) for r in rows] == [(1, "a.com")]
