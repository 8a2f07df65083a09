"""The one-call refresh: topic tails land after the stored loads and reach every layer."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.plans import queries
from threadlens.plans.lake import Lake
from threadlens.sources.tables import table_scan
from threadlens.streaming.ingest import read_bronze


def test_full_refresh_builds_six_gold_tables_with_the_tail(spark, sf001):
    counts = {r["table_name"]: r["num_rows"] for r in queries.full_refresh(spark, sf001).collect()}
    assert set(counts) == {"comments_sentiment", "entities", "keywords", "sentiment_by_domain",
                           "sentiment_real_time", "keywords_real_time"}
    assert all(n > 0 for n in counts.values())
    base = Lake.open(spark, sf001)
    tail = read_bronze(spark, f"{base.root}/refresh/stream/bronze/comments", "comments")
    landed_max = base.source("bronze_comments").agg(F.max("_batch_id")).first()[0]
    assert tail.agg(F.min("_batch_id")).first()[0] > landed_max
    refreshed = table_scan(spark, f"{base.root}/refresh/silver/comments")
    only_tail = (tail.where("id IS NOT NULL").select("id").distinct()
                 .join(base.source("bronze_comments").select("id"), "id", "left_anti"))
    reached = only_tail.join(refreshed.select("id"), "id")
    assert reached.count() > 0
    assert counts["comments_sentiment"] == refreshed.count()
