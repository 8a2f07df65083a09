"""Properties over many generated inputs: rules equal a plain restatement, results do not
depend on partitioning, dedup is idempotent, label counts stay within totals."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from threadlens.functions.text import clean_html, extract_domain
from threadlens.operators import sentiment, silver
from threadlens.plans import layers
from threadlens.plans.lake import Lake

PIECES = ["<p>", "</p>", "<i>", "<a href=\"x\">", "&#x27;", "&#x2F;", "&#x2f;", "&quot;", "&amp;",
          "&lt;", "&gt;", "&amp;lt;", "&copy;", " ", "  ", "\t", "\n", "\x0b", " ", "<", ">",
          "word", "Ünï", "42", "🙂", "a<b", "x>y", ".", "?"]


def python_clean(s):
    """The cleaning rule restated with Python's re module."""
    if s is None:
        return ""
    s = re.sub(r"<[^>]+>", " ", s)
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", s)
    for a, b in (("&#x27;", "'"), ("&#x2F;", "/"), ("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"),
                 ("&gt;", ">")):
        s = s.replace(a, b)
    return s.strip(" ")


def python_domain(u):
    if u is None:
        return None
    m = re.search(r"https?://(?:www\.)?([^/]+)", u)
    return m.group(1) if m else ""


def test_cleaning_equals_restatement(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    texts.append(None)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_html("t").alias("c")).collect()}
    assert got == {i: python_clean(t) for i, t in enumerate(texts)}


def test_domain_equals_restatement(spark):
    rng = random.Random(5)
    parts = ["http://", "https://", "HTTPS://", "ftp://", "www.", "WWW.", "a.com", "b.org", ":8080",
             "/x", "?q=1", " ", "", "sub."]
    urls = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string")
    got = {r["i"]: r["d"] for r in df.select("i", extract_domain("u").alias("d")).collect()}
    assert got == {i: python_domain(u) for i, u in enumerate(urls)}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lake = Lake.open(spark, sf001)
    scored, stories = layers.gold_comments_sentiment(lake), layers.silver_stories(lake)
    base = [tuple(r) for r in sentiment.sentiment_by_domain(scored, stories).collect()]
    for n in (1, 3, 17):
        again = sentiment.sentiment_by_domain(scored.repartition(n), stories.repartition(n, "domain"))
        assert [tuple(r) for r in again.collect()] == base


def test_dedup_is_idempotent_and_counts_stay_within_totals(spark, sf001):
    lake = Lake.open(spark, sf001)
    bronze = lake.source("bronze_comments").where("id IS NOT NULL")
    once = silver.dedup_by_id(bronze)
    twice = silver.dedup_by_id(once)
    assert sorted(map(tuple, once.drop("kids").collect())) == sorted(map(tuple, twice.drop("kids").collect()))
    stats = sentiment.author_sentiment(layers.gold_comments_sentiment(lake), min_comments=1)
    assert stats.where(F.col("positive_count") + F.col("negative_count") > F.col("total_comments")) \
        .count() == 0
    assert stats.agg(F.sum("total_comments")).first()[0] == layers.silver_comments(lake).count()


def test_half_up_share_equals_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from threadlens.functions.text import half_up_share
    rng = random.Random(3)
    pairs = [(rng.randint(0, n), n) for n in (rng.choice([1, 2, 3, 7, 8, 40, 200, 999, 10**6, 10**9])
                                              for _ in range(3000))]
    df = spark.createDataFrame(pairs, "p long, n long")
    got = [(r["p"], r["n"], r["s2"], r["s1"]) for r in df.select(
        "p", "n", half_up_share("p", "n").alias("s2"), half_up_share("p", "n", 1).alias("s1")).collect()]
    for p, n, s2, s1 in got:
        exact = Decimal(100 * p) / Decimal(n)
        assert s2 == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), (p, n, s2)
        assert s1 == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)), (p, n, s1)
