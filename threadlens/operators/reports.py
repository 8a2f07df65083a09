"""Ranked reports and summaries over Silver and Gold tables.

Every top-k has a total order (the measure, then the key), and keeps its sort
next to its limit so Spark plans a per-partition top-k instead of a full sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import half_up_share


def top_stories(stories: DataFrame, k: int = 10) -> DataFrame:
    """Highest-scored stories, null scores last, ties by id."""
    return (stories.select("id", "title", "score", F.col("descendants").alias("comment_count"),
                           "author")
            .orderBy(F.col("score").desc_nulls_last(), F.col("id").asc()).limit(k))


def active_authors(comments: DataFrame, k: int = 10) -> DataFrame:
    """Authors with the most comments; null authors form one group."""
    return (comments.groupBy("author").agg(F.count(F.lit(1)).alias("comment_count"))
            .orderBy(F.col("comment_count").desc(), F.col("author").asc_nulls_last()).limit(k))


def author_retention(comments: DataFrame) -> DataFrame:
    """How many of each day's new authors comment again ``days_later``.

    Comments are reduced to one row per author and UTC day first. ``share`` is ``active`` over
    ``newcomers``; comments without author or time are left out.
    """
    days = (comments.where(F.col("author").isNotNull() & F.col("timestamp").isNotNull())
            .select("author", F.to_date(F.substring("timestamp", 1, 10)).alias("day")).distinct())
    first = days.groupBy("author").agg(F.min("day").alias("first_day"))
    active = (days.join(first, "author").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    newcomers = active.where("days_later = 0").select("first_day", F.col("active").alias("newcomers"))
    return active.join(newcomers, "first_day").select(
        "first_day", "days_later", "newcomers", "active", (F.col("active") / F.col("newcomers")).alias("share"))


def top_domains(stories: DataFrame, k: int = 5) -> DataFrame:
    """Domains with the most stories, empty and null domains left out."""
    return (stories.where(F.col("domain").isNotNull() & (F.col("domain") != ""))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("domain").asc()).limit(k))


def keyword_counts(keywords: DataFrame, min_len: int = 3) -> DataFrame:
    """Occurrences (not comments) of every keyword of at least ``min_len`` characters."""
    return (keywords.where(F.length("keyword") >= min_len)
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("count")))


def top_keywords(counts: DataFrame, k: int = 50) -> DataFrame:
    return counts.orderBy(F.col("count").desc(), F.col("keyword").asc()).limit(k)


def domains_by_volume(by_domain: DataFrame, k: int = 15) -> DataFrame:
    """Busiest domains of the domain report with their label counts."""
    return (by_domain.orderBy(F.col("comment_count").desc(), F.col("domain").asc()).limit(k)
            .select("domain", "positive", "negative"))


def most_positive_domains(by_domain: DataFrame, k: int = 10) -> DataFrame:
    """Most positive domains among those of the domain report."""
    return (by_domain.orderBy(F.col("positive_pct").desc(), F.col("domain").asc()).limit(k)
            .select("domain", "comment_count", "positive_pct"))


def sentiment_totals(windows: DataFrame) -> DataFrame:
    """Sums over sentiment windows with shares to one decimal, 0.0 for no comments."""
    sums = windows.agg(F.coalesce(F.sum("total_comments"), F.lit(0)).cast("long").alias("total"),
                       F.coalesce(F.sum("positive_count"), F.lit(0)).cast("long").alias("positive"),
                       F.coalesce(F.sum("negative_count"), F.lit(0)).cast("long").alias("negative"))

    def share(part: str):
        return F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
            half_up_share(part, "total", places=1))
    return sums.select("total", "positive", "negative", share("positive").alias("positive_pct"),
                       share("negative").alias("negative_pct"))


def sentiment_timeline(windows: DataFrame) -> DataFrame:
    """The positive ratio of each window, in window order."""
    return windows.select("window_start", "positive_ratio").orderBy("window_start")


def trending_keywords(windows: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` keywords of every window, ranked by count then keyword."""
    window = Window.partitionBy("window_start").orderBy(F.col("count").desc(),
                                                        F.col("keyword").asc())
    return (windows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
            .select("window_start", "rank", "keyword", "count"))


def entity_type_totals(entity_counts: DataFrame) -> DataFrame:
    """Mentions per entity type; a null type is left out."""
    return (entity_counts.where(F.col("entity_type").isNotNull()).groupBy("entity_type")
            .agg(F.sum("count").cast("long").alias("count")))


def top_entities(entity_counts: DataFrame, k: int = 20) -> DataFrame:
    return entity_counts.orderBy(F.col("count").desc(), F.col("entity_text").asc(),
                                 F.col("entity_type").asc()).limit(k)


# Entity types of the "people, organisations and products" chart.
DEFAULT_ENTITY_TYPES = ("ORG", "PRODUCT", "PERSON", "PER")


def top_entities_by_type(mentions: DataFrame, types=DEFAULT_ENTITY_TYPES, k: int = 15
                         ) -> DataFrame:
    """Most mentioned entities among the given types."""
    counted = (mentions.where(F.col("entity_text").isNotNull()
                              & F.col("entity_type").isin(list(types)))
               .groupBy("entity_text", "entity_type").agg(F.count(F.lit(1)).alias("count")))
    return top_entities(counted, k)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their multiplicity (partial aggregation first)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c")))


def quality_histogram(df: DataFrame, column: str = "quality_score", bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max; the last bin also holds the max itself.

    Values are first counted per distinct value, then per bin, so only small
    aggregates move. Bin bounds come from one aggregate row.
    """
    spark = df.sparkSession
    values = _value_counts(df, column)
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, lo double, hi double, count long"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        return values.agg(F.sum("c").cast("long").alias("count")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), "count")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counted = values.groupBy(b.alias("bin")).agg(F.sum("c").cast("long").alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counted, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def quality_density(df: DataFrame, column: str = "quality_score", points: int = 200,
                    bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced values from min to max.

    The default bandwidth is ``stddev * n^(-1/5)``. The kernel sum runs over
    distinct values weighted by their counts, each value contributing to every
    grid point inside its own row, so no pairs of rows are formed.
    """
    spark = df.sparkSession
    values = _value_counts(df, column)
    s = values.agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.col("v")).alias("s1"),
                   F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "point int, x double, density double"
    n = int(s["n"] or 0)
    if n < 2:
        return spark.createDataFrame([], schema)
    mean = float(s["s1"]) / n
    ss = values.agg(F.sum(F.col("c") * (F.col("v") - F.lit(mean)) ** 2).alias("ss")).first()["ss"]
    sd = math.sqrt(float(ss) / (n - 1))
    if sd == 0:
        return spark.createDataFrame([], schema)
    h = bandwidth or sd * n ** (-1 / 5)
    lo, hi = float(s["lo"]), float(s["hi"])
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    per_value = values.select("v", "c", F.explode(grid).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    kernel = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (per_value.groupBy("point").agg(F.sum(kernel).alias("_k"))
            .select(F.col("point").cast("int").alias("point"),
                    (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                    (F.col("_k") / F.lit(n * h)).alias("density")))


# Upper bounds (seconds, exclusive) and names of the ingest-lag buckets; the last is open.
LAG_BUCKETS = ((600, "under 10m"), (3600, "10m to 1h"), (21600, "1h to 6h"),
               (86400, "6h to 1d"), (259200, "1d to 3d"), (None, "3d or more"))


def ingest_lag(comments: DataFrame, buckets=LAG_BUCKETS) -> DataFrame:
    """How late comments land: counts by delay from event time to ingest time.

    The delay is ``_ingested_at`` minus the event time read from ``timestamp`` (UTC);
    rows without either are left out. Every bucket is listed, empty ones with 0;
    ``share_pct`` is the bucket's share of all counted comments, rounded half up
    to 2 places. A watermark shorter than a
    bucket's lower bound drops that bucket's comments from a windowed stream.
    """
    from threadlens.operators.bronze import utc_timestamp
    lag = F.unix_timestamp("_ingested_at") - F.unix_timestamp(utc_timestamp(F.col("timestamp")))
    order = F.lit(len(buckets))
    for i, (upper, _) in reversed(list(enumerate(buckets, start=1))):
        if upper is not None:
            order = F.when(lag < upper, F.lit(i)).otherwise(order)
    counted = (comments.where(F.col("timestamp").isNotNull() & F.col("_ingested_at").isNotNull())
               .groupBy(order.alias("bucket_order")).agg(F.count(F.lit(1)).alias("_n")))
    names = comments.sparkSession.createDataFrame(
        [(i, name) for i, (_, name) in enumerate(buckets, start=1)], "bucket_order int, bucket string")
    every = names.join(counted, "bucket_order", "left").select(
        "bucket_order", "bucket", F.coalesce("_n", F.lit(0)).cast("long").alias("comments"))
    total = F.sum("comments").over(Window.partitionBy(F.lit(1)))
    return every.select("bucket_order", "bucket", "comments",
                        F.when(total == 0, F.lit(0.0))
                        .otherwise(half_up_share(F.col("comments"), total)).alias("share_pct"))
