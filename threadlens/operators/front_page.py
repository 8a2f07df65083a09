"""Forecast from a story's first hour whether it will reach the front page."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNALS = ["has_score", "points", "score_age", "comments", "is_job", "is_poll", "has_url", "is_show", "is_ask",
           "title_length", "rivals"]


def front_page_stories(snapshots: DataFrame, depth: int = 100) -> DataFrame:
    """Distinct ``id`` of all stories that were ever among the first ``depth`` of a ranking."""
    return snapshots.select(F.explode(F.slice("ids", 1, depth)).alias("id")).where("id IS NOT NULL").distinct()


def first_hour_signals(stories: DataFrame, bronze_stories: DataFrame, bronze_comments: DataFrame,
                       seconds: int = 3600) -> DataFrame:
    """``id`` of each story with what was known ``seconds`` after its posting, as numbers.

    Only copies and comments that had landed by then count; a story without any has zeros.
    ``stories`` has ``id, type, time, title, url``.
    """
    landed = F.col("_ingested_at").cast("long")
    copies = (bronze_stories.where(F.col("id").isNotNull() & (landed < F.col("time") + seconds))
              .groupBy("id").agg(F.max_by(F.struct("score", (landed - F.col("time")).alias("age")), landed).alias("_c"))
              .select("id", F.col("_c.score").alias("_score"), F.greatest("_c.age", F.lit(0)).alias("_age")))
    # A comment is younger than its story, so late landings go before anything is shuffled. Counted
    # by load first, the busiest story has one row a load.
    replies = (bronze_comments.where(F.col("parent").isNotNull() & (landed < F.col("time") + seconds))
               .groupBy("id", "parent").agg(F.min(landed).alias("_landed"))
               .groupBy(F.col("parent").alias("id"), "_landed").agg(F.count(F.lit(1)).alias("_n"))
               .join(stories.select("id", "time"), "id").where(F.col("_landed") < F.col("time") + seconds)
               .groupBy("id").agg(F.sum("_n").alias("_replies")))
    hour = F.floor(F.col("time") / 3600)
    rivals = stories.groupBy((hour + 1).alias("_hour")).agg(F.count(F.lit(1)).alias("_rivals"))
    number = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    size = lambda column: F.log1p(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)).cast("double"))
    title = F.lower(F.coalesce("title", F.lit("")))
    return (stories.withColumn("_hour", hour).join(copies, "id", "left").join(replies, "id", "left")
            .join(rivals, "_hour", "left").select(
                "id", number(F.col("_score").isNotNull()).alias("has_score"), size(F.col("_score")).alias("points"),
                size(F.col("_age")).alias("score_age"), size(F.col("_replies")).alias("comments"),
                number(F.col("type") == "job").alias("is_job"), number(F.col("type") == "poll").alias("is_poll"),
                number(F.length("url") > 0).alias("has_url"), number(title.startswith("show")).alias("is_show"),
                number(title.startswith("ask")).alias("is_ask"), size(F.length(title)).alias("title_length"),
                size(F.col("_rivals")).alias("rivals")))


def forecast(signals: DataFrame, outcome: str, learn: Column, reg: float = 0.001) -> DataFrame:
    """Add ``probability`` of the boolean ``outcome``, learned from the rows where ``learn`` holds.

    With one outcome only (or nothing) to learn from, every row gets the outcome's smoothed share.
    """
    known = signals.where(learn).withColumn("_y", F.col(outcome).cast("double"))
    seen = known.agg(F.count("_y").alias("n"), F.coalesce(F.sum("_y"), F.lit(0.0)).alias("hits")).first()
    if seen["hits"] in (0, seen["n"]):
        return signals.withColumn("probability", F.lit((seen["hits"] + 1) / (seen["n"] + 2)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SIGNALS, outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol="_p", rawPredictionCol="_raw",
                           probabilityCol="_prob", regParam=reg, maxIter=50)]).fit(known)
    # Sums over partitions may differ in their last digits from run to run.
    return (model.transform(signals)
            .withColumn("probability", F.round(vector_to_array("_prob")[1], 6)).drop("_x", "_raw", "_prob", "_p"))
