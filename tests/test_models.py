"""Trained models: shape, determinism and held-out quality; the message round trip."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from threadlens.operators import models
from threadlens.operators.bronze import STORY_FIELDS, parse_stories
from threadlens.plans import layers, queries
from threadlens.plans.lake import Lake
from tests.conftest import data_dir


def test_word_vectors_shape_determinism_and_quality(spark, sf001):
    vecs = queries.learn_word_vectors(spark, sf001)
    rows = {r["word"]: np.array(r["vector"], dtype=float) for r in vecs.collect()}
    counts = queries.extract_keywords(spark, sf001).groupBy("keyword").count()
    assert set(rows) == {r["keyword"] for r in counts.where("count >= 5").collect()}
    assert all(len(v) == 100 and np.isfinite(v).all() for v in rows.values())
    again = {r["word"]: list(r["vector"]) for r in queries.learn_word_vectors(spark, sf001).collect()}
    assert all(again[w] == list(v.astype(np.float32)) for w, v in rows.items())

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b) + 1e-12))
    seqs = queries.extract_keywords(spark, sf001).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "keyword"))).alias("k")).collect()
    pairs = [(a["keyword"], b["keyword"]) for r in seqs for a, b in zip(r["k"], r["k"][1:])
             if a["keyword"] in rows and b["keyword"] in rows and a["keyword"] != b["keyword"]]
    rng = random.Random(7)
    words = sorted(rows)
    adjacent = np.mean([cos(rows[a], rows[b]) for a, b in pairs])
    rand = np.mean([cos(rows[rng.choice(words)], rows[rng.choice(words)]) for _ in pairs])
    assert adjacent > rand


def test_words_are_extracted_once_for_word_vectors(spark):
    seen = spark.sparkContext.accumulator(0)

    def words(text: str) -> list[str]:
        seen.add(1)
        return text.split()
    texts = spark.createDataFrame([("boat sea wind",)] * 20, "text string")
    vectors = models.learn_word_vectors(texts.select(F.udf(words, "array<string>")("text").alias("keywords")), size=4)
    assert {r["word"] for r in vectors.collect()} == {"boat", "sea", "wind"}
    assert seen.value == 20


def test_comment_embeddings_have_fixed_length(spark, sf001):
    out = queries.embed_comments(spark, sf001)
    sizes = {r["features"].size for r in out.collect()}
    assert len(sizes) == 1 and out.count() == layers.silver_comments(Lake.open(spark, sf001)).count()


def test_sentiment_classifier_beats_majority_on_held_out(spark):
    src = data_dir("sf0.1")
    lake = Lake.open(spark, src)
    out = queries.train_sentiment_classifier(spark, src).cache()
    assert out.count() == layers.silver_comments(lake).count()
    assert {r[0] for r in out.select("sentiment_result").distinct().collect()} <= {"pos", "neg", "neutral"}
    labels = lake.source("sentiment_labels")
    test = out.join(labels, "id").where(F.col("id") % 11 < 2)
    acc = test.agg(F.avg((F.col("label") == F.col("sentiment_result")).cast("double"))).first()[0]
    train = labels.join(out.select("id"), "id").where(F.col("id") % 11 >= 2)
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    base = test.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    assert acc >= 0.60 and acc >= base + 0.15, (acc, base)
    again = queries.train_sentiment_classifier(spark, src)
    assert again.join(out, ["id", "sentiment_result"]).count() == out.count()


def test_entity_tagger_f1_on_held_out(spark):
    src = data_dir("sf0.1")
    pred = queries.train_entity_tagger(spark, src).withColumnRenamed("tag", "pred")
    gold = queries.tag_entities(spark, src).where(F.col("id") % 11 < 2)
    j = gold.join(pred, ["id", "sentence_pos", "token_pos"])
    assert j.count() == gold.count()
    s = j.agg(F.count_if((F.col("tag") != "O") & (F.col("tag") == F.col("pred"))).alias("tp"),
              F.count_if(F.col("pred") != "O").alias("pp"),
              F.count_if(F.col("tag") != "O").alias("ap")).first()
    precision, recall = s["tp"] / max(s["pp"], 1), s["tp"] / max(s["ap"], 1)
    f1 = 2 * precision * recall / max(precision + recall, 1e-12)
    assert f1 >= 0.80, f1


def test_fitted_text_model_gives_same_rows_on_stream_and_batch(spark, sf001):
    lake = Lake.open(spark, sf001)
    streamed = queries.fit_text_models(spark, sf001)
    pipeline = models.text_pipeline(lake.stop_words(), lake.lemmas(), lake.polarity())
    model = pipeline.fit(layers.silver_comments(lake))
    batch = models.apply_text_model(model, queries.silver_comment_stream(spark, sf001))
    key = ["id", "keywords", "sentiment_result"]
    assert sorted(map(tuple, streamed.select(key).collect())) == \
        sorted(map(tuple, batch.select(key).collect()))


def test_story_messages_round_trip(spark, sf001):
    stories = Lake.open(spark, sf001).source("bronze_stories")
    records = queries.encode_item_messages(spark, sf001)
    assert records.count() == stories.where("id IS NOT NULL").count()
    assert {r[0] for r in records.select("topic").distinct().collect()} == {"stories"}
    parsed = parse_stories(records.select("value", F.lit(0).alias("partition"),
                                          F.lit(0).cast("long").alias("offset"),
                                          F.current_timestamp().alias("timestamp")))
    want = sorted(map(tuple, stories.where("id IS NOT NULL").select(*STORY_FIELDS).collect()), key=repr)
    got = sorted(map(tuple, parsed.select(*STORY_FIELDS).collect()), key=repr)
    assert got == want
    keys = records.select(F.col("key").cast("string").alias("k"), F.get_json_object(
        F.col("value").cast("string"), "$.id").alias("v")).collect()
    assert all(r["k"] == r["v"] for r in keys)
    from threadlens.operators.bronze import encode_messages
    twice = parse_stories(encode_messages(parsed, "stories").select(
        "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp")))
    assert sorted(map(tuple, twice.select(*STORY_FIELDS).collect()), key=repr) == want
