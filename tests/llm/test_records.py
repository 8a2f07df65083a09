"""Source mixes, neighbour search, archives, page texts and the pipeline on small rows."""

from __future__ import annotations

import os
import tempfile

import numpy as np

import corpus_pipeline
from threadlens.llm import main_text, mixing, neighbours, warc
from threadlens.session import shared_dir
from threadlens.sources.tables import table_path


def test_mix_meets_targets_without_exceeding_repeats(spark):
    rows = ([(k, "w " * (k % 40), "a", "x") for k in range(400)] + [(k, "w " * 30, "b", "x") for k in range(400, 500)]
            + [(k, "w " * 10, None, None) for k in range(500, 510)] + [(600, None, "c", "x"), (600, "", "c", "x")])
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mixing.mix_sources(frame).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert targets[None] == 300 and targets["c"] == 0 and abs(sum(targets.values()) - total) < 1e-6
    assert abs(targets["b"] - 2 * targets["a"]) < 1e-6
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in got if r["source"] == source) - target) <= 16
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(frame).collect()))
    assert mixing.mix_sources(frame.limit(0)).collect() == []


def test_mix_takes_small_sources_in_full(spark):
    rows = [(1, "w " * 5, "a"), (2, "w " * 10, "b"), (3, "w " * 4000, "c"), (4, "w " * 4000, "d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["source"]: (r["target"], r["taken"]) for r in mixing.mix_sources(frame).collect()}
    assert got["a"] == (15, 15) and got["b"] == (30, 30)


def test_seats_go_to_the_highest_quotients(spark):
    votes = {1: 53000, 2: 24000, 3: 23000, 4: 10, 5: 0}
    frame = spark.createDataFrame([(k, v, 7, 0) for k, v in votes.items()], "party int, votes long, seats long, all int")
    got = {r["party"]: r["quota"] for r in mixing.apportion(frame, "party", "votes", "seats", ["all"]).collect()}
    won = sorted(((-v / (2 * s + 1), k) for k, v in votes.items() for s in range(7)))[:7]
    assert got == {k: sum(party == k for _, party in won) for k in votes}


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((600, 16)) * random.uniform(0.5, 2, (600, 1))
    vectors[5] = vectors[4]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + bad
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), k=10, block_rows=256).collect()
    hits = 0
    for q in range(0, 600, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        own = [r for r in found if r["query_id"] == q]
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 120 and len(found) == 120


def test_small_tables_are_searched_nearly_in_full(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((500, 64))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).collect()
    scores = vectors @ vectors[::20].T
    scores[np.arange(0, 500, 20), np.arange(25)] = -np.inf
    best = {(20 * q, int(v)) for q in range(25) for v in np.argsort(-scores[:, q])[:20]}
    assert len(found) == 500 and len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.95 * 500


def test_archives_read_back_and_faults_are_named(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, "http://a/ b", "<p>é</p>" * 900), (2, None, "<p>é</p>" * 900), (3, "http://c", None), (4, "http://d", "x")]
    assert warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder) == 4
    got = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert got["urn:page:1"]["refers_to"] == "urn:page:2" and got["urn:page:1"]["payload_bytes"] == 8100
    assert bytes(got["urn:page:2"]["payload"]).decode() == rows[1][2] and bytes(got["urn:page:3"]["payload"]) == b""
    assert all(r["problem"] is None for r in got.values())
    record = warc.record_bytes("urn:page:9", None, b"payload", None, "2026-01-01T00:00:00Z")
    assert "length" in warc.parse_record(record[:-6])["problem"]
    assert "digest" in warc.parse_record(record.replace(b"payload\r\n\r\n", b"PAYLOAD\r\n\r\n"))["problem"]


def test_main_text_of_pages_with_side_parts(spark):
    story = "The old harbour was rebuilt after the storm, and ships came back in the spring."
    page = lambda k: (f"<html><head><title>T</title><script>if(a<b)x()</script></head><body><nav><ul><li><a href=/>Home</a>"
                      f"</ul></nav><article><h1>Harbour {k}</h1><p>{story}<br>More &amp; <b>mo</b>re.<p>{story}</article>"
                      f"<div class='ad'>Buy {k}!</div><footer>&copy; us</footer></body></html>")
    frame = spark.createDataFrame([(k, "u", page(k)) for k in range(40)] + [(50, None, None), (51, "u", "")],
                                  "page_id long, url string, html string")
    found = main_text.extract_main_text(frame, main_text.fit_labeller(frame)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        **{k: f"Harbour {k} {story} More & more. {story}" for k in range(40)}, 50: "", 51: ""}


def test_pipeline_stages_take_odd_and_empty_tables(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = ["the river runs past the old mill and the men work there until night falls on the town"] * 3 + [None, "", "12"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, taken string"
    docs = spark.createDataFrame([(k, t, None if k == 1 else "en", None if k == 2 else "s", None, "x")
                                  for k, t in enumerate(texts)], schema)
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(table_path(source, "benchmark"))
    docs.write.parquet(table_path(source, "documents"))
    assert [r["doc_id"] for r in corpus_pipeline.run(spark, source).collect()] == [0]
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, source).collect() == [], name


def test_pipeline_leaves_only_its_result(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "the boats of the harbour leave early and come back late with the evening tide"
    spark.createDataFrame([(1, "what is the name of the largest boat in the harbour")], "item_id long, text string"
                          ).write.parquet(table_path(source, "benchmark"))
    spark.createDataFrame([(k, f"{text} {k}", "en", "s") for k in range(4)], "doc_id long, text string, lang string, source string"
                          ).write.parquet(table_path(source, "documents"))
    folder, tables = shared_dir(spark), spark.catalog.listTables()
    before = set(os.listdir(folder.removeprefix("file:")))
    kept = corpus_pipeline.run(spark, source)
    assert kept.count() > 0
    left = set(os.listdir(folder.removeprefix("file:"))) - before
    assert len(left) == 1 and left.pop().startswith("source-mix") and spark.catalog.listTables() == tables


def test_pipeline_tells_rows_with_equal_ids_apart(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up texts; the first one is a benchmark question.
    question = "how many of the red boats did the old captain sell before winter came"
    river = "the river runs past the mill and the men work there until night falls on the town"
    bread = "fresh bread was baked each morning by two sisters who never told anyone their recipe"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(table_path(source, "benchmark"))
    docs = spark.createDataFrame([(1, question, "s"), (1, river, "s"), (None, question + " at last", "s"), (None, bread, "s"),
                                  (7, river, "s")], "doc_id long, text string, source string")
    apart = corpus_pipeline.one_of_near_duplicates(spark, docs, source).collect()
    assert {(1, question), (1, river), (None, bread)} <= {(r["doc_id"], r["text"]) for r in apart}
    assert (7, river) not in {(r["doc_id"], r["text"]) for r in apart}
    clean = corpus_pipeline.without_benchmark(spark, docs, source)
    assert {(r["doc_id"], r["text"]) for r in clean.collect()} == {(1, river), (None, bread), (7, river)}
    mixed = corpus_pipeline.mixed_sources(spark, clean, source).collect()
    assert {(r["doc_id"], r["text"], r["size"]) for r in mixed} == {
        (k, text, len(text.split())) for k, text in [(1, river), (None, bread), (7, river)]}


def test_stages_hand_long_texts_to_python_in_small_batches(spark):
    docs = spark.range(60, numPartitions=1).selectExpr("id doc_id", "repeat('word ', 40000) text", "'a' source", "'en' lang")
    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    try:
        for size, most in (("64m", 25), ("1m", 7)):
            spark.conf.set(corpus_pipeline.BATCH_SETTING, size)
            corpus_pipeline.known_language(spark, docs.limit(0), "")
            rows = docs.mapInPandas(lambda batches: (b[["doc_id"]].assign(doc_id=len(b))[:1] for b in batches), "doc_id long")
            assert max(r["doc_id"] for r in rows.collect()) <= most
    finally:
        spark.conf.set(corpus_pipeline.BATCH_SETTING, usual)
