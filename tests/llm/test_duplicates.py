"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.llm import components, decontamination, simhash, suffix_dedup

DOCS = "doc_id long, text string, fp string, component_id string"


def brute_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= bits)
    return group


@pytest.mark.parametrize("largest_bucket", [4096, 1])
def test_near_duplicates_match_all_pairs(spark, largest_bucket):
    draw = random.Random(4)
    base = [draw.choice("alpha beta gamma delta eps zeta eta theta iota".split()) + str(draw.randrange(50))
            for _ in range(300)]
    rows = [(1, None), (2, ""), (3, " \t "), (4, "Three WORDS only"), (5, "three words ONLY")]
    for k in range(6, 40):
        words = base[:] if k % 3 else draw.sample(base, 300)
        for _ in range(k % 5):
            words[draw.randrange(300)] = "changed"
        rows.append((k, " ".join(words)))
    found = simhash.near_duplicates(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS),
                                    largest_bucket=largest_bucket).collect()
    prints = {k: simhash.fingerprint(t, 4) for k, t in rows}
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(prints, 4)
    assert prints[1] == prints[3] == 0 and prints[4] == prints[5]


def test_probes_are_never_broadcast(spark):
    prints = spark.range(500).select(F.xxhash64("id").alias("fp"), F.col("id").alias("node"))
    plan = simhash.similar_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    probing = [line for line in plan.splitlines() if "Join" in line and "bit_count" in line]
    assert probing and all("SortMergeJoin" in line for line in probing)


def test_share_of_near_pairs():
    bits = np.random.default_rng(3).integers(0, 2, (50, 6)).astype(np.float32)
    apart = [(a != b).sum() for k, a in enumerate(bits) for b in bits[:k]]
    assert simhash.share_near(bits, 2, rows_at_once=7).tolist() == [np.mean(np.array(apart) <= t) for t in range(3)]


def test_thresholds_cover_every_distance():
    cost, chosen = simhash.allocate_thresholds([[0, 1, 50, 900], [0, 9, 20, 30], [0, 2, 3, 99]], 4)
    assert sum(t + 1 for t in chosen) == 5 and cost == min(
        a + b + c for i, a in enumerate([0, 1, 50, 900]) for j, b in enumerate([0, 9, 20, 30])
        for k, c in enumerate([0, 2, 3, 99]) if i + j + k == 5)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    found = components.component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def brute_repeats(rows: list[tuple], length: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for k, text in sorted(rows):
        data = (text or "").encode()
        covered = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                covered[at:at + length] = [True] * length
            seen.add(data[at:at + length])
        kept[k] = bytes(b for b, gone in zip(data, covered) if not gone)
    return kept


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_passages_match_a_scan_of_all_windows(spark, batches):
    draw = random.Random(2)
    base = "".join(draw.choice("abcde ") for _ in range(2000))
    rows = [(1, base), (2, base[500:1700] + "é" * 80 + base[100:320]), (3, "a" * 400), (4, "ab" * 150 + "a" * 150),
            (5, base[:99]), (6, base[:100]), (7, None), (8, ""), (9, base[10:200] + "x" + base[201:900]), (10, base)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, spans string, row string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeats(frame, batches=batches).collect()}
    assert got == brute_repeats(rows, 100)


def test_repeated_passages_of_no_documents(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_leaks_with_other_numbers_and_names(spark):
    item = "Bob has 12 apples and buys 9 more apples, how many miles does Bob walk with 12 apples?"
    docs = [(1, "So: Anna has 3 apples and buys 5 more apples, how many km does Anna walk with 3 apples. End"),
            (2, "Then Anna has 3 apples and buys 5 more apples, how many km does Anna walk with 4 apples"),
            (3, f"before {item} after"), (4, None), (5, ""), (6, "nothing of the kind is written in this text")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "yes")], "item_id long, text string")
    found = decontamination.find_leaks(
        spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, item_id int, kinds string"),
        benchmark)
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found.collect()} == {(1, 7, False), (3, 7, True)}
    assert decontamination.find_leaks(benchmark.where(F.lit(False)).withColumnRenamed("item_id", "doc_id"),
                                      benchmark).collect() == []


def leaks(spark, docs: list[str], items: list[str]) -> set[tuple]:
    frame = lambda texts, name: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    found = decontamination.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    return {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found}


def test_leaks_in_items_whose_sentences_open_with_names(spark):
    # Made-up questions and copies of them.
    items = ["Alice has 5 apples. Bob has 7 pears. Carol eats 2 of them. How many are left?",
             "The cat sat on my old chair. The dog lay under it all day long. The bird sang to both of them."]
    docs = ["Listen. Dora has 8 apples. Emil has 3 pears. Frank eats 4 of them. How many are left? Bye",
            f"so {items[0]}", "Dora has 8 pens. Emil sold 3 cars. Frank likes most of them. How are you?",
            "The cat sat on my old chair. A dog lay under it all day long. The bird sang to both of them.",
            "and alice has 5 apples, bob has 7 pears, carol eats 2 of them, how many are left?"]
    assert {(d, i) for d, i, _ in leaks(spark, docs, items)} == {(0, 0), (1, 0), (3, 1), (4, 0)}
    assert {(0, 0, False), (1, 0, True)} <= leaks(spark, docs, items)


def test_long_batches_take_little_memory_at_once():
    texts = [" ".join(f"word{(7 * row + at) % 1000}" for at in range(500)) for row in range(1500)]
    table = decontamination.WordTable()
    tracemalloc.start()
    try:
        found = sum(len(hashes) for _, _, values, kinds in decontamination.templates(texts, table)
                    for hashes, *_ in decontamination.windows(values, kinds, 6, 4))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 1500 * 494
    assert most < 60e6


def test_many_different_words_take_little_memory():
    tracemalloc.start()
    try:
        table = decontamination.WordTable()
        for start in range(0, 520_000, 130_000):
            text = " ".join(f"word{at}" for at in range(start, start + 130_000))
            assert sum(len(values) for _, _, values, _ in decontamination.templates([text], table)) == 130_000
        del text
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert left < 35e6


def test_leaks_of_items_with_few_plain_words(spark):
    # Made-up questions and copies of them.
    items = ["Mix 5 kg flour, 3 kg sugar, 2 l milk and 4 kg butter", "Who painted Mona Lisa in Paris in 1503?",
             "小明有12个苹果，他吃了3个，还剩几个？"]
    docs = [f"Well: {items[0]}. Then bake.", f"so {items[1]} Nobody knows", f"问题是这样的{items[2]}请回答",
            "mix 7 kg flour, 9 kg sugar, 6 l milk and 8 kg butter", "Who painted Mona Vanna in Rome in 1515?",
            "小明有15个苹果，他吃了4个，还剩几个？"]
    assert leaks(spark, docs, items) == {(0, 0, True), (1, 1, True), (2, 2, True), (3, 0, False), (5, 2, False)}
