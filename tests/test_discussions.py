"""Thread order, author influence and topics against plain Python versions and planted cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from threadlens.operators import influence
from threadlens.operators.influence import author_influence, reply_graph
from threadlens.operators.thread_view import thread_view
from threadlens.operators.threads import resolve_story_id
from threadlens.plans import layers, queries
from threadlens.plans.lake import Lake
from tests.conftest import data_dir

ITEMS = "id long, source string, parent long, kids array<long>"
COMMENTS = "id long, author string, parent long, text_clean string"


def walk(items, live):
    """Display order by recursion; ``live`` has the parent of each comment that is shown."""
    below = {}
    for child, parent in [*((i, item["parent"]) for i, item in items.items() if item["source"] == "comment"), *live.items()]:
        below.setdefault(parent, set()).add(child)
    out = set()

    def visit(story, parent, depth, position):
        kids = items[parent]["kids"] or []
        for child in sorted(below.get(parent, []), key=lambda i: (kids.index(i) if i in kids else 2**31, i)):
            if live.get(child) == parent and depth <= 50:
                position += 1
                out.add((story, position, child, depth))
            # What is below a comment follows its newest copy.
            if items[child]["parent"] == parent:
                position = visit(story, child, depth + 1, position)
        return position
    for item in items.values():
        if item["source"] == "story":
            visit(item["id"], item["id"], 1, 0)
    return out


def test_threads_are_laid_out_in_display_order(spark):
    # 4 was deleted and holds its place; 7 is missing from the kids; 9 is listed twice.
    items = spark.createDataFrame([
        (1, "story", None, [9, 4, 9, 3]), (3, "comment", 1, None), (4, "comment", 1, [6, 5]), (5, "comment", 4, None),
        (6, "comment", 4, None), (7, "comment", 1, []), (9, "comment", 1, None), (2, "story", None, None),
        (8, "comment", 2, None), (10, "comment", 99, None), (11, "comment", 12, None), (12, "comment", 11, None)], ITEMS)
    comments = spark.createDataFrame([(i, f"a{i}", p, f"t{i}") for i, p in [
        (3, 1), (5, 4), (6, 4), (7, 1), (9, 1), (8, 2), (10, 99), (11, 12)]], COMMENTS)
    found = thread_view(comments, resolve_story_id(comments, items), items).orderBy("story_id", "position").collect()
    assert [(r["story_id"], r["position"], r["id"], r["depth"]) for r in found] == [
        (1, 1, 9, 1), (1, 2, 6, 2), (1, 3, 5, 2), (1, 4, 3, 1), (1, 5, 7, 1), (2, 1, 8, 1)]
    assert (found[0]["author"], found[0]["text_clean"]) == ("a9", "t9")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thread_order_equals_a_recursive_walk(spark, folder):
    source = data_dir(folder)
    lake = Lake.open(spark, source)
    items = {r["id"]: r.asDict() for r in layers.items(lake).select("id", "source", "parent", "kids").collect()}
    live = {r["id"]: r["parent"] for r in layers.silver_comments(lake).collect()}
    found = {(r["story_id"], r["position"], r["id"], r["depth"]) for r in queries.thread_view(spark, source).collect()}
    assert found == walk(items, live)


def dense_influence(replies):
    """The same rank by solving the linear equations."""
    names = sorted({a for pair in replies for a in pair})
    at = {a: k for k, a in enumerate(names)}
    n, passes = len(names), np.zeros((len(names), len(names)))
    for (source, target), count in replies.items():
        passes[at[target], at[source]] = count
    written = passes.sum(0)
    passes = np.where(written > 0, passes / np.where(written > 0, written, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_solves_its_equations(spark, seed):
    rng = random.Random(seed)
    replies = {}
    for _ in range(120):
        pair = (f"a{int(rng.paretovariate(0.7)) % 30}", f"a{int(rng.paretovariate(0.5)) % 40}")
        if pair[0] != pair[1]:
            replies[pair] = replies.get(pair, 0) + rng.randint(1, 9)
    replies |= {("x", "y"): 3, ("y", "x"): 1}
    graph = spark.createDataFrame([(*pair, n) for pair, n in replies.items()], "source string, target string, replies long")
    found = {r["author"]: r for r in author_influence(graph).collect()}
    expected = dense_influence(replies)
    assert found.keys() == expected.keys() and abs(sum(r["influence"] for r in found.values()) - 1) < 1e-9
    assert all(abs(found[a]["influence"] / r - 1) < 1e-3 for a, r in expected.items())
    assert all(r["replies_received"] == sum(n for (_, to), n in replies.items() if to == a) for a, r in found.items())


def test_authors_are_not_broadcast_at_each_step(spark):
    links = spark.createDataFrame([("a", "b", 0.5)], "source string, target string, _share double")
    state = spark.createDataFrame([("a", 1, 1.0, 1.0)], "author string, replies_received long, _sum double, _moving double")
    plan = influence._step(links, state)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_replies_are_counted_between_different_known_authors(spark):
    stories = spark.createDataFrame([(1, "ann"), (2, None)], "id long, author string")
    comments = spark.createDataFrame([(3, "bob", 1), (4, "bob", 1), (5, "ann", 1), (6, "ann", 3), (7, None, 1),
                                      (8, "cat", 2), (9, "cat", 77), (10, "cat", None)], "id long, author string, parent long")
    assert {tuple(r) for r in reply_graph(comments, stories).collect()} == {("bob", "ann", 2), ("ann", "bob", 1)}
    assert author_influence(reply_graph(comments.limit(0), stories)).count() == 0
