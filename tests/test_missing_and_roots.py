"""Items that never landed, and thread roots that grow with each load."""

from __future__ import annotations

import random

from threadlens.operators.threads import missing_items
from threadlens.streaming.roots import ThreadRoots

ITEM = "id long, kind string, parent long, load long, _offset long"


def full_run(rows):
    """Roots of all comments from the first copies of all rows so far."""
    items = {}
    for number, kind, parent, load, _ in sorted(rows, key=lambda r: (r[3], r[4])):
        items.setdefault(number, (kind, parent, load))
    out = set()
    for number, (kind, parent, load) in items.items():
        if kind == "comment":
            depth, seen = 1, {number}
            while parent in items and items[parent][0] == "comment" and parent not in seen:
                seen.add(parent)
                load, parent, depth = max(load, items[parent][2]), items[parent][1], depth + 1
            at_story = parent in items and items[parent][0] == "story"
            out.add((number, parent, depth, max(load, items[parent][2])) if at_story else (number, None, None, None))
    return out


def test_roots_equal_a_full_run_after_every_load(spark, tmp_path):
    rng = random.Random(4)
    # A long chain, a circle, orphans and parents that land late, in random order.
    rows = [(1, "story", None), (2, "story", None), (3, "comment", 1)] + [(k, "comment", k - 1) for k in range(4, 40)]
    rows += [(50, "comment", 51), (51, "comment", 50), (52, "comment", 51), (53, "comment", 999), (54, "comment", None)]
    rows += [(k, "comment", rng.choice([2, 30, 53, *range(60, k)] if k > 60 else [2])) for k in range(60, 90)]
    rng.shuffle(rows)
    rows = [(*row, 1 + k // 12, k) for k, row in enumerate(rows)]
    # Sent again under another parent: the first copy stays.
    rows += [(number, kind, 2, 99, 1000 + number) for number, kind, *_ in rows[:10] if kind == "comment"]
    roots, landed = ThreadRoots(spark, str(tmp_path)), []
    for epoch, load in enumerate(sorted({row[3] for row in rows})):
        batch = [row for row in rows if row[3] == load]
        landed += batch
        roots.update(spark.createDataFrame(batch, ITEM), epoch)
        if epoch == 2:
            # The same micro-batch again, as after a failure.
            roots.update(spark.createDataFrame(batch, ITEM), epoch)
        assert {tuple(r) for r in roots.comments().collect()} == full_run(landed)


def test_missing_items_are_counted_once_a_reference(spark):
    stories = spark.createDataFrame([(1, [3, 9, 9, None]), (1, [9]), (None, [8])], "id long, kids array<long>")
    comments = spark.createDataFrame([(3, 1, [9]), (4, 7, None), (4, 7, None), (5, 7, []), (None, 6, None), (6, None, None)],
                                     "id long, parent long, kids array<long>")
    snapshots = spark.createDataFrame([(1, [1, 9, 10, 9]), (2, [9, None]), (3, [])], "snapshot_id long, ids array<long>")
    assert {tuple(r) for r in missing_items(stories, comments, snapshots).collect()} == {
        (7, 2, 0, 0, None), (9, 0, 2, 2, 1), (10, 0, 0, 1, 3)}
