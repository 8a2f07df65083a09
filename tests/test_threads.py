"""Thread roots on made-up chains: the link cap, cycles, missing and null parents."""

from __future__ import annotations

from threadlens.operators.threads import resolve_story_id


def test_chain_depths_cap_cycles_and_orphans(spark):
    story = 1
    chain = list(range(100, 160))                       # 60 comments, each replying to the last
    items = [(story, "story", None)]
    items += [(c, "comment", story if i == 0 else chain[i - 1]) for i, c in enumerate(chain)]
    items += [(500, "comment", 501), (501, "comment", 500)]        # a cycle
    items += [(600, "comment", 99999), (700, "comment", None)]     # missing and null parents
    items_df = spark.createDataFrame(items, "id long, source string, parent long")
    comments = spark.createDataFrame([(i, p) for i, s, p in items if s == "comment"],
                                     "id long, parent long")
    got = {r["id"]: (r["story_id"], r["depth"])
           for r in resolve_story_id(comments, items_df, max_depth=50).collect()}
    for i, c in enumerate(chain, start=1):
        assert got[c] == ((story, i) if i <= 50 else (None, None)), (c, got[c])
    assert got[500] == (None, None) and got[501] == (None, None)
    assert got[600] == (None, None) and got[700] == (None, None)


def test_without_checkpoints_gives_the_same_roots(spark):
    items = spark.createDataFrame([(1, "story", None), (2, "comment", 1), (3, "comment", 2),
                                   (4, "comment", 3)], "id long, source string, parent long")
    comments = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "id long, parent long")
    a = sorted(map(tuple, resolve_story_id(comments, items).collect()))
    b = sorted(map(tuple, resolve_story_id(comments, items, checkpoint=False).collect()))
    assert a == b == [(2, 1, 1, 1), (3, 2, 1, 2), (4, 3, 1, 3)]
