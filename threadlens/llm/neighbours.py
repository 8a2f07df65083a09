"""Approximate nearest neighbours by largest inner product, with collision-counting hashing.

Vectors lie in blocks. A block projects its vectors on random directions and keeps each
projection as one sorted array. For a query, a window centred on its own projection opens in
every array and is widened step by step (virtual rehashing); a vector that lies in enough
windows has collided often enough to be near, and is verified with its exact inner product.
Widening ends when enough vectors have been verified.

So that the largest inner product is the smallest distance, vectors get one more component
that brings all of them to the same length.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite components,
take no part; vectors of different lengths are never compared; equal scores go to the
smaller id; a query's own id is no neighbour of it, other rows with equal vectors are;
other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """``count`` random unit vectors as columns, orthogonal within each full set of them."""
    random = np.random.default_rng(seed)
    sets = [np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
            for _ in range(-(-count // dimensions))]
    return np.concatenate(sets, axis=1)[:, :count]


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int) -> None:
        self.vectors = vectors
        square = np.einsum("ij,ij->i", vectors, vectors)
        self.length = np.sqrt(square.max(initial=0.0))
        extra = np.sqrt(np.maximum(0.0, self.length ** 2 - square))
        self.axes = directions(vectors.shape[1] + 1, projections, seed)
        projected = (np.column_stack([vectors, extra]) @ self.axes).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def _windows(self, centres: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each query's window in every sorted array."""
        low = [np.searchsorted(row, c - width) for row, c in zip(self.sorted, centres.T)]
        high = [np.searchsorted(row, c + width, "right") for row, c in zip(self.sorted, centres.T)]
        return np.array(low).T, np.array(high).T

    def near(self, queries: np.ndarray, wanted: int, collisions: float,
             start: float = 0.1, growth: float = 1.2) -> list[np.ndarray]:
        """For each query, at least ``wanted`` vectors: those that lie in the share
        ``collisions`` of its windows. Widths are in units of the common length."""
        count, many = self.sorted.shape
        scale = self.length / np.maximum(np.linalg.norm(queries, axis=1), 1e-300)
        centres = np.column_stack([queries * scale[:, None], np.zeros(len(queries))]) @ self.axes
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
        hits = np.zeros((len(queries), many), np.uint16)
        left, right = self._windows(centres, -1e-12 * self.length)
        right = left.copy()
        open_queries, width = np.arange(len(queries)), start * self.length
        while len(open_queries):
            low, high = self._windows(centres[open_queries], width)
            still = []
            for q, lows, highs in zip(open_queries, low, high):
                new = [self.order[j, a:b] for j, (a, b) in enumerate(zip(lows, left[q]))]
                new += [self.order[j, a:b] for j, (a, b) in enumerate(zip(right[q], highs))]
                hits[q] += np.bincount(np.concatenate(new), minlength=many).astype(np.uint16)
                near = np.flatnonzero(hits[q] >= collisions * count)
                if len(near) >= min(wanted, many):
                    found[q] = near
                else:
                    still.append(q)
            left[open_queries], right[open_queries] = low, high
            open_queries, width = np.array(still, np.int64), width * growth
        return found


# A block never verifies fewer vectors for a query, so that small tables are searched nearly in full.
LEAST_VERIFIED = 400


def _search_block(k: int, projections: int, collisions: float, verified: float, seed: int):
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            ids = block["id"].to_numpy(np.int64)
            index = ProjectionIndex(np.stack(block["vector"].to_numpy()).astype(np.float64), projections, seed)
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            wanted = max(LEAST_VERIFIED, k + 1 + int(verified * len(block)))
            for query, vector, found in zip(queries["id"], asked, index.near(asked, wanted, collisions)):
                found = found[ids[found] != query]
                scores = index.vectors[found] @ vector
                best = np.lexsort((ids[found], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 20, projections: int = 48,
                       collisions: float = 0.7, verified: float = 0.1, block_rows: int = 8192,
                       query_rows: int = 1024, seed: int = 5) -> DataFrame:
    """The ``k`` best ``vec_id`` of each ``query_id`` with ``rank`` and ``score``.

    Every vector is indexed. A block verifies about the share ``verified`` of its vectors for
    a query (at least 400), those that lie in at least the share ``collisions`` of the windows. A task holds one
    block of ``block_rows`` vectors and ``query_rows`` queries.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        return (rows.where(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length")))

    vectors, queries = usable(vectors), usable(queries)
    blocks = vectors.count() // block_rows + 1
    chunks = queries.count() // query_rows + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("chunk", every(chunks))
    asked = queries.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")).withColumn("block", every(blocks))
    keys = ["block", "chunk", "length"]
    found = (asked.groupBy(*keys).cogroup(stored.groupBy(*keys))
             .applyInPandas(_search_block(k, projections, collisions, verified, seed),
                            "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
