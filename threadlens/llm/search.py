"""Ranked lexical search with hashed sketches of maxima.

A term of a document has an impact that grows with its occurrences and shrinks with the
document's length. A document's impacts fold into a sketch: each term hashes to a
coordinate, which holds the largest impact among its terms. For a query, the sum of its
terms' weights times their coordinates is thus an upper bound of the document's score.
One matrix product gives the bounds of a batch of documents for all queries. Documents
are then scored exactly in order of falling bounds, until no bound reaches the last of the
best scores found so far. The result equals that of scoring every document.

Defined cases: null and empty texts have no terms, match nothing and count for no
statistic; rows with the same id are ranked as separate documents or queries; ties go to
the smaller id, missing ids last; other columns are ignored; without documents or queries
the result is empty.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Terms are runs of ASCII letters and digits and of characters beyond ASCII (whose UTF-8
# bytes are all above 127). Only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Sum of distinct terms of the queries that are searched in one pass over the documents.
TERMS_PER_PASS = 200_000
# Documents whose sketches are held at a time.
DOCS_AT_A_TIME = 512


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def length_factor(length: int, docs: int, total: int) -> int:
    """How much a document's length counts: 100 for an average one."""
    return 75 + 25 * length * docs // total


def impact(occurrences, factor):
    """The impact of a term with so many occurrences in a document of this length factor."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * factor)


def term_weight(docs: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``docs`` documents hold."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The queries as (id, terms), in blocks of bounded size."""
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = volume // (8 * TERMS_PER_PASS) + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found = [(row["id"], Counter(terms(row["text"]))) for row in part]
        yield [(key, counts) for key, counts in found if counts]


def corpus_statistics(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, all their terms, and how many documents hold each of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, total, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = terms(text)
                filled += bool(found)
                total += len(found)
                holding.update(vocabulary.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *holding], pa.binary()),
            "docs": pa.array([filled, *holding.values()], pa.int64()),
            "total": pa.array([total, *[0] * len(holding)], pa.int64())})

    rows = (docs.select(F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(count, "term binary, docs long, total long")
            .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("total").alias("total")).collect())
    holding = {None if row["term"] is None else bytes(row["term"]): row["docs"] for row in rows}
    total = sum(row["total"] for row in rows)
    return holding.pop(None, 0), total, holding


class BestMatches:
    """The best documents of each query among those seen so far, found through sketches."""

    def __init__(self, queries: list[dict[bytes, int]], docs: int, total: int, k: int, width: int):
        self.queries, self.docs, self.total, self.k, self.width = queries, docs, total, k, width
        self.best: list[list[tuple]] = [[] for _ in queries]
        self.least = np.ones(len(queries))
        self.lookup = np.zeros((width, len(queries)), np.float32)
        for column, weights in enumerate(queries):
            for term, weight in weights.items():
                self.lookup[hash(term) % width, column] += weight

    def add(self, ids: list, texts: list[bytes | None]) -> None:
        """Take in a batch of documents."""
        kept, sketches = [], np.zeros((len(texts), self.width), np.float32)
        for key, text in zip(ids, texts):
            counts = Counter(terms(text))
            if counts:
                factor = length_factor(counts.total(), self.docs, self.total)
                places = np.fromiter(map(hash, counts), np.int64, len(counts)) % self.width
                occurrences = np.fromiter(counts.values(), np.int64, len(counts))
                np.maximum.at(sketches[len(kept)], places, impact(occurrences, factor).astype(np.float32))
                kept.append((key, factor, counts))
        # Rounding to 24 bits must not lower a bound.
        bounds = (sketches[:len(kept)] @ self.lookup) * np.float32(1.0001)
        open_queries = np.flatnonzero((bounds >= self.least).any(axis=0))
        for query in open_queries.tolist():
            self._rescore(query, bounds[:, query], kept)

    def _rescore(self, query: int, bounds: np.ndarray, kept: list[tuple]) -> None:
        weights, best = self.queries[query], self.best[query]
        candidates = np.flatnonzero(bounds >= self.least[query])
        for at in candidates[np.argsort(-bounds[candidates])].tolist():
            if bounds[at] < self.least[query]:
                break
            key, factor, counts = kept[at]
            score = sum(weights[term] * impact(counts[term], factor) for term in weights.keys() & counts.keys())
            if score > 0:
                insort(best, (-score, key is None, key))
                del best[self.k:]
                if len(best) == self.k:
                    self.least[query] = -best[-1][0]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", width: int = 4096) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id_col``, ``rank``, ``id_col``, ``score``.

    Queries are a given set and are searched in blocks of bounded size, each in one pass
    over the documents for their statistics and one for the scores. ``width`` is the number
    of coordinates of a sketch: it changes the work, not the result.
    """
    spark = docs.sparkSession
    doc_id, query_id = docs.schema[id_col].dataType, queries.schema[query_id_col].dataType
    found_shape = StructType([StructField("query", LongType()), StructField("id", doc_id),
                              StructField("score", LongType())])
    name_shape = StructType([StructField("query", LongType()), StructField("name", query_id)])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    results, first = spark.createDataFrame([], StructType(
        [*found_shape, StructField("rank", IntegerType()), name_shape["name"]])), 0
    for block in _query_blocks(queries, query_id_col, query_text_col):
        if not block:
            continue
        vocabulary = set().union(*(counts for _, counts in block))
        n_docs, total, holding = corpus_statistics(rows, "text", vocabulary)
        weights = {term: term_weight(n_docs, holding.get(term, 0)) for term in vocabulary}
        weighted = [{term: n * weights[term] for term, n in counts.items()} for _, counts in block]
        best = rows.mapInArrow(_matcher(weighted, first, n_docs, total, k, width), found_shape)
        names = spark.createDataFrame([(first + at, name) for at, (name, _) in enumerate(block)], name_shape)
        results = results.unionByName(_leaders(_leaders(best, k, parts=64), k).join(F.broadcast(names), "query"))
        first += len(block)
    return results.select(F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def _leaders(matches: DataFrame, k: int, parts: int = 1) -> DataFrame:
    """The best ``k`` rows of each query with their ``rank``; of each of its parts, if there are more."""
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    order = Window.partitionBy("query", *([part] if parts > 1 else [])).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return matches.select("query", "id", "score", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def _matcher(queries: list[dict[bytes, int]], first: int, n_docs: int, total: int, k: int, width: int):
    """A function that finds the best documents of a task for queries numbered from ``first``."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, id_type = BestMatches(queries, n_docs, total, k, width), None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for start in range(0, batch.num_rows, DOCS_AT_A_TIME):
                part = batch.slice(start, DOCS_AT_A_TIME)
                state.add(part.column(0).to_pylist(), part.column(1).to_pylist())
        found = [(first + query, key, -score) for query, best in enumerate(state.best) for score, _, key in best]
        if found:
            numbers, ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                names=["query", "id", "score"])
    return match
