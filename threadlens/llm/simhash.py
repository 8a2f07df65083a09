"""Near-duplicate documents by SimHash, with all links within a bit distance found.

Fingerprints within ``max_bits`` differing bits are linked. The search follows the
generalised pigeonhole principle: the 64 bits are cut into parts, correlated bits
together, and each part gets a threshold of its own, with sum of (threshold + 1) equal to
``max_bits`` + 1. Two linked fingerprints then are within the threshold in one part at
least. Dynamic programming picks the thresholds with the fewest expected candidates. Only
speed depends on these choices; the links are always complete.

Defined cases: a null or blank text has fingerprint zero, which is linked like any other;
rows with the same id and rows with equal texts each get a result; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import store
from threadlens.llm.components import component_ids

HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a text, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    taken = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(words) - taken + 1].tolist()
    ends = ends[taken - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(
            starts[at:at + _HASHES_AT_ONCE], ends[at:at + _HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id_col`` and ``fp``, the fingerprint as a signed 64-bit number."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["_text"]]
            yield pd.DataFrame({id_col: batch["_id"], "fp": np.array(prints, np.uint64).view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(compute, f"`{id_col}` {kind}, fp long"))


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _joint_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: how many fingerprints have bits i and j both set."""
    total = np.zeros((64, 64))
    for batch in batches:
        bits = _bits(batch["fp"].to_numpy(np.int64)).astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices((64, 64))
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel().astype(np.int64)})


def group_bits(joint: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Cut the 64 bits into ``parts`` groups of about equal size, correlated bits together."""
    share = np.diag(joint) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(joint / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: (sum(related[b, c] for c in free), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (sum(related[b, c] for c in group), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Threshold of each part with least total cost; ``costs[i][t + 1]`` is that of t, from -1.

    Their sum, each plus one, is ``max_bits`` + 1.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        best = {total: min((cost + part[more], chosen + [more - 1])
                           for used, (cost, chosen) in best.items()
                           for more in [total - used] if 0 <= more < len(part))
                for total in range(max_bits + 2) if any(0 <= total - used < len(part) for used in best)}
    return best[max_bits + 1]


def share_near(bits: np.ndarray, most: int, rows_at_once: int = 256) -> np.ndarray:
    """Share of the pairs of rows of ``bits`` that differ in t places or fewer, for t up to ``most``.

    Rows are compared in blocks, so memory grows with their number and not with that of the pairs.
    """
    n, near = len(bits), np.zeros(most + 1)
    for at in range(0, n, rows_at_once):
        block = bits[at:at + rows_at_once]
        apart = block @ (1 - bits).T + (1 - block) @ bits.T
        near += [np.count_nonzero(apart <= t) for t in range(most + 1)]
    # Each row was also compared with itself.
    return (near - n) / max(n * (n - 1), 1)


def plan_search(joint: np.ndarray, rows: int, sample: np.ndarray, max_bits: int,
                largest_probe: int = 2) -> list[tuple[int, list[int]]]:
    """Mask of each part used and the flips within its threshold, for the cheapest cut.

    Candidates are estimated from pairs in ``sample`` and from independent even bits,
    whichever is more.
    """
    plans = []
    for parts in range(2, max_bits + 2):
        groups = group_bits(joint, rows, parts)
        costs = []
        for group in groups:
            largest = min(largest_probe, max_bits)
            shares = share_near(_bits(sample)[:, group].astype(np.float32), largest)
            cost = [0.0]
            for t in range(largest + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                near = max(probes / 2 ** len(group), float(shares[t]))
                cost.append(rows * probes + near * rows ** 2)
            costs.append(cost)
        if parts * (len(costs[0]) - 1) >= max_bits + 1:
            cost, thresholds = allocate_thresholds(costs, max_bits)
            plans.append((cost, [
                (sum(1 << b for b in group),
                 [sum(1 << b for b in flip) for k in range(t + 1) for flip in combinations(group, k)])
                for group, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def similar_fingerprints(prints: DataFrame, max_bits: int = 4, sample_rows: int = 2000,
                         largest_bucket: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all values of ``fp`` within ``max_bits`` bits.

    ``prints`` holds each ``fp`` once, with its ``node``. Where a probed value is shared by
    more than ``largest_bucket`` fingerprints, these are not compared in pairs: each is
    tied to the smallest node among those that share a point halfway to it, which connects
    the same fingerprints with a number of rows in proportion to theirs.
    """
    rows = prints.count()
    joint = np.zeros((64, 64))
    for r in (prints.select("fp").mapInPandas(_joint_counts, "i int, j int, n long")
              .groupBy("i", "j").agg(F.sum("n").alias("n")).collect()):
        joint[r["i"], r["j"]] = r["n"]
    sample = (prints.where(F.pmod(F.xxhash64("fp"), F.lit(max(1, rows // sample_rows))) == 0)
              .select("fp").limit(2 * sample_rows).toPandas()["fp"].to_numpy(np.int64))
    parts = plan_search(joint, rows, sample, max_bits)

    number = lambda values: F.array(*[F.lit(_signed(v)) for v in values])
    masks = F.posexplode(number([mask for mask, _ in parts])).alias("part", "mask")
    values = prints.select("fp", "node", masks).select(
        "fp", "node", "part", F.col("fp").bitwiseAND(F.col("mask")).alias("value"))
    sizes = values.groupBy("part", "value").agg(F.count(F.lit(1)).alias("shared"))
    indexed = values.join(sizes.where(F.col("shared") > largest_bucket), ["part", "value"], "left")

    flips = F.explode(F.element_at(F.array(*[number(f) for _, f in parts]), F.col("part") + 1))
    probes = values.select(F.col("fp").alias("other"), F.col("node").alias("b"), "part", "value",
                           flips.alias("flip")).select(
        "other", "b", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    # Both sides hold many rows for each stored fingerprint. The planner knows only the size of
    # the stored ones and would send such a side whole to the driver and every executor.
    pairs = (indexed.where("shared is null").alias("i").hint("merge")
             .join(probes.alias("p"), (F.col("i.part") == F.col("p.part"))
                   & (F.col("i.value") == F.col("p.value")) & near & (F.col("fp") != F.col("other")))
             .select(F.col("node").alias("a"), "b"))

    half = [sum(1 << b for b in flip) for k in range(max_bits // 2 + 1)
            for flip in combinations(range(64), k)]
    crowded = indexed.where("shared is not null").select("fp", "node").distinct()
    points = crowded.select("node", F.explode(number(half)).alias("flip"), "fp").select(
        "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    hubs = points.groupBy("point").agg(F.min("node").alias("b"), F.max("node").alias("last"))
    through = (points.hint("merge").join(hubs.where("b < last").select("point", "b"), "point")
               .select(F.col("node").alias("a"), "b"))
    return pairs.unionByName(through)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4,
                    largest_bucket: int = 4096) -> DataFrame:
    """``id_col``, ``fp`` and ``component_id`` of every document.

    The component is the smallest id that can be reached over links between fingerprints
    that differ in ``max_bits`` bits or fewer; ``max_bits`` is even, ids are whole numbers.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = store(prints.groupBy("fp").agg(F.min(id_col).cast("long").alias("node")), "distinct-fingerprints")
    components = component_ids(similar_fingerprints(nodes, max_bits, largest_bucket=largest_bucket))
    groups = nodes.join(components, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp").select(id_col, "fp", "component_id")
