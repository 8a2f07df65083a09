"""Score texts for toxicity: a linear classifier on character n-grams scaled by naive Bayes.

The presence of each hashed n-gram is multiplied by its log-count ratio, the log of how much
more often it occurs in toxic than in clean documents; logistic regression on these scaled
features gives the weights. Ratios within their own sampling error count as zero, so that
long texts don't collect noise.

Defined cases: a null or empty text gets the score that the intercept alone gives; labels
other than 0 and 1 and null labels are not learned from; without both labels the score is
0.5 for every text. Rows with the same id are scored each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import store
from threadlens.llm.ngrams import distinct, grams, letter_bytes, slots, text_chunks

# Tasks that share the work of fitting.
FIT_TASKS = 8


def present_slots(texts: list[str | None], sizes: tuple[int, ...], slot_bits: int,
                  wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each pair (index of a text, slot of an n-gram in it) once; only ``wanted`` slots, if given."""
    pairs = []
    for data, starts, owners in text_chunks([letter_bytes(t) for t in texts]):
        for n in sizes:
            found = slots(grams(data, n), slot_bits, salt=n)
            at = np.flatnonzero(wanted[found]) if wanted is not None else np.arange(len(found))
            owner = owners[np.maximum(0, np.searchsorted(starts, at, side="right") - 1)]
            pairs.append(distinct((owner.astype(np.int64) << slot_bits) | found[at])[0])
    pairs = distinct(np.concatenate(pairs))[0] if pairs else np.zeros(0, np.int64)
    return pairs >> slot_bits, pairs & ((1 << slot_bits) - 1)


@dataclass
class ToxicityModel:
    """``weights`` per slot already hold the log-count ratios."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]
    slot_bits: int

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text would be labelled toxic."""
        owner, slot = present_slots(texts, self.sizes, self.slot_bits, self.weights != 0)
        margin = self.intercept + np.bincount(owner, self.weights[slot], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _slot_counts(sizes: tuple[int, ...], slot_bits: int):
    """Per task: documents of each label that hold an n-gram of each slot."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = np.zeros(2 << slot_bits, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                owner, slot = present_slots(part["_text"].tolist(), sizes, slot_bits)
                np.add.at(docs, (part["_label"].to_numpy(np.int64)[owner] << slot_bits) | slot, 1)
        docs = docs.reshape(2, -1)
        used = np.flatnonzero(docs.any(axis=0))
        yield pd.DataFrame({"slot": used, "clean": docs[0][used], "toxic": docs[1][used]})
    return count


def _log_ratios(counts: DataFrame, clean: int, toxic: int, slot_bits: int,
                errors: float, features: int) -> np.ndarray:
    """Smoothed log-count ratio of the ``features`` most telling slots.

    It is 0 for all others, and where it is within ``errors`` standard errors.
    """
    p, q = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = F.log(p / (toxic + 1)) - F.log(q / (clean + 1))
    telling = (counts.withColumn("ratio", ratio)
               .withColumn("certainty", F.abs("ratio") / F.sqrt(1 / p + 1 / q))
               .where(F.col("certainty") > errors)
               .orderBy(F.desc("certainty"), "slot").limit(features)
               .select("slot", "ratio").toPandas())
    ratios = np.zeros(1 << slot_bits)
    ratios[telling["slot"].to_numpy(np.int64)] = telling["ratio"].to_numpy(np.float64)
    return ratios


def _fit_logistic(row: np.ndarray, slot: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
                  penalty: float, steps: int = 200) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on presence times ratio, by accelerated gradient descent.

    Each weight has its own step, from a diagonal bound on the curvature, so that rare
    n-grams are learned as fast as common ones.
    """
    used, column = np.unique(slot, return_inverse=True)
    scale, n = ratios[used], len(labels)
    value = scale[column]
    reach = 1 + np.bincount(row, np.abs(value), n)
    curve = np.append(np.bincount(column, np.abs(value) * reach[row], len(used)), reach.sum()) / (4 * n)
    step = 1 / (curve + penalty)
    weights, ahead = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for k in range(steps):
        margin = ahead[-1] + np.bincount(row, value * ahead[column], n)
        miss = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(column, value * miss[row], len(used)), miss.sum()) / n
        slope[:-1] += penalty * ahead[:-1]
        moved = ahead - step * slope
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    full = np.zeros(len(ratios))
    full[used] = weights[:-1] * scale
    return full, float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 sizes: tuple[int, ...] = (4, 6, 8), slot_bits: int = 20, errors: float = 4.0,
                 features: int = 8192, fit_rows: int = 20_000, penalty: float = 1e-4) -> ToxicityModel:
    """Learn from about ``fit_rows`` labelled documents at most, drawn by a hash of the id.

    This bounds what fitting costs, however many labels there are; the drawn labels are few
    enough to be sent to every task, so that no other document is shuffled.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    share = int((1 << 20) * min(1.0, fit_rows / max(1, marked.count())))
    drawn = marked.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share)
    rows = store(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                 .join(F.broadcast(drawn), "_id").select("_text", "_label").repartition(FIT_TASKS), "labelled-texts")
    totals = {r["_label"]: r["n"] for r in rows.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(1 << slot_bits), 0.0, sizes, slot_bits)
    counts = (rows
              .mapInPandas(_slot_counts(sizes, slot_bits), "slot long, clean long, toxic long")
              .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    ratios = _log_ratios(counts, clean, toxic, slot_bits, errors, features)
    wanted = ratios != 0

    def telling_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, slot = present_slots(batch["_text"].tolist(), sizes, slot_bits, wanted)
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            yield pd.DataFrame({"label": batch["_label"].to_numpy(),
                                "slots": [slot[a:b] for a, b in zip(ends[:-1], ends[1:])]})

    found = rows.mapInPandas(telling_slots, "label int, slots array<long>").toPandas()
    row = np.repeat(np.arange(len(found)), found["slots"].map(len).to_numpy(np.int64))
    slot = np.concatenate([np.zeros(0, np.int64), *(np.asarray(own, np.int64) for own in found["slots"])])
    weights, intercept = _fit_logistic(row, slot, found["label"].to_numpy(np.float64), ratios, penalty)
    return ToxicityModel(weights, intercept, sizes, slot_bits)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every document."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_col: batch["_id"], "score": model.score(batch["_text"].tolist())})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(score, f"`{id_col}` {kind}, score double"))
