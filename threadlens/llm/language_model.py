"""Score documents by masked pseudo-likelihood.

A small network, written and trained in numpy, predicts each word from a window of words on
both sides of it. A document's score is the sum of the log-probabilities of its words, each
given its neighbours; the mean per word compares documents of different lengths.

The network predicts classes: the commonest words have one each, all others share hashed
ones. The probability of a word is that of its class times the word's share of the class,
from counts of every word of the corpus. Training goes through all words: each round takes its share of the documents,
each task trains on its part of them, and the averaged weights start the next round.

Defined cases: a null or blank text has no words, log-likelihood 0 and a null mean; words at
an end of a text see padding; a word that the corpus lacks counts as seen once; with an empty corpus nothing is learned and the result is
empty; rows with the same id are scored each on its own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import store

_BATCH = 1 << 13
# The white space at which Python's split() parts words.
_SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
# A word that makes up one in so many words of the corpus is counted in the vocabulary itself.
_FREQUENT = 1 << 18
# Rare words that a task remembers the class of.
_TABLE_WORDS = 1 << 19


class Vocabulary(dict):
    """Number of each word.

    Numbers below ``size`` are classes: 0 for padding, one for each of the ``common`` words and
    ``tails`` hashed ones for rare words. ``frequent`` words have higher numbers. By number,
    ``classes`` has the class and ``log_shares`` the logarithm of the word's share of it; for a
    rare word the logarithm of its count is still to be added, which ``counts`` has.
    """

    def __init__(self, common: list[str], tails: int, frequent: dict[str, int], class_words: list[int],
                 counts: DataFrame | None = None) -> None:
        super().__init__({word: k + 1 for k, word in enumerate(common)})
        self.common, self.tails, self.frequent, self.class_words = common, tails, frequent, class_words
        self.counts = counts
        self.size = 1 + len(common) + tails
        hashed = np.array([self._hashed(word) for word in frequent], np.int64)
        self.update({word: self.size + k for k, word in enumerate(frequent)})
        self.classes = np.append(np.arange(self.size), hashed)
        whole = np.append(np.zeros(1 + len(common)), np.log(np.maximum(class_words, 1)))
        self.log_shares = np.append(np.zeros(self.size), np.log(list(frequent.values()))) - whole[self.classes]
        self.classes = self.classes.astype(np.min_scalar_type(self.size))

    def _hashed(self, word: str) -> int:
        return 1 + len(self.common) + crc32(word.encode("utf-8", "replace")) % self.tails

    def __missing__(self, word: str) -> int:
        found = self._hashed(word)
        if len(self) < _TABLE_WORDS:
            self[word] = found
        return found

    def __reduce__(self):
        return Vocabulary, (self.common, self.tails, self.frequent, self.class_words)


def _log_shares(scores: np.ndarray) -> np.ndarray:
    """Logarithms of the softmax of each column, in place."""
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    return scores


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``values``, the distinct ones and where each of them begins."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order, ordered[starts], starts


@dataclass
class WindowNetwork:
    """Predicts the class of a word from the classes around it, in two steps.

    Classes lie in groups of equal size, about as many groups as a group has members. The
    network predicts the group, then the member of it, so a word takes twice the square root
    of the number of classes instead of all of them. ``reads`` holds what a class at each place
    of the window adds to the hidden layer.
    """

    weights: dict[str, np.ndarray]
    side: int

    @classmethod
    def initial(cls, classes: int, side: int, hidden: int, seed: int) -> "WindowNetwork":
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / 8).astype(np.float32)
        members = int(np.ceil(np.sqrt(classes)))
        groups = -(-classes // members)
        # The last group may have places without a class, which are never predicted.
        unused = np.arange(groups * members).reshape(groups, members) >= classes
        return cls({"reads": draw(2 * side, classes, hidden), "groups": draw(groups, hidden),
                    "group_bias": np.zeros((groups, 1), np.float32), "members": draw(groups, members, hidden),
                    "member_bias": np.where(unused, -1e9, 0).astype(np.float32)[..., None]}, side)

    def _windows(self, padded: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Classes at each distance from places of ``padded``, without the places themselves."""
        return [padded[at + k] for k in range(-self.side, self.side + 1) if k]

    def _hidden(self, windows: list[np.ndarray]) -> np.ndarray:
        read = self.weights["reads"][0].take(windows[0], axis=0)
        for reads, seen in zip(self.weights["reads"][1:], windows[1:]):
            read += reads.take(seen, axis=0)
        return np.tanh(read, out=read)

    def _by_group(self, padded: np.ndarray, at: np.ndarray):
        """Places sorted by the group of their class, groups and members, and the run of each group."""
        size = self.weights["members"].shape[1]
        order, found, starts = _runs(padded[at] // size)
        at = at[order]
        own = padded[at].astype(np.int64)
        runs = [(int(g), slice(a, b)) for g, a, b in zip(found, starts, np.append(starts[1:], len(at)))]
        return order, at, own // size, own % size, runs

    def log_probabilities(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the class at each place, given its neighbours."""
        w, out = self.weights, np.zeros(len(at), np.float32)
        for k in range(0, len(at), _BATCH):
            order, part, group, member, runs = self._by_group(padded, at[k:k + _BATCH])
            hidden = self._hidden(self._windows(padded, part)).T
            each = np.arange(len(part))
            found = _log_shares(w["groups"] @ hidden + w["group_bias"])[group, each]
            for g, run in runs:
                inside = _log_shares(w["members"][g] @ hidden[:, run] + w["member_bias"][g])
                found[run] += inside[member[run], each[:inside.shape[1]]]
            out[k + order] = found
        return out

    def learn(self, padded: np.ndarray, at: np.ndarray, squares: dict[str, np.ndarray], rate: float,
              batch: int = 4096) -> None:
        """One pass of adaptive gradient steps over the given places, of few places at first."""
        w = self.weights

        def step(name: str, where, slope: np.ndarray) -> None:
            total = squares[name][where] + slope ** 2
            squares[name][where] = total
            w[name][where] -= rate * slope / np.sqrt(total + 1e-8)

        done = 0
        while done < len(at):
            _, part, group, member, runs = self._by_group(padded, at[done:done + min(batch, 64 + done // 8)])
            done += len(part)
            windows = self._windows(padded, part)
            hidden = self._hidden(windows)
            each = np.arange(len(part))
            miss = np.exp(_log_shares(w["groups"] @ hidden.T + w["group_bias"]))
            miss[group, each] -= 1
            back = miss.T @ w["groups"]
            step("groups", ..., miss @ hidden / len(part))
            step("group_bias", ..., miss.mean(axis=1, keepdims=True))
            for g, run in runs:
                miss = np.exp(_log_shares(w["members"][g] @ hidden[run].T + w["member_bias"][g]))
                miss[member[run], each[:miss.shape[1]]] -= 1
                back[run] += miss.T @ w["members"][g]
                step("members", g, miss @ hidden[run] / len(part))
                step("member_bias", g, miss.sum(axis=1, keepdims=True) / len(part))
            back *= (1 - hidden ** 2) / len(part)
            for place, seen in enumerate(windows):
                order, found, starts = _runs(seen)
                step("reads", (place, found), np.add.reduceat(back.take(order, axis=0), starts))


def word_numbers(texts: list[str | None], vocabulary: Vocabulary, side: int, limit: int = 1 << 20
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """Numbers of all words of lower-case texts with padding (0) between texts, and the words'
    places, texts and letters.

    Yields about ``limit`` words at a time.
    """
    found, owners, sizes, spelt = [0] * side, [], [], []
    for owner, text in enumerate(texts):
        words = (text or "").split()
        found += map(vocabulary.__getitem__, words)
        found += [0] * side
        spelt += words
        owners.append(owner)
        sizes.append(len(words))
        if len(found) >= limit or owner == len(texts) - 1:
            yield (numbers := np.array(found)), np.flatnonzero(numbers), np.repeat(owners, sizes), spelt
            found, owners, sizes, spelt = [0] * side, [], [], []


def corpus_vocabulary(docs: DataFrame, text_col: str, common: int, tails: int) -> Vocabulary:
    """All words of all texts with their counts; the ``common`` most frequent have their own class."""
    words = docs.select(F.explode(F.split(F.lower(text_col), _SPACE)).alias("word")).where("word <> ''")
    counts = store(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    top = {r["word"]: r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(common).collect()}
    class_words = [0] * tails
    for tail, n in (counts.groupBy(F.crc32(F.col("word").cast("binary")) % tails).agg(F.sum("n")).collect()):
        class_words[tail] = n
    frequent = {r["word"]: r["n"] for r in counts.where(F.col("n") * _FREQUENT >= sum(class_words)).collect()
                if r["word"] not in top}
    for word, n in top.items():
        class_words[crc32(word.encode("utf-8", "replace")) % tails] -= n
    return Vocabulary(list(top), tails, frequent, class_words, counts)


def fit_network(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", side: int = 2,
                hidden: int = 32, rounds: int = 2,
                rate: float = 0.1, seed: int = 11) -> WindowNetwork:
    """Train on all words of all documents, each in one of the ``rounds``.

    Tasks train side by side from the same weights; their results are averaged by the
    number of words they learned from.
    """
    network = WindowNetwork.initial(vocabulary.size, side, hidden, seed)
    shapes = {name: value.shape for name, value in network.weights.items()}

    def train(start: WindowNetwork, turn: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = WindowNetwork({k: v.copy() for k, v in start.weights.items()}, side)
            squares = {k: np.zeros_like(v) for k, v in own.weights.items()}
            learned = rows = 0
            for batch in batches:
                texts = batch["text"].tolist()[(turn - rows) % rounds::rounds]
                rows += len(batch)
                for numbers, at, _, _ in word_numbers(texts, vocabulary, side):
                    at = np.random.default_rng(seed + turn).permutation(at)
                    own.learn(vocabulary.classes[numbers], at, squares, rate / (1 + turn))
                    learned += len(at)
            if learned:
                flat = np.concatenate([own.weights[name].ravel() for name in shapes]).astype(np.float64)
                yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat * learned, "words": learned})
        return run

    texts = docs.select(F.lower(text_col).alias("text"))
    for turn in range(rounds):
        averaged = (texts.mapInPandas(train(network, turn), "place long, total double, words long")
                    .groupBy("place").agg((F.sum("total") / F.sum("words")).alias("value")).toPandas())
        if len(averaged):
            flat = averaged.sort_values("place")["value"].to_numpy(np.float32)
            ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
            network = WindowNetwork({name: part.reshape(shape) for (name, shape), part in zip(
                shapes.items(), np.split(flat, ends[:-1]))}, side)
    return network


def score_documents(docs: DataFrame, network: WindowNetwork, vocabulary: Vocabulary,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``log_likelihood`` and ``mean_log_probability`` of every document."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, total, rare = np.zeros(len(batch), np.int64), np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for numbers, at, owner, spelt in word_numbers(batch["text"].tolist(), vocabulary, network.side):
                own = numbers[at]
                words += np.bincount(owner, minlength=len(batch))
                total += np.bincount(owner, network.log_probabilities(vocabulary.classes[numbers], at)
                                     + vocabulary.log_shares[own], len(batch))
                for k in np.flatnonzero((own > len(vocabulary.common)) & (own < vocabulary.size)).tolist():
                    rare[owner[k]].append(spelt[k])
            yield pd.DataFrame({"id": batch["id"], "n_words": words, "total": total, "rare": rare})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = store(docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
                   .mapInPandas(score, f"id {kind}, n_words long, total double, rare array<string>")
                   .withColumn("row", F.monotonically_increasing_id()), "class-likelihoods")
    counted = (scored.select("row", F.explode("rare").alias("word"))
               .join(vocabulary.counts.where("n > 1"), "word")
               .groupBy("row").agg(F.sum(F.log("n")).alias("log_counts")))
    return (scored.join(counted, "row", "left")
            .withColumn("log_likelihood", F.col("total") + F.coalesce("log_counts", F.lit(0.0)))
            .select(F.col("id").alias(id_col), "n_words", "log_likelihood",
                    F.try_divide("log_likelihood", "n_words").alias("mean_log_probability")))


def pseudo_likelihoods(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       common: int = 223, tails: int = 32, **training) -> DataFrame:
    """Learn from all documents, then score each of them."""
    vocabulary = corpus_vocabulary(docs, text_col, common, tails)
    network = fit_network(docs, vocabulary, text_col, **training)
    return score_documents(docs, network, vocabulary, id_col, text_col)
