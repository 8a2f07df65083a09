"""Group spelling variants of words by products of letter counts.

A word's letter counts change little when one letter is added, left out or replaced: the
squared distance of two such words' counts is at most two. Words are dealt into blocks by
length and by how many of their letters fall into each of six classes; only neighbouring
blocks can hold variants of each other. The Gram matrix of two blocks, a product of their
letter counts, gives all squared distances at once. Pairs at a distance of at most two are
then compared letter by letter.

Defined cases: null and empty texts have no words; repeated rows count repeatedly; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import store
from threadlens.llm.licenses import LOWER, UPPER

# Letters from the most to the least common; neighbours fall into different classes.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
CLASSES = 6
# Letter counts are kept for 32 groups of letters: a-z on their own, others by code.
GROUPS = 32
# Bounds of a block: its words and its letters.
BLOCK_WORDS, BLOCK_LETTERS = 1024, 16_384
ROWS_OUT = 10_000


def letter_runs(text: Column | str, least: int = 1) -> Column:
    """Runs of at least ``least`` letters A-Z, a-z and U+00C0 to U+00FF, only A-Z lower-cased."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(column, UPPER, LOWER),
                                F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


def word_counts(texts: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for long and frequent enough words."""
    return (texts.select(F.explode(letter_runs(text_col, least_letters)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _class_counts(word: Column) -> list[Column]:
    """How many letters of a word fall into each class; letters beyond a-z are in the last."""
    classes = [BY_FREQUENCY[k::CLASSES] for k in range(CLASSES - 1)]
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in classes]
    return [*counts, F.length(word) - sum(counts[1:], counts[0])]


def _cell(counts: list[Column]) -> Column:
    return F.concat_ws(",", *[c.cast("string") for c in counts])


def _neighbour_cells() -> Column:
    """The cells of words with one letter more, or with one letter in another class.

    Of two cells that differ by a replaced letter, only one names the other.
    """
    counts = [F.col(f"_c{k}") for k in range(CLASSES)]

    def moved(more: int, less: int | None) -> Column:
        return _cell([c + int(k == more) - int(k == less) for k, c in enumerate(counts)])
    longer = [moved(k, None) for k in range(CLASSES)]
    replaced = [moved(k, j) for k in range(CLASSES) for j in range(k)]
    return F.array(_cell(counts), *longer, *replaced)


def word_blocks(words: DataFrame) -> DataFrame:
    """Words with a bounded number of others of the same length and letter classes, as arrays."""
    counts = {f"_c{k}": c for k, c in enumerate(_class_counts(F.col("word")))}
    placed = words.select("word", "n").withColumns(counts).withColumn("cell", _cell([F.col(c) for c in counts]))
    parts = placed.groupBy("cell").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_WORDS), F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS)).alias("_parts"))
    part = F.pmod(F.xxhash64("word"), F.col("_parts")).alias("part")
    return (placed.join(parts, "cell").groupBy("cell", part, *counts)
            .agg(F.collect_list(F.struct("word", "n")).alias("_rows"))
            .select("cell", "part", *counts, F.col("_rows.word").alias("words"), F.col("_rows.n").alias("counts")))


def _codes(words: list[str]) -> np.ndarray:
    """One row of letter codes for each of some words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    group = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (GROUPS - 26)).astype(np.int64)
    flat = group + GROUPS * np.arange(len(codes))[:, None]
    counts = np.bincount(flat.ravel(), minlength=GROUPS * len(codes))
    return counts.reshape(len(codes), GROUPS).astype(np.float32)


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of words one edit apart.

    The words of each side have one length; those on the right are as long or longer by one.
    """
    a, b = _codes(left), _codes(right)
    x, y = _letter_counts(a), _letter_counts(b)
    distance = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance <= 2)
    length = a.shape[1]
    if b.shape[1] == length:
        apart = (a[i] != b[j]).sum(1) == 1
    else:
        # One letter more: what agrees from the start and what agrees from the end cover the shorter word.
        first, last = a[i] == b[j, :length], a[i] == b[j, 1:]
        from_start = np.where(first.all(1), length, np.argmin(first, axis=1))
        from_end = np.where(last.all(1), length, np.argmin(last[:, ::-1], axis=1))
        apart = from_start + from_end >= length
    return i[apart], j[apart]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shape = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
    found: list[tuple] = []
    for batch in batches:
        for k in range(batch.num_rows):
            # One pair of blocks at a time, so that memory doesn't grow with the batch.
            words, counts, others, other_counts, same = (column[k].as_py() for column in batch.columns)
            for i, j in zip(*(places.tolist() for places in near_pairs(words, others))):
                # Where a block meets itself, each pair shows twice.
                if not same or i < j:
                    found.append((words[i], counts[i], others[j], other_counts[j]))
            if len(found) >= ROWS_OUT:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), shape)], schema=shape)
                found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), shape)], schema=shape)


def one_edit_apart(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter added, left out or replaced, each pair once.

    ``words`` has distinct ``word`` and their count ``n``; the result has ``word``, ``n``,
    ``near`` and ``near_n``.
    """
    blocks = store(word_blocks(words), "word-blocks")
    cells = blocks.groupBy(F.col("cell").alias("_met")).agg(F.max("part").alias("_last"))
    # Every block goes to each block of a neighbouring cell, so that the pairs of a full cell
    # are spread over as many tasks as it has blocks.
    met = (blocks.select("cell", "part", "words", "counts", F.explode(_neighbour_cells()).alias("_met"))
           .join(cells, "_met").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), "_last"))))
    others = blocks.select(F.col("cell").alias("_met"), F.col("part").alias("_part"),
                           F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    same_cell = F.col("cell") == F.col("_met")
    pairs = (met.where(~same_cell | (F.col("part") <= F.col("_part"))).join(others, ["_met", "_part"])
             .select("words", "counts", "other_words", "other_counts",
                     (same_cell & (F.col("part") == F.col("_part"))).alias("same")))
    return pairs.mapInArrow(_near_words, "word string, n long, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The likely proper form of every word.

    ``words`` has distinct ``word`` and their count ``n``. A word's ``form`` is its most
    frequent near word (ties: the first in code-point order) if that is at least ``times`` as
    frequent, with its count ``form_n``. ``root`` is where following the forms ends, the word
    itself if it has none. ``n_near`` counts the near words.
    """
    words = store(words.select("word", "n"), "words")
    pairs = store(one_edit_apart(words), "near-words")
    both = pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("rare"), "near")).alias("_best"))
    proper = -F.col("_best.rare") >= times * F.col("n")
    forms = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(proper, F.col("_best.near")).alias("form"), F.when(proper, -F.col("_best.rare")).alias("form_n")), "forms")
    return forms.join(_roots(forms.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its chain of forms ends.

    Counts grow along a chain, so it never closes. Each round doubles the steps taken.
    """
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = store(reached.join(onward, "root", "left"), "roots")
        reached = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return reached
