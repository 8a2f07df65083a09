"""Find benchmark questions in documents, also with changed numbers, names and units.

Texts are canonicalised to templates: numbers, names (capitalised words) and units become
typed placeholders. A capitalised word that opens a sentence may be a name or not, so
windows over one are read both ways. A window grows until it holds four plain words, which
tell it from chance. Windows are hashed and joined with those of the benchmark. Where the
windows of an item match along one alignment, the values behind the placeholders are
compared: a value of the item that occurs in several slots must stand for one value in the
document. Equal values mean a verbatim copy, other consistent values a re-parameterised
question.

Defined cases: null and blank texts and items match nothing; an item shorter than a window
is one window of its own length; one of fewer than four plain words is found by its literal
words only; in scripts without spaces every letter counts as a word; items with equal texts
are each reported; rows with the same document id are searched together; other columns are
ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import store

# An OPENER is a capitalised word that opens a sentence.
PLAIN, NUMBER, NAME, UNIT, OPENER = range(5)
# Units of measure and currency that questions swap.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    "kilometre kilometres kilometer kilometers mg g kg lb lbs oz ton tons tonne tonnes gram grams "
    "kilogram kilograms pound pounds ounce ounces ml l litre litres liter liters gallon gallons "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "usd eur gbp dollar dollars euro euros cent cents percent mph kph kmh".split())
_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
_EDGE = re.compile(r"^\W+|\W+$")
_SENTENCE_END = re.compile(r"[.!?:。！？：][\"')\]]*$")
# A letter of a script without spaces, and the marks after it.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff][^\\w\\s]*")
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
# Words that a table holds before it is emptied, which bounds its memory.
_TABLE_WORDS = 1 << 18
# Words worked on at once; each takes some 200 bytes in the arrays of ``windows``.
_CHUNK_WORDS = 1 << 17
LEAST_PLAIN = 4


class WordTable(dict):
    """Number of each word's place in ``values`` and ``marks``.

    ``values`` holds the word's value, and ``marks`` its placeholder at the start of a sentence,
    its placeholder elsewhere and whether it ends a sentence, in a byte.
    """

    def __init__(self) -> None:
        super().__init__()
        self.values, self.marks = array("q"), bytearray()

    def clear(self) -> None:
        super().clear()
        self.values, self.marks = array("q"), bytearray()

    def __missing__(self, raw: str) -> int:
        number = len(self)
        core, first, later, ends = raw, PLAIN, PLAIN, 0
        if not (raw.isalpha() and raw.islower()):
            ends = int(bool(_SENTENCE_END.search(raw)))
            core = _EDGE.sub("", raw)
            if _NUMBER.fullmatch(core):
                first = later = NUMBER
            elif core[:1].isupper():
                first, later = OPENER, NAME
            core = core.lower()
        if core in UNITS:
            first = later = UNIT
        self.values.append(xxhash.xxh64_intdigest(core.encode("utf-8", "replace")) >> 1)
        self.marks.append(first | later << 3 | ends << 6)
        self[raw] = number
        return number


def templates(texts: list[str | None], table: WordTable) -> Iterator[tuple[np.ndarray, ...]]:
    """Owner, position, value and placeholder of every word, some 130,000 words at a time."""
    owners, sizes, found = [], [], []
    for owner, text in enumerate(texts):
        text = text or ""
        words = (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()
        owners.append(owner)
        sizes.append(len(words))
        found += map(table.__getitem__, words)
        if len(found) < _CHUNK_WORDS and owner < len(texts) - 1:
            continue
        places, size = np.array(found, np.int64), np.array(sizes)
        word_values = np.frombuffer(table.values, np.int64)[places]
        marks = np.frombuffer(table.marks, np.uint8)[places].astype(np.int64)
        start = np.cumsum(size) - size
        opens = np.append(True, marks[:-1] >> 6 == 1)[:len(marks)]
        opens[start[size > 0]] = True
        yield (np.repeat(owners, size), np.arange(len(marks)) - np.repeat(start, size), word_values,
               np.where(opens, marks & 7, marks >> 3 & 7))
        owners, sizes, found = [], [], []
        if len(table) > _TABLE_WORDS:
            table.clear()


def windows(values: np.ndarray, kinds: np.ndarray, words: int, least: int
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes, starts and ends of all windows of ``words`` words or more, and the kinds they read.

    A window ends where it holds ``least`` plain words. Openers are read as plain words first,
    then as names. With ``least`` 0 all words are read as they are.
    """
    count = len(values)
    power = np.cumprod(np.full(count, _STEP, np.uint64))
    back = np.cumprod(np.full(count, _BACK, np.uint64))
    openers = np.append(0, np.cumsum(kinds == OPENER))
    for opener in (PLAIN, OPENER) if least else (PLAIN,):
        own = np.where(kinds == OPENER, opener, kinds) if least else np.zeros_like(kinds)
        tokens = np.where(own == PLAIN, values, np.where(own == OPENER, NAME, own)).astype(np.uint64)
        tokens = (tokens ^ (tokens >> np.uint64(29))) * np.uint64(_STEP)
        sums = np.append(np.uint64(0), np.cumsum(tokens * power))
        start = np.arange(max(0, count - words + 1))
        end = start + words
        if least:
            plain = np.flatnonzero(own == PLAIN)
            last = np.searchsorted(plain, start) + least - 1
            start, end, last = (part[last < len(plain)] for part in (start, end, last))
            end = np.maximum(end, plain[last] + 1)
        if opener == OPENER:
            over = openers[end] > openers[start]
            start, end = start[over], end[over]
        hashes = (sums[end] - sums[start]) * back[start]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_STEP)
        yield hashes.view(np.int64), start, end, own


def _item_windows(window_words: int):
    """Windows of each benchmark item, with the number of plain words that they need."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable()
        for batch in batches:
            rows = []
            for item, text in zip(batch["_item"], batch["_text"]):
                for _, _, values, kinds in templates([text], table):
                    if not len(values):
                        continue
                    words = min(window_words, len(values))
                    plain, either = np.sum(kinds == PLAIN), np.sum((kinds == PLAIN) | (kinds == OPENER))
                    needs = [0] if either < LEAST_PLAIN else [LEAST_PLAIN]
                    if plain == LEAST_PLAIN - 1 < either:
                        # With its opener read as a name, the item is one plain word short.
                        needs.append(plain)
                    rows += [(item, int(h), words, int(least), int(at), values[at:end], own[at:end])
                             for least in needs for hashes, start, ends, own in windows(values, kinds, words, least)
                             for h, at, end in zip(hashes, start, ends)]
            if rows:
                yield pd.DataFrame(rows, columns=["item", "hash", "words", "least", "item_at",
                                                  "item_values", "kinds"])
    return cut


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window_words: int = 6,
               least_coverage: float = 0.5, filter_bits: int = 20) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``id_col``, ``item_col``, ``coverage`` (share of the item's windows found with
    consistent slots, at least ``least_coverage``), ``verbatim`` (all slots of its
    best alignment hold the item's own values) and ``first_word`` and ``last_word`` of the passage in the document.
    A bitmap of fixed size lets documents send only windows that may occur in the
    benchmark; the join then compares whole hashes, so its size affects speed alone.
    """
    item_kind = benchmark.schema[item_col].dataType.simpleString()
    items = store(benchmark.select(F.col(item_col).alias("_item"), F.col(item_text_col).alias("_text"))
                  .mapInPandas(_item_windows(window_words),
                               f"item {item_kind}, hash long, words int, least int, item_at int, "
                               "item_values array<long>, kinds array<int>"), "benchmark-windows")
    shift = 64 - filter_bits
    slot = F.shiftrightunsigned("hash", shift)
    bitmap = np.zeros(1 << filter_bits, bool)
    bitmap[items.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    sorts = [tuple(r) for r in items.groupBy("words", "least").agg(F.max(F.size("item_values"))).collect()]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable()
        for batch in batches:
            ids = batch["_id"].to_numpy()
            for owner, position, values, kinds in templates(batch["_text"].tolist(), table):
                for words, least, longest in sorts:
                    for hashes, start, end, _ in windows(values, kinds, words, least):
                        hit = np.flatnonzero(bitmap[(hashes.view(np.uint64) >> np.uint64(shift)).astype(np.int64)])
                        hit = hit[(owner[start[hit]] == owner[end[hit] - 1]) & (end[hit] - start[hit] <= longest)]
                        if len(hit):
                            start, end = start[hit], end[hit]
                            yield pd.DataFrame({"id": ids[owner[start]], "hash": hashes[hit], "words": words,
                                                "least": least, "doc_at": position[start],
                                                "doc_values": [values[a:b] for a, b in zip(start, end)]})

    doc_kind = docs.schema[id_col].dataType.simpleString()
    hits = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(search, f"id {doc_kind}, hash long, words int, least int, doc_at long, doc_values array<long>"))
    passage = ["id", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")]
    slots = F.arrays_zip("kinds", "item_values", "doc_values")
    pairs = lambda chosen: F.transform(F.filter(slots, lambda s: chosen(s["kinds"])), lambda s: F.struct(
        s["item_values"].alias("stated"), s["doc_values"].alias("found")))
    matched = (hits.join(items, ["hash", "words", "least"])
               .groupBy(*passage)
               .agg(F.collect_set(F.struct("item_at", pairs(lambda kind: kind == OPENER).alias("openers")))
                    .alias("windows"),
                    F.array_distinct(F.flatten(F.collect_set(
                        pairs(lambda kind: ~kind.isin(PLAIN, OPENER))))).alias("sure"),
                    F.min("doc_at").alias("first_word"),
                    F.max(F.col("doc_at") + F.size("doc_values") - 1).alias("last_word"))
               .withColumn("slots", F.array_union("sure", F.flatten("windows.openers"))))
    consistent = F.size("sure") == F.size(F.array_distinct(F.col("sure.stated")))
    # An opener that stands for several values is no name; only the windows that read it as one fail.
    one_value = lambda pair: F.size(F.filter("slots", lambda s: s["stated"] == pair["stated"])) == 1
    places = F.array_distinct(F.transform(
        F.filter("windows", lambda w: F.forall(w["openers"], one_value)), lambda w: w["item_at"]))
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("windows"))
    return (matched.where(consistent)
            .withColumn("places", places)
            .withColumn("verbatim", F.forall("slots", lambda s: s["stated"] == s["found"]))
            .groupBy("id", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                 F.max_by("verbatim", F.struct(F.size("places"), "verbatim")).alias("verbatim"),
                 F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
            .join(sizes, "item")
            .withColumn("coverage", F.col("found") / F.col("windows"))
            .where(F.col("coverage") >= least_coverage)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "verbatim",
                    "first_word", "last_word"))
