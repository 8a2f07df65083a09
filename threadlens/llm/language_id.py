"""Identify the language of texts with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of the n-grams that are common in its documents. The
filters are stored side by side: the entry at a slot holds one bit per language, so two
lookups return all languages that contain an n-gram. A text's hits per language, less
the false positives to be expected from how full that filter is, decide.

Defined cases: a null text or one without a letter is ``und`` with score 0; a text with
letters but no known n-gram gets the language with the most training documents, with
score 0; without training documents everything is ``und``. Rows keep all their columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.ngrams import distinct, grams, letter_bytes, part_sums, slots, text_chunks

UNDETERMINED = "und"
_WORD_BITS = 64


@dataclass
class LanguageFilters:
    """Bloom filters of all languages; ``masks`` has one row of slots per 64 languages."""

    languages: list[str]
    masks: np.ndarray
    fill: np.ndarray
    gram_bytes: int
    slot_bits: int

    def _found(self, codes: np.ndarray, row: int) -> np.ndarray:
        return (self.masks[row][slots(codes, self.slot_bits)]
                & self.masks[row][slots(codes, self.slot_bits, salt=1)])

    def hits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: n-grams found per language, less false positives, and n-grams in all."""
        found = np.zeros((len(self.languages), len(texts)))
        total = np.zeros(len(texts))
        for data, starts, owners in text_chunks([letter_bytes(t) for t in texts]):
            codes = grams(data, self.gram_bytes)
            counted = (data[:len(codes)] != 32) | (data[1:len(codes) + 1] != 32)
            part_sums(counted.astype(np.int64), starts, owners, total)
            for row in range(len(self.masks)):
                mask = np.where(counted, self._found(codes, row), np.uint64(0))
                for bit in range(min(_WORD_BITS, len(self.languages) - row * _WORD_BITS)):
                    has = ((mask >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
                    part_sums(has, starts, owners, found[row * _WORD_BITS + bit])
        false = (self.fill ** 2)[:, None]
        return np.maximum(0, (found - false * total) / (1 - false)), total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (share of the winner in all hits) and share of known n-grams."""
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        found, total = self.hits(texts)
        best = found.argmax(axis=0)
        top = found.max(axis=0)
        score = np.where(letters, top / np.maximum(found.sum(axis=0), 1e-9), 0.0)
        known = np.where(letters, np.minimum(1.0, top / np.maximum(total, 1)), 0.0)
        named = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        return named, np.clip(score, 0, 1), known


def _gram_counts(gram_bytes: int):
    """Per task: in how many documents of each language every n-gram occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("_lang")["_text"]:
                seen = []
                for text in texts:
                    own = [grams(data, gram_bytes) for data, _, _ in text_chunks([letter_bytes(text)])]
                    seen.append(distinct(np.concatenate(own))[0])
                codes, docs = distinct(np.concatenate(seen))
                yield pd.DataFrame({"lang": language, "gram": codes.astype(np.int64), "docs": docs})
    return count


def fit_language_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         id_col: str = "doc_id", docs_per_language: int = 3000,
                         least_share: float = 0.01, gram_bytes: int = 5,
                         slot_bits: int = 20) -> LanguageFilters:
    """Fit the filters on about ``docs_per_language`` labelled documents of each language.

    The sample is drawn by a hash of the id. An n-gram belongs to a language if it occurs
    in ``least_share`` of that language's sampled documents, which leaves out names,
    quotations and wrong labels, and bounds what the model holds.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("_text"), F.col(lang_col).cast("string").alias("_lang"),
        F.pmod(F.xxhash64(id_col), F.lit(1 << 20)).alias("_draw"))
    sizes = {r["_lang"]: r["n"] for r in
             labelled.groupBy("_lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    masks = np.zeros((max(1, -(-len(languages) // _WORD_BITS)), 1 << slot_bits), np.uint64)
    if not languages:
        return LanguageFilters([], masks, np.zeros(0), gram_bytes, slot_bits)

    spark = docs.sparkSession
    limits = spark.createDataFrame(
        [(name, int((1 << 20) * min(1.0, docs_per_language / n))) for name, n in sizes.items()],
        "_lang string, _limit long")
    sample = labelled.join(F.broadcast(limits), "_lang").where("_draw < _limit")
    common = (sample.select("_lang", "_text")
              .mapInPandas(_gram_counts(gram_bytes), "lang string, gram long, docs long")
              .groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
              .join(F.broadcast(limits.withColumnRenamed("_lang", "lang")), "lang"))
    least = {name: max(1.0, least_share * min(n, docs_per_language)) for name, n in sizes.items()}
    bar = spark.createDataFrame(list(least.items()), "lang string, least double")
    for name, part in (common.join(F.broadcast(bar), "lang").where("docs >= least")
                       .select("lang", "gram").toPandas().groupby("lang")["gram"]):
        row, bit = divmod(languages.index(name), _WORD_BITS)
        codes = part.to_numpy().astype(np.uint64)
        for salt in (0, 1):
            masks[row][np.unique(slots(codes, slot_bits, salt))] |= np.uint64(1 << bit)
    fill = np.array([np.mean((masks[i // _WORD_BITS] >> np.uint64(i % _WORD_BITS)) & np.uint64(1))
                     for i in range(len(languages))])
    return LanguageFilters(languages, masks, fill, gram_bytes, slot_bits)


def identify_languages(docs: DataFrame, model: LanguageFilters, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known`` (share of n-grams the language knows).

    Returns the columns named in ``keep``, all by default; those of the same names as the
    results are replaced.
    """
    results = ("lang_pred", "score", "known")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in results]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named, score, known = model.predict(batch["_text"].tolist())
            yield batch[kept].assign(lang_pred=named, score=score, known=known)

    rows = docs.select(*kept, F.col(text_col).cast("string").alias("_text"))
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + ["lang_pred string", "score double", "known double"])
    return rows.mapInPandas(label, schema)
