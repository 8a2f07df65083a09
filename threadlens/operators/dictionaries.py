"""Small lookup tables: sentiment words, stop words, lemmas, entity phrases, vectors.

Dictionaries are inputs of fixed size. They are pulled to the driver only after a
size check, and then travel inside expressions (as literal sets and maps) so that
lookups stay row-local: no shuffle, and the same code runs in streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on dictionary rows that may be inlined into expressions.
MAX_DICTIONARY_ROWS = 50_000
# Upper bound on rows of a table that may be broadcast to every executor: 200,000
# word vectors of 32 floats are about 30 MB.
MAX_BROADCAST_ROWS = 200_000


class DictionaryTooLarge(ValueError):
    """A lookup table is larger than the bound for inlining it."""


def collect_bounded(df: DataFrame, max_rows: int = MAX_DICTIONARY_ROWS) -> list:
    """Collect at most ``max_rows`` rows, failing instead of pulling more."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DictionaryTooLarge(f"lookup table has more than {max_rows} rows")
    return rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    Beyond the bound the frame is returned unmarked and the planner picks a
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lexicon(words: DataFrame, max_rows: int = MAX_DICTIONARY_ROWS) -> dict[str, int]:
    """``word -> polarity`` with words lower-cased; a word listed repeatedly adds its polarities."""
    return {r["word"]: int(r["polarity"]) for r in collect_bounded(polarities(words), max_rows)}


def polarities(words: DataFrame) -> DataFrame:
    """``word, polarity`` with each lower-cased word once."""
    return (words.where(F.col("word").isNotNull() & F.col("polarity").isNotNull())
            .groupBy(F.lower("word").alias("word")).agg(F.sum("polarity").alias("polarity")))


def base_forms(forms: DataFrame) -> DataFrame:
    """``form, lemma`` with each form once; of several lemmas the first in code-point order counts."""
    return forms.where("form is not null").groupBy("form").agg(F.min("lemma").alias("lemma")).where("lemma is not null")


def word_set(words: DataFrame, column: str = "word",
             max_rows: int = MAX_DICTIONARY_ROWS) -> list[str]:
    """Distinct lower-cased words of a one-column list."""
    return sorted({r[0].lower() for r in collect_bounded(words.select(column).dropna(), max_rows)})


def lemma_map(forms: DataFrame, max_rows: int = MAX_DICTIONARY_ROWS) -> dict[str, str]:
    """``form -> lemma``, both as written."""
    return {r["form"]: r["lemma"]
            for r in collect_bounded(base_forms(forms), max_rows)}


def map_literal(mapping: dict):
    """A literal map column; empty mappings give an empty string map."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for key in sorted(mapping):
        pairs += [F.lit(key), F.lit(mapping[key])]
    return F.create_map(*pairs)
