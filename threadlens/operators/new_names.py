"""Names that texts mention but the gazetteer lacks, with a suggested type.

Names are runs of capitalised words away from the start of a sentence, perhaps with a short
lower-case word inside, as in "Bay of Ost". A run counts as a name if it is frequent enough and
holds a word that is mostly written with a capital, unlike words that are merely stressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import tokens
from threadlens.operators.entities import let, phrase_table
from threadlens.sources.tables import stored_step

_LINK = r" \p{Ll}{1,3} "
# Possessive groups, so that a run of any length needs no stack.
_RUN = r"\p{Lu}[^ ]*+(?:(?: \p{Ll}{1,3})?+ \p{Lu}[^ ]*+)*+"


def capitalised_runs(sentence_rows: DataFrame) -> DataFrame:
    """``run, before, n``: runs of capitalised words by the word before them, sentence openers left out."""
    inner = F.regexp_replace(F.array_join(tokens("sentence"), " "), "^" + _RUN, "")
    found = sentence_rows.select(F.explode(F.regexp_extract_all(inner, F.lit("(?<![^ ])[^ ]++ " + _RUN), 0)).alias("_m"))
    before = F.substring_index("_m", " ", 1)
    return (found.groupBy(before.alias("before"), F.expr("substr(_m, instr(_m, ' ') + 1)").alias("run"))
            .agg(F.count(F.lit(1)).alias("n")))


def capital_shares(sentence_rows: DataFrame) -> DataFrame:
    """``word, share``: how often a lower-cased word has a capital when it doesn't open a sentence."""
    words = sentence_rows.select(F.explode(let(tokens("sentence"), lambda tk: F.slice(
        tk, 2, F.greatest(F.size(tk) - 1, F.lit(0))))).alias("_w"))
    return words.groupBy(F.lower("_w").alias("word")).agg(F.avg(F.col("_w").rlike(r"^\p{Lu}").cast("int")).alias("share"))


def whole_names(runs: DataFrame, min_uses: int) -> DataFrame:
    """``name`` of each run used ``min_uses`` times, unless it mostly occurs as part of a longer one.

    A run with a short word inside may also be two names side by side, so its parts are counted too.
    """
    parts = F.array_distinct(F.concat(F.split("run", _LINK), F.array("run")))
    return (runs.groupBy("run").agg(F.sum("n").alias("n")).select("run", "n", F.explode(parts).alias("name"))
            .groupBy("name").agg(F.sum("n").alias("_all"), F.max(F.struct("n", "run")).alias("_top"))
            .where((F.col("_all") >= min_uses) & ((F.col("_top.run") == F.col("name")) | (2 * F.col("_top.n") < F.col("_all"))))
            .select("name"))


def count_mentions(names: DataFrame, sentence_rows: DataFrame) -> DataFrame:
    """``name, mentions``: places where the words of a capitalised name follow each other."""
    longest = names.agg(F.max(F.size(F.split("name", " ")))).first()[0] or 1
    grams = let(tokens("sentence"), lambda tk: F.flatten(F.transform(tk, lambda word, i: F.when(
        word.rlike(r"^\p{Lu}"), F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), F.size(tk) - i)),
                                            lambda n: F.array_join(F.slice(tk, i + 1, n), " ")))
        .otherwise(F.array().cast("array<string>")))))
    return (sentence_rows.select(F.explode(grams).alias("name")).join(names, "name")
            .groupBy("name").agg(F.count(F.lit(1)).alias("mentions")))


def suggest_types(names: DataFrame, runs: DataFrame, known: DataFrame) -> DataFrame:
    """``name, entity_type``: the type whose known names follow the same words most often.

    A name that shares no preceding word with any known name gets the most frequent type.
    """
    typed = runs.join(known, "run").groupBy("before", "entity_type").agg(F.sum("n").alias("_n"))
    totals = typed.groupBy("before").agg(F.sum("_n").alias("_total"))
    votes = (runs.join(names.withColumnRenamed("name", "run"), "run").join(typed, "before").join(totals, "before")
             .groupBy(F.col("run").alias("name"), "entity_type")
             .agg(F.sum(F.col("n") * F.col("_n") / F.col("_total")).alias("_votes"))
             .groupBy("name").agg(F.max(F.struct(F.round("_votes", 6), "entity_type")).alias("_best")))
    usual = known.groupBy("entity_type").count().orderBy(F.desc("count"), "entity_type").first()
    return names.join(votes, "name", "left").select("name", F.coalesce(
        "_best.entity_type", F.lit(usual["entity_type"] if usual else None)).alias("entity_type"))


def discover_entities(sentence_rows: DataFrame, phrases: DataFrame, min_uses: int = 5,
                      min_share: float = 0.6) -> DataFrame:
    """``entity_text, entity_type, mentions`` of names in the sentences that ``phrases`` lacks."""
    known = phrase_table(phrases).select(F.col("key").alias("run"), "entity_type")
    runs = stored_step(capitalised_runs(sentence_rows), "capitalised-runs")
    names = whole_names(runs, min_uses).join(known.select(F.col("run").alias("name")), "name", "left_anti")
    proper = (names.select("name", F.explode(F.split(F.lower("name"), " ")).alias("word"))
              .join(capital_shares(sentence_rows), "word").groupBy("name").agg(F.max("share").alias("_share"))
              .where(F.col("_share") >= min_share).select("name"))
    names = stored_step(proper, "new-names")
    return (suggest_types(names, runs, known).join(count_mentions(names, sentence_rows), "name")
            .select(F.col("name").alias("entity_text"), "entity_type", "mentions"))
