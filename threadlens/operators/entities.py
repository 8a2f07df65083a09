"""Gazetteer entity tagging: B-/I-/O tags, mention spans and mention counts.

Matching is leftmost-longest within a sentence and case-sensitive, on the same
tokens as the rest of the text pipeline. It is computed inside each row with
array functions: every token position is tested against hashed sets of the
phrases of each length, then a left-to-right pass keeps non-overlapping matches.
No shuffle is needed and the same expressions run on streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import sentences, tokens
from threadlens.operators.dictionaries import collect_bounded, map_literal

CANDIDATE_TYPE = "array<struct<s:int,l:int>>"
MATCH_TYPE = "array<struct<s:int,l:int,text:string,type:string>>"


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and hand it to ``fn`` as a lambda variable.

    Array functions re-evaluate any expression written inside their lambda for
    every element; binding the token array first keeps tokenising to once a row.
    """
    return F.get(F.transform(F.array(value), fn), 0)


@dataclass
class Gazetteer:
    """Phrases as space-joined token keys, grouped by token count, with their types."""

    types: dict[str, str] = field(default_factory=dict)

    @property
    def by_length(self) -> dict[int, list[str]]:
        out: dict[int, list[str]] = {}
        for key in self.types:
            out.setdefault(key.count(" ") + 1, []).append(key)
        return {n: sorted(keys) for n, keys in out.items()}

    @classmethod
    def from_table(cls, phrases: DataFrame, max_rows: int = 50_000) -> "Gazetteer":
        """Tokenise each phrase like text; the first phrase of a key (by phrase) wins."""
        rows = collect_bounded(
            phrases.select("phrase", "entity_type", tokens(F.col("phrase")).alias("tk"))
            .orderBy("phrase"), max_rows)
        types: dict[str, str] = {}
        for r in rows:
            if r["tk"]:
                types.setdefault(" ".join(r["tk"]), r["entity_type"])
        return cls(types)


def _ngram(tk: Column, i: Column, n: int) -> Column:
    # A shorter slice at the end of the array has fewer spaces than any n-token key.
    return F.array_join(F.slice(tk, i + 1, n), " ")


def scan(tk: Column, gaz: Gazetteer) -> Column:
    """Leftmost-longest scan of a token array: ``struct<sel, tags>``.

    ``sel`` holds the kept matches (start, length, text, type) and ``tags`` one
    B-/I-/O tag per token, built in the same left-to-right pass. ``tk`` must be
    a lambda variable or a plain column (see :func:`let`).
    """
    by_len = gaz.by_length
    empty = F.array().cast(MATCH_TYPE)
    no_tags = F.array().cast("array<string>")
    if not by_len:
        return F.struct(empty.alias("sel"), F.array_repeat(F.lit("O"), F.size(tk)).alias("tags"))
    types = map_literal(gaz.types)
    first_tokens = sorted({key.split(" ", 1)[0] for key in gaz.types})

    def length_at(i: Column) -> Column:
        expr = F.lit(0)
        for n in sorted(by_len):  # each longer length wraps, so it is tested first
            expr = F.when(_ngram(tk, i, n).isin(by_len[n]), F.lit(n)).otherwise(expr)
        return expr

    # Few tokens begin a phrase; only these are put together with the ones after them.
    candidates = F.filter(
        F.transform(tk, lambda t, i: F.struct(
            i.alias("s"), F.when(t.isin(first_tokens), length_at(i)).otherwise(F.lit(0)).alias("l"))),
        lambda m: m["l"] > 0)

    def take(acc: Column, m: Column) -> Column:
        key = F.array_join(F.slice(tk, m["s"] + 1, m["l"]), " ")
        kind = F.element_at(types, key)
        tags = F.concat(acc["tags"], F.array_repeat(F.lit("O"), m["s"] - acc["next"]),
                        F.array(F.concat(F.lit("B-"), kind)),
                        F.array_repeat(F.concat(F.lit("I-"), kind), m["l"] - 1))
        chosen = F.struct(m["s"].alias("s"), m["l"].alias("l"), key.alias("text"),
                          kind.alias("type"))
        return F.when(m["s"] >= acc["next"], F.struct(
            (m["s"] + m["l"]).alias("next"), F.concat(acc["sel"], F.array(chosen)).alias("sel"),
            tags.alias("tags"))).otherwise(acc)

    start = F.struct(F.lit(0).alias("next"), empty.alias("sel"), no_tags.alias("tags"))
    return F.aggregate(candidates, start, take, lambda acc: F.struct(
        acc["sel"].alias("sel"),
        F.concat(acc["tags"], F.array_repeat(F.lit("O"), F.size(tk) - acc["next"])).alias("tags")))


def mentions(tk: Column, gaz: Gazetteer) -> Column:
    """``array<struct<start_token, entity_text, entity_type>>`` of a token array."""
    return F.transform(scan(tk, gaz)["sel"], lambda m: F.struct(
        m["s"].alias("start_token"), m["text"].alias("entity_text"),
        m["type"].alias("entity_type")))


def tags(tk: Column, gaz: Gazetteer) -> Column:
    """One tag per token: ``B-<type>``, ``I-<type>`` or ``O``."""
    return scan(tk, gaz)["tags"]


def tag_entities(sentence_rows: DataFrame, gaz: Gazetteer) -> DataFrame:
    """One row per token: ``id, sentence_pos, token_pos, token, tag``."""
    zipped = let(tokens("sentence"), lambda tk: F.arrays_zip(tk.alias("token"),
                                                           tags(tk, gaz).alias("tag")))
    return (sentence_rows.select("id", "sentence_pos", F.posexplode(zipped).alias("token_pos", "_t"))
            .select("id", "sentence_pos", "token_pos", "_t.token", "_t.tag"))


def chunk_entities(sentence_rows: DataFrame, gaz: Gazetteer) -> DataFrame:
    """One row per mention: ``id, sentence_pos, start_token, entity_text, entity_type``."""
    found = let(tokens("sentence"), lambda tk: mentions(tk, gaz))
    return (sentence_rows.select("id", "sentence_pos", F.explode(found).alias("_m"))
            .select("id", "sentence_pos", "_m.start_token", "_m.entity_text", "_m.entity_type"))


def comment_mentions(text: Column, gaz: Gazetteer) -> Column:
    """All mentions of a text across its sentences, in order."""
    return F.flatten(F.transform(sentences(text),
                                 lambda s: let(tokens(s), lambda tk: mentions(tk, gaz))))


def comment_entities(comments: DataFrame, gaz: Gazetteer,
                     keep: tuple[str, ...] = ("id", "author", "text_clean")) -> DataFrame:
    """One row per mention of each comment; a comment with none keeps one row of nulls."""
    exploded = comments.select(*keep, F.explode_outer(comment_mentions(F.col("text_clean"), gaz))
                               .alias("_m"))
    return exploded.select(*keep, F.col("_m.entity_text").alias("entity_text"),
                           F.col("_m.entity_type").alias("entity_type"))


def entity_counts(mention_rows: DataFrame) -> DataFrame:
    """Mentions per case-sensitive text and type, nulls removed."""
    return (mention_rows.where(F.col("entity_text").isNotNull() & F.col("entity_type").isNotNull())
            .groupBy("entity_text", "entity_type").agg(F.count(F.lit(1)).alias("count")))


def entity_sentiment(scored_mentions: DataFrame) -> DataFrame:
    """Mentions per entity split by the label of the comment they occur in."""
    label = F.col("sentiment_result")
    return (scored_mentions.where(F.col("entity_text").isNotNull())
            .groupBy("entity_text", "entity_type")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.count_if(label == "pos").alias("positive_mentions"),
                 F.count_if(label == "neg").alias("negative_mentions")))


# -- gazetteers too large to inline -------------------------------------------------------
def phrase_table(phrases: DataFrame) -> DataFrame:
    """Phrases tokenised like text: ``key`` (tokens joined by spaces), ``n``, ``entity_type``.

    The first phrase of a key (by phrase) wins, as in :meth:`Gazetteer.from_table`.
    """
    tk = tokens(F.col("phrase"))
    keyed = phrases.select("phrase", "entity_type", F.array_join(tk, " ").alias("key"),
                           F.size(tk).alias("n")).where(F.col("n") > 0)
    return (keyed.groupBy("key", "n")
            .agg(F.min(F.struct("phrase", "entity_type")).alias("_p"))
            .select("key", "n", F.col("_p.entity_type").alias("entity_type")))


def joined_matches(sentence_rows: DataFrame, phrases: DataFrame) -> DataFrame:
    """Kept matches per sentence: ``id, sentence_pos, sel`` (start, length, text, type).

    Every token position and phrase length gives an n-gram that is joined to the
    phrase table; a sentence's matches (bounded by its own tokens) are then scanned
    left to right, keeping the longest at each free position.
    """
    table = phrase_table(phrases)
    longest = table.agg(F.max("n")).first()[0] or 0
    lengths = F.sequence(F.lit(1), F.lit(max(longest, 1)))
    grams = sentence_rows.select("id", "sentence_pos", let(tokens("sentence"), lambda tk: F.flatten(
        F.transform(tk, lambda t, i: F.transform(lengths, lambda n: F.struct(
            i.alias("s"), n.alias("l"), F.array_join(F.slice(tk, i + 1, n), " ").alias("key"),
            (i + n <= F.size(tk)).alias("fits")))))).alias("_g"))
    cands = (grams.select("id", "sentence_pos", F.explode("_g").alias("_c"))
             .where("_c.fits").select("id", "sentence_pos", "_c.s", "_c.l", "_c.key"))
    hits = cands.join(table, (cands["key"] == table["key"]) & (cands["l"] == table["n"])) \
        .select("id", "sentence_pos", "s", "l", cands["key"].alias("text"), "entity_type")
    per_sentence = hits.groupBy("id", "sentence_pos").agg(F.sort_array(F.collect_list(
        F.struct("s", F.negative("l").alias("neg_l"), "l", "text", "entity_type"))).alias("_m"))
    empty = F.array().cast(MATCH_TYPE)

    def take(acc, m):
        chosen = F.struct(m["s"].alias("s"), m["l"].alias("l"), m["text"].alias("text"),
                          m["entity_type"].alias("type"))
        return F.when(m["s"] >= acc["next"], F.struct(
            (m["s"] + m["l"]).alias("next"), F.concat(acc["sel"], F.array(chosen)).alias("sel"))
        ).otherwise(acc)
    start = F.struct(F.lit(0).alias("next"), empty.alias("sel"))
    return per_sentence.select("id", "sentence_pos",
                               F.aggregate("_m", start, take, lambda acc: acc["sel"]).alias("sel"))


def chunk_entities_joined(sentence_rows: DataFrame, phrases: DataFrame) -> DataFrame:
    """:func:`chunk_entities` for a phrase table too large to inline."""
    return (joined_matches(sentence_rows, phrases)
            .select("id", "sentence_pos", F.explode("sel").alias("_m"))
            .select("id", "sentence_pos", F.col("_m.s").alias("start_token"),
                    F.col("_m.text").alias("entity_text"), F.col("_m.type").alias("entity_type")))


def tag_entities_joined(sentence_rows: DataFrame, phrases: DataFrame) -> DataFrame:
    """:func:`tag_entities` for a phrase table too large to inline."""
    spans = joined_matches(sentence_rows, phrases).select(
        "id", "sentence_pos", F.explode("sel").alias("_m"))
    tagged = spans.select("id", "sentence_pos", F.posexplode(
        F.array_repeat(F.col("_m.type"), F.col("_m.l"))).alias("_j", "_type"), F.col("_m.s").alias("_s")) \
        .select("id", "sentence_pos", (F.col("_s") + F.col("_j")).alias("token_pos"),
                F.concat(F.when(F.col("_j") == 0, F.lit("B-")).otherwise(F.lit("I-")),
                         F.col("_type")).alias("_tag"))
    toks = sentence_rows.select("id", "sentence_pos",
                                F.posexplode(tokens("sentence")).alias("token_pos", "token"))
    return (toks.join(tagged, ["id", "sentence_pos", "token_pos"], "left")
            .select("id", "sentence_pos", "token_pos", "token",
                    F.coalesce(F.col("_tag"), F.lit("O")).alias("tag")))
