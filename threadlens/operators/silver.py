"""Bronze to Silver: valid ids, live comments, one row per id, cleaned text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import clean_html, extract_domain



# Content columns that settle copies tied on offset and load number, so a rerun
# keeps the same copy. Strings and numbers ascending with nulls last, then the
# copy with more replies.
TIE_BREAK_COLUMNS = ("by", "title", "url", "text_clean", "text", "time", "parent", "score",
                     "descendants")


def tie_breakers(columns) -> list:
    present = set(columns)
    out = [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS if c in present]
    if "_nkids" in present:
        out.append(F.col("_nkids").desc())
    elif "kids" in present:
        out.append(F.coalesce(F.size("kids"), F.lit(-1)).desc())
    return out


def latest_first(columns=()) -> list:
    """Newest copy first: greatest offset, then greatest load number."""
    return [F.col("_kafka_offset").desc(), F.col("_batch_id").desc(), *tie_breakers(columns)]


def earliest_first(columns=()) -> list:
    """Oldest copy first: lowest load number, then lowest offset."""
    return [F.col("_batch_id").asc(), F.col("_kafka_offset").asc(), *tie_breakers(columns)]


def valid_ids(df: DataFrame) -> DataFrame:
    """Drop rows without an id, which removes unparsable messages."""
    return df.where(F.col("id").isNotNull())


def live_comments(df: DataFrame) -> DataFrame:
    """Drop deleted or dead comments; a null flag counts as false."""
    return df.where(~F.coalesce(F.col("deleted"), F.lit(False))
                    & ~F.coalesce(F.col("dead"), F.lit(False)))


def dedup_by_id(df: DataFrame, order=None, key: str = "id") -> DataFrame:
    """One row per key: the first row under ``order`` (newest offset by default).

    ``row_number() == 1`` lets Spark run a partial group limit before the shuffle,
    so only one candidate per key and map task crosses the network.
    """
    window = Window.partitionBy(key).orderBy(*(order or latest_first(df.columns)))
    return (df.withColumn("_rank", F.row_number().over(window))
            .where(F.col("_rank") == 1).drop("_rank"))


def non_empty_text(df: DataFrame, column: str = "text_clean") -> DataFrame:
    """Drop rows whose cleaned text is empty."""
    return df.where(F.length(column) > 0)


def silver_stories(bronze: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One cleaned row per story id, with the link's domain.

    With ``keep_raw`` the kept copy's raw ``text``, ``type`` and ``kids`` ride along
    for the documented feature columns.
    """
    kept = dedup_by_id(valid_ids(bronze))
    extra = ["text", "type", "kids"] if keep_raw else []
    return kept.select(
        "id", F.col("by").alias("author"), "title", "url",
        extract_domain("url").alias("domain"), "score", "descendants",
        clean_html("text").alias("text_clean"), "timestamp", "_ingested_at", *extra)


def with_clean_text(rows: DataFrame) -> DataFrame:
    """Add ``text_clean`` and the reply count used to settle tied copies.

    Cleaning before the dedup window means the later non-empty filter reads a
    plain column: a filter above a projection would otherwise inline (and so
    repeat) the cleaning expression.
    """
    return rows.withColumns({"text_clean": clean_html("text"),
                             "_nkids": F.coalesce(F.size("kids"), F.lit(-1))})


def silver_comments(bronze: DataFrame, keep_raw: bool = False,
                    dedup_first: bool = False) -> DataFrame:
    """One cleaned, live, non-empty row per comment id.

    Flags are checked before the dedup, so a live copy outlives a later deleted
    copy; the empty-text check comes after it, so a newest copy that cleans to ''
    removes the id. ``dedup_first`` instead lets a later deletion win.
    """
    extra = ["text", "kids", "deleted", "dead"] if keep_raw else []
    keep = ["id", "by", "parent", "time", "timestamp", "_ingested_at", "_kafka_offset",
            "_batch_id", "text_clean", "_nkids", *extra]
    rows = valid_ids(bronze)
    if dedup_first:
        kept = live_comments(dedup_by_id(with_clean_text(rows).select(
            *dict.fromkeys(keep + ["deleted", "dead"]))))
    else:
        kept = dedup_by_id(with_clean_text(live_comments(rows)).select(*keep))
    return non_empty_text(kept).select(
        "id", F.col("by").alias("author"), "parent", "text_clean", "timestamp", "_ingested_at",
        *extra)


def first_live_copies(bronze: DataFrame) -> DataFrame:
    """Like :func:`silver_comments`, but the earliest live copy of each id wins."""
    rows = with_clean_text(live_comments(valid_ids(bronze)))
    kept = dedup_by_id(rows, order=earliest_first(rows.columns))
    return non_empty_text(kept).select(
        "id", F.col("by").alias("author"), "parent", "text_clean", "timestamp", "_ingested_at")


def upsert_comments(current: DataFrame, bronze_increment: DataFrame,
                    bronze_history: DataFrame) -> DataFrame:
    """Merge newer Bronze loads into a stored Silver comments table.

    Only ids touched by the increment are recomputed, from their full Bronze
    history (a newer live copy replaces, a newest copy that cleans to '' removes);
    every other id keeps its stored row. Running the same merge twice changes
    nothing, and merging in several steps equals merging once.
    """
    touched = valid_ids(bronze_increment).select("id").distinct()
    recomputed = silver_comments(bronze_history.join(touched, "id", "left_semi"))
    untouched = current.join(touched, "id", "left_anti")
    return untouched.unionByName(recomputed.select(*current.columns))
