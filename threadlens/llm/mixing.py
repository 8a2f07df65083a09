"""Mix document sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words. Equal blocks of words are then
apportioned to sources, and within a source to its shards, by highest quotients
(votes / 1, votes / 3, votes / 5, ...). A shard lays its documents out in a seeded
order, starts over when it reaches the end, and takes its quota of blocks from
the start. All steps are DataFrame operations.

Defined cases: null and empty texts have size 0 and are never taken; a null source
is a source of its own, ordered last; rows with the same id are separate documents;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import WORD, store

KEY = "_source_key"


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    Sources in code-point order weigh ``weights``, repeating, and share the sum of all
    sizes. No target exceeds ``max_repeats`` times its source's size; what a capped
    source leaves is shared by the others by weight. With sources sorted by size over
    weight, the share per unit of weight is the largest of the values found by capping
    the first 0, 1, 2, ... of them.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("_fill", "_position").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    position = F.row_number().over(in_order) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sources
            .withColumn("_position", position)
            .withColumn("_weight", F.element_at(cycle, (F.col("_position") % len(weights) + 1).cast("int")))
            .withColumn("_cap", max_repeats * F.col("source_size").cast("double"))
            .withColumn("_fill", F.col("_cap") / F.col("_weight"))
            .withColumn("_left", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("_cap").over(by_fill), F.lit(0.0)))
            .withColumn("_open", F.sum("_weight").over(everything)
                        - F.coalesce(F.sum("_weight").over(by_fill), F.lit(0.0)))
            .withColumn("_unit", F.max(F.col("_left") / F.col("_open")).over(everything))
            .withColumn("target", F.least("_cap", F.col("_unit") * F.col("_weight")))
            .drop("_position", "_weight", "_cap", "_fill", "_left", "_open", "_unit"))


def apportion(votes: DataFrame, key: str, vote: str, seats: str, within: list[str]) -> DataFrame:
    """Give each ``key`` its whole number of ``quota`` seats by highest quotients.

    ``seats`` is the number to share among the rows that agree on ``within``. For n rows,
    the result lies between the shares of ``seats`` - n/2 and of ``seats`` + n/2, so only
    about four quotients a row have to be ranked, however many seats there are.
    """
    group = Window.partitionBy(*within)
    share = lambda n: F.coalesce(F.try_divide(F.col(vote) * n, F.col("_votes")), F.lit(0.0))
    bounds = (votes
              .withColumn("_votes", F.sum(vote).over(group).cast("double"))
              .withColumn("_half", F.count(F.lit(1)).over(group) / 2)
              .withColumn("_sure", F.greatest(
                  F.lit(0), F.floor(share(F.col(seats) - F.col("_half")) - 0.5)).cast("long"))
              .withColumn("_most", F.greatest(
                  F.col("_sure"), F.ceil(share(F.col(seats) + F.col("_half")) + 0.5)).cast("long"))
              .withColumn("_open", F.col(seats) - F.sum("_sure").over(group)))
    best = Window.partitionBy(*within).orderBy(F.col("_quotient").desc(), key)
    seat = F.explode(F.sequence(F.col("_sure"), F.col("_most"))).alias("_seat")
    won = (bounds.where(F.col(vote) > 0)
           .select(*within, key, vote, "_open", seat)
           .withColumn("_quotient", F.col(vote) / (2 * F.col("_seat") + 1))
           .withColumn("_rank", F.row_number().over(best))
           .where(F.col("_rank") <= F.col("_open"))
           .groupBy(*within, key).agg(F.count(F.lit(1)).alias("_won")))
    return (bounds.join(won, [*within, key], "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_votes", "_half", "_sure", "_most", "_open", "_won"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3),
                max_repeats: int = 3, block_words: int = 16, shard_words: int = 200_000,
                seed: int = 17) -> DataFrame:
    """How many words of each document a mix by source weights takes.

    Returns ``id_col``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    asked of the source) and ``taken`` (words taken, repeats counted). A source takes its
    target to within ``block_words`` a shard, or in full if that is all it may give, and no document is taken more than
    ``max_repeats`` times. Equal input and ``seed`` give an equal mix.
    """
    sized = store(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"),
        word_count(text_col).alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias(KEY)),
        "document-sizes")

    sources = source_targets(
        sized.groupBy(KEY).agg(F.first("source").alias("source"), F.sum("size").alias("source_size")),
        weights, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    # Stored, the sources have a known size: Spark broadcasts them if they are few and else
    # joins them by key, splitting hot ones.
    sources = store(apportion(sources.withColumn("_all", F.lit(0)).withColumn("_blocks", blocks),
                              KEY, "target", "_blocks", ["_all"])
                    .select(KEY, "source_size", "target", F.col("quota").alias("_source_quota")), "source-quotas")

    order = F.xxhash64(F.lit(seed), "_id")
    placed = (sized.join(sources, KEY)
              .withColumn("_order", order)
              .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "_id"),
                                           F.ceil((F.col("source_size") + 1) / shard_words)))
              # By shard, so that the largest source is spread over many tasks.
              .repartition(KEY, "_shard"))
    shards = apportion(
        placed.groupBy(KEY, "_shard").agg(
            F.sum("size").alias("_shard_size"), F.first("_source_quota").alias("_source_quota"),
            F.first(F.col("target") >= max_repeats * F.col("source_size")).alias("_capped")),
        "_shard", "_shard_size", "_source_quota", [KEY])
    most = max_repeats * F.col("_shard_size")
    shards = shards.select(KEY, "_shard", "_shard_size", F.when(F.col("_capped"), most).otherwise(
        F.least(F.col("quota") * block_words, most)).alias("_words"))

    laid_out = (Window.partitionBy(KEY, "_shard").orderBy("_order", "_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passes = F.coalesce(F.floor(F.try_divide(F.col("_words"), F.col("_shard_size"))), F.lit(0))
    rest = F.col("_words") - passes * F.col("_shard_size")
    of_rest = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_end") - F.col("size"))))
    return (placed.withColumn("_end", F.sum("size").over(laid_out))
            .join(shards, [KEY, "_shard"])
            .select(F.col("_id").alias(id_col), "source", "size", "source_size", "target",
                    (passes * F.col("size") + of_rest).cast("long").alias("taken")))
