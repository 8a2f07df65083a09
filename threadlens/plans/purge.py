"""Honour deletions: erase what withdrawn comments said from every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.sentiment import comments_sentiment
from threadlens.operators.silver import silver_comments
from threadlens.plans.lake import Lake
from threadlens.plans.upsert import RANGE, replace_ranges, with_range
from threadlens.sources.tables import stored_step, table_scan
from threadlens.streaming.runner import path_exists


def withdrawn_comments(bronze: DataFrame) -> DataFrame:
    """``id, bronze_rows, erased_rows`` of every comment whose newest copy is deleted.

    The newest copy has the greatest offset, then the greatest load; among copies still tied,
    one that is deleted is enough. ``erased_rows`` counts the rows that name an author or
    hold a text.
    """
    newest = F.max(F.struct("_kafka_offset", "_batch_id", F.coalesce("deleted", F.lit(False)).alias("deleted")))
    wrote = F.col("by").isNotNull() | F.col("text").isNotNull()
    return (bronze.where(F.col("id").isNotNull()).groupBy("id")
            .agg(newest.alias("_newest"), F.count(F.lit(1)).alias("bronze_rows"), F.count_if(wrote).alias("erased_rows"))
            .where("_newest.deleted").drop("_newest"))


def _table(lake: Lake, layer: str, name: str, build) -> str:
    """The path of a table by id range, which is built only if it doesn't exist yet.

    A table built anew from the sources would bring back what was erased.
    """
    path = lake.path(layer, name)
    if not path_exists(lake.spark, f"{path}/_SUCCESS"):
        with_range(build()).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            RANGE).parquet(path)
    return path


def _rewrite(lake: Lake, path: str, touched: DataFrame, change) -> None:
    """Replace the id ranges of ``touched`` ids by what ``change`` makes of their rows."""
    table = table_scan(lake.spark, path)
    ranges = with_range(touched.select("id")).select(RANGE).distinct()
    replace_ranges(lake.spark, path, change(table.join(ranges, RANGE, "left_semi")), ranges,
                   lake.scratch("purge"))


def purge_deleted_comments(lake: Lake) -> DataFrame:
    """Erase author and text of withdrawn comments from Bronze, and their rows from Silver and Gold.

    Only id ranges that hold something to erase are written again. If a run stops midway,
    the next one finds the same comments, as their deletions stay in Bronze, and goes on.
    Returns one row per withdrawn comment: ``id, bronze_rows, erased_rows, was_silver``.
    """
    spark = lake.spark
    bronze = _table(lake, "bronze", "comments", lambda: lake.source("bronze_comments"))
    silver = _table(lake, "silver", "comments", lambda: silver_comments(table_scan(spark, bronze)))
    scored = _table(lake, "gold", "comments_sentiment", lambda: comments_sentiment(
        table_scan(spark, silver), lake.polarity()))

    known = table_scan(spark, silver).select("id", F.lit(True).alias("was_silver"))
    report = stored_step(
        withdrawn_comments(table_scan(spark, bronze)).join(known, "id", "left")
        .select("id", "bronze_rows", "erased_rows", F.coalesce("was_silver", F.lit(False)).alias("was_silver")),
        "withdrawn-comments")
    ids = report.select("id")

    def without_words(rows: DataFrame) -> DataFrame:
        marked = rows.join(ids.withColumn("_withdrawn", F.lit(True)), "id", "left")
        kept = lambda column: F.when(F.col("_withdrawn").isNull(), F.col(column)).alias(column)
        return marked.select(*[kept(c) if c in ("by", "text") else F.col(c) for c in rows.columns])

    # Gold first: a run that stops midway still finds in Silver what is left to remove.
    for path in (scored, silver):
        held = table_scan(spark, path).join(ids, "id", "left_semi")
        _rewrite(lake, path, stored_step(held.select("id"), "held-comments"), lambda rows: rows.join(ids, "id", "left_anti"))
    _rewrite(lake, bronze, report.where("erased_rows > 0"), without_words)
    return report
