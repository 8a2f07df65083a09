"""Prepare a training corpus from the ``documents`` of a source folder.

Five stages run one after the other, each over all that the one before it kept: drop texts
in no known language, keep one document of each near-duplicate group, remove passages that
occur earlier in the corpus, drop documents that hold benchmark questions, and mix the
sources to target weights. A stage takes (spark, docs, source_dir); its result is written
as Parquet and read back as the input of the next one.

Defined cases: an empty table stays empty; columns besides those of ``documents`` are kept;
rows with the same id or none are separate documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm import decontamination, language_id, mixing, simhash, suffix_dedup
from threadlens.llm.common import leaving_nothing, new_folder, remove_folder, store
from threadlens.operators.dictionaries import bounded_broadcast
from threadlens.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Least share of a text's n-grams that its language must know.
LEAST_KNOWN = 0.3


# Tells rows apart, whatever their ids.
ROW = "_row_key"


# Rows that may be sent to every executor: a number each (about 16 bytes), or the words taken of a document.
MOST_KEYS, MOST_RESULTS = 2_000_000, 500_000


# Whole texts are handed to Python workers in batches of about this size; a task holds several at once.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts going to Python in batches of at most ``BATCH_BYTES``.

    Results are computed after a stage returns, so the session keeps the setting. A smaller
    one stays as it is.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(BATCH_SETTING))
        if size > BATCH_BYTES:
            spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
        return stage(spark, docs, source_dir)
    return run_stage


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number of each row, which stays the same whenever they are read.

    For documents read from files it is made of the file's place among all files and the row's
    place in the file; others are numbered and stored.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
        files = placed.select("_file").distinct()
    except AnalysisException:
        return store(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    # One row per file.
    order = F.row_number().over(Window.orderBy("_file"))
    numbers = store(files.select("_file", order.cast("long").alias("_number")), "document-files")
    return (placed.join(bounded_broadcast(numbers), "_file")
            .withColumn(ROW, F.shiftleft("_number", 40) + F.col("_at")).drop("_file", "_at", "_number"))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose key is in ``dropped``; texts move only if these are very many."""
    return rows.join(bounded_broadcast(store(dropped.select(ROW), "dropped-rows"), MOST_KEYS), ROW, "left_anti")


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language of the corpus."""
    model = language_id.fit_language_filters(docs)
    names = {c: f"_own{k}" for k, c in enumerate(docs.columns)}
    named = language_id.identify_languages(docs.withColumnsRenamed(names), model, names["text"])
    return (named.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("known") >= LEAST_KNOWN))
            .select(*[F.col(own).alias(c) for c, own in names.items()]))


@in_small_batches
def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = with_row_keys(docs)
    members = store(simhash.near_duplicates(rows, ROW).select(ROW, "component_id")
                    .join(rows.select(ROW, "doc_id"), ROW), "near-duplicates")
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = (members.groupBy("component_id").agg(F.min(by_id)[ROW].alias("_first"), F.count(F.lit(1)).alias("_size"))
             .where("_size > 1"))
    others = members.join(first, "component_id").where(F.col(ROW) != F.col("_first"))
    return without_rows(rows, others).select(docs.columns)


@in_small_batches
def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; drop documents with nothing left."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    names = {c: f"_own{k}" for k, c in enumerate(others)}
    left = suffix_dedup.remove_repeats(docs.withColumnsRenamed(names), names["doc_id"], keep=list(names.values()),
                                       whole_characters=True)
    text = F.decode("kept", "UTF-8")
    return (left.select(*[F.col(own).alias(c) for c, own in names.items()], text.alias("text"),
                        F.length(text).cast("long").alias("n_chars"))
            .where(F.col("text").rlike(r"\S")).select(docs.columns))


@in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other numbers, names or units."""
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    rows = with_row_keys(docs)
    return without_rows(rows, decontamination.find_leaks(rows, benchmark, ROW).select(ROW).distinct()).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in the mix, with the words taken of each, its size and its source's target."""
    results = ["size", "source_size", "target", "taken"]
    # Made from the row's content, so that equal documents give an equal mix.
    rows = docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("source", "text").alias("content")))
    mix = (mixing.mix_sources(rows, ROW).where("taken > 0")
           .groupBy(ROW).agg(*[F.max(c).alias(c) for c in results]))
    mix = bounded_broadcast(store(mix, "taken-documents"), MOST_RESULTS)
    return rows.drop(*results).join(mix, ROW).drop(ROW)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` of ``source_dir``.

    Once a stage's result is written, its intermediate files and the result before are removed.
    """
    docs, last = spark.read.parquet(table_path(source_dir, "documents")), None
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        with leaving_nothing():
            result = store(stage(spark, docs, source_dir), name, folder)
        if last is not None:
            remove_folder(spark, last)
        docs, last = result, folder
    return docs
