"""The corpus operators applied to the tables of a source folder.

Each function takes (spark, source_dir), where ``source_dir`` holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import (
    decontamination, language_id, language_model, licenses, main_text, mixing, neighbours, search,
    simhash, suffix_dedup, toxicity, warc)
from threadlens.llm.common import id_bucket, new_folder
from threadlens.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 and so on, takes from each document."""
    return (mixing.mix_sources(_table(spark, source_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = _table(spark, source_dir, "documents")
    model = language_id.fit_language_filters(docs.where(id_bucket("doc_id") != 1))
    return (language_id.identify_languages(docs, model, keep=["doc_id"])
            .select("doc_id", (id_bucket("doc_id") == 1).alias("held_out"), "lang_pred", "score",
                    "known"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from learning."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs.where(id_bucket("doc_id") != 1),
                                  _table(spark, source_dir, "labels"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (id_bucket("doc_id") == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, four bits."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as its record reads back from the archives that this job writes."""
    folder = new_folder(spark, "archives")
    warc.write_archives(_table(spark, source_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return warc.read_archives(spark, folder, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark questions found in documents, verbatim or with other numbers, names and units."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"),
                                      _table(spark, source_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, footers and other side parts."""
    pages = _table(spark, source_dir, "pages")
    return (main_text.extract_main_text(pages, main_text.fit_labeller(pages))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_log_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely the words of every document are, each given its neighbours on both sides."""
    return language_model.pseudo_likelihoods(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred earlier."""
    left = suffix_dedup.remove_repeats(_table(spark, source_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the places of the
    three plainest names; ``labels`` has those of all notices, ``score`` the best match.
    """
    found = licenses.license_spans(_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] == "base")
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return found.withColumn("_base", base).select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.start").alias("first_word"), F.array_max("_base.start").alias("last_word"),
        labels(F.col("_base")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.match"), F.lit(0.0)).alias("score"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
