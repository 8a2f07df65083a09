"""Streaming sources: topic records and append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.schemas import MESSAGE


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def _glob_escape(name: str) -> str:
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in name)


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a folder, or one file, as they appear.

    A file stream watches a folder; a single file is watched through a pattern on
    its folder that matches only that file.
    """
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        path = f"{parent}/{_glob_escape(name[:-1])}[{_glob_escape(name[-1])}]"
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def topic_stream(spark: SparkSession, source: str, topic: str, fmt: str = "kafka",
                 options: dict | None = None) -> DataFrame:
    """Read a topic from its earliest offset.

    With ``fmt="kafka"``, ``source`` is the bootstrap server list (the Kafka
    connector must be on the classpath). Any other format reads landed topic
    records with the same columns as a file stream at ``source``.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    return file_stream(spark, source, MESSAGE, fmt=fmt)


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Stream an append-only table; every new file is read once."""
    return file_stream(spark, path, schema, fmt=fmt)
