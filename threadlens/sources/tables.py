"""Batch reads and writes of layer tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from threadlens.session import shared_dir


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """Batch read of any layer; object-store settings come from the session."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace a whole table with ``df``."""
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read a table, or an empty frame with ``schema`` when it has not been written yet.

    Only a missing path reads as empty; any other failure is raised.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def sql_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose frames to ``spark.sql`` under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_as_of(bronze: DataFrame, version: int) -> DataFrame:
    """Bronze as it stood after load ``version``.

    Bronze is append-only and every row carries its load number, so an earlier
    state is a predicate that the scan can push down (or prune, when the table is
    partitioned by ``_batch_id``).
    """
    return bronze.where(F.col("_batch_id") <= F.lit(version))


def ingest_history(bronze: DataFrame) -> DataFrame:
    """One row per load: its number, time, operation and row count."""
    return (bronze.groupBy(F.col("_batch_id").alias("version"))
            .agg(F.max("_ingested_at").alias("timestamp"), F.count(F.lit(1)).alias("num_rows"))
            .select("version", "timestamp", F.lit("WRITE").alias("operation"), "num_rows"))


def layer_counts(**tables: DataFrame) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("_one"))
             for name, df in tables.items()]
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return unioned.groupBy("table_name").agg(F.count("_one").alias("num_rows"))


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then depend on files that outlive a lost executor, not on a long lineage.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
