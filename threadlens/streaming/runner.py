"""Starting streaming queries and checking what they left behind."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, once: bool = False,
          processing_time: str | None = None, state_partitions: int | None = None
          ) -> StreamingQuery:
    """Start a query with its own checkpoint.

    ``once`` processes everything available now and stops (a scheduled run);
    otherwise it runs continuously, every ``processing_time`` if given.
    ``state_partitions`` sets how many partitions the query's state (and its
    shuffles) use; a checkpoint keeps the number of its first run. By default it
    is the cluster's parallelism.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    spark = SparkSession.getActiveSession()
    if spark is None:
        return writer.start()
    n = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _on_storage(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, jvm_path = _on_storage(spark, path)
    return files.exists(jvm_path)


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and isn't empty."""
    files, jvm_path = _on_storage(spark, path)
    return files.exists(jvm_path) and len(files.listStatus(jvm_path)) > 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder that a stream can watch before anything is written to it."""
    files, jvm_path = _on_storage(spark, path)
    files.mkdirs(jvm_path)
