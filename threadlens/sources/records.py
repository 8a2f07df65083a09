"""Publishing items as topic records, each once, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.sources.tables import read_or_empty

RECORD = "key binary, value binary"


def published_records(spark: SparkSession, target: str, topic: str, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """All records of a topic: ``key, value``.

    ``target`` is the folder that holds a record folder per topic or, with ``fmt="kafka"``, the
    bootstrap servers. A topic without records is empty.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", target).option("subscribe", topic)
        return reader.options(**(options or {})).load().select("key", "value")
    return read_or_empty(spark, f"{target.rstrip('/')}/{topic}", StructType.fromDDL(RECORD), fmt)


def publish(records: DataFrame, target: str, topics: tuple[str, ...], fmt: str = "parquet",
            options: dict | None = None) -> None:
    """Write ``topic, key, value`` records to their topics, leaving out keys published before.

    Keys are compared with all that the topics hold, so running again after a failure
    publishes what is still missing and repeats nothing. Only the key column of earlier
    records is read. Keys must be distinct within ``records``.
    """
    spark = records.sparkSession
    for topic in topics:
        # Read anew for each topic: a key must not appear in two of them.
        known = [published_records(spark, target, other, fmt, options).select("key") for other in topics]
        fresh = records.where(F.col("topic") == topic)
        for keys in known:
            fresh = fresh.join(keys, "key", "left_anti")
        if fmt == "kafka":
            (fresh.select("topic", "key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", target).options(**(options or {})).save())
        else:
            fresh.select("key", "value").write.format(fmt).mode("append").save(f"{target.rstrip('/')}/{topic}")
