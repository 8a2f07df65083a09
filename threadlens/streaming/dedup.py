"""Emit each key once from a stream: the first copy wins, across restarts.

Every micro-batch is handled by plain DataFrame operations (``foreachBatch``):

1. within the batch, each key's first copy by the given order is chosen with a
   ranking window (Spark limits each key to one candidate before the shuffle);
2. keys already emitted are removed with an anti-join against the keys seen before;
3. the batch's own keys and output rows are written as the partition of that
   micro-batch with dynamic overwrite, so a retried batch replaces its own rows.

Everything stays inside the JVM; no Python runs per key or per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampType

from threadlens.operators.silver import dedup_by_id
from threadlens.sources.tables import read_or_empty
from threadlens.streaming.runner import start

EPOCH = "_epoch"
# Rows of a micro-batch for one task, so that a large micro-batch takes more tasks, not larger ones.
ROWS_PER_TASK = 100_000


@contextmanager
def _spread(spark: SparkSession, rows: int) -> Iterator[None]:
    """Have shuffles planned inside deal ``rows`` rows to enough tasks."""
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(usual), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def _horizon_seconds(horizon: str) -> int:
    amount, unit = horizon.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * seconds)


class SeenKeys:
    """The keys that a stream has emitted, stored next to its checkpoint.

    Each micro-batch writes its keys to one of a fixed number of slots. Every
    ``merge_every`` micro-batches all keys still within the horizon are merged into one
    table, which takes the place of the last but one; expired keys are left out. So neither
    expired keys nor small files pile up. A micro-batch only ever replaces what no retry of it
    reads, hence it can be repeated at any point.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, key_type: DataType,
                 horizon: str | None = "48 hours", merge_every: int = 20):
        self.spark, self.path, self.key, self.merge_every = spark, path, key, merge_every
        self.horizon = _horizon_seconds(horizon) if horizon else None
        self.shape = StructType([StructField(key, key_type), StructField("_seen_at", TimestampType()),
                                 StructField(EPOCH, LongType())])

    def _read(self, name: str, slot: str) -> DataFrame:
        shape = StructType([*self.shape, StructField(slot, LongType())])
        return read_or_empty(self.spark, f"{self.path}/{name}", shape)

    def _write(self, rows: DataFrame, name: str, slot: str, number: int, epoch: int) -> None:
        (rows.select(self.key, "_seen_at", F.lit(epoch).cast("long").alias(EPOCH),
                     F.lit(number).cast("long").alias(slot))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(slot)
         .parquet(f"{self.path}/{name}"))

    def _since(self, merged_at: int, epoch: int) -> DataFrame:
        """Keys of the table merged at one micro-batch and of those from then until ``epoch``."""
        side = merged_at // self.merge_every % 2
        merged = self._read("merged", "_side").where((F.col("_side") == side) & (F.col(EPOCH) == merged_at))
        recent = self._read("recent", "_slot").where((F.col(EPOCH) >= merged_at) & (F.col(EPOCH) < epoch))
        return merged.select(self.key, "_seen_at").unionByName(recent.select(self.key, "_seen_at"))

    def before(self, epoch: int, latest) -> DataFrame:
        """Keys seen before a micro-batch and within the horizon of its ``latest`` event time."""
        merged_at = epoch - epoch % self.merge_every
        if epoch == merged_at and epoch > 0:
            earlier = self._within(self._since(epoch - self.merge_every, epoch), latest)
            self._write(earlier, "merged", "_side", epoch // self.merge_every % 2, epoch)
        return self._within(self._since(merged_at, epoch), latest).select(self.key)

    def _within(self, keys: DataFrame, latest) -> DataFrame:
        if self.horizon is None or latest is None:
            return keys
        return keys.where(F.col("_seen_at") >= F.lit(latest) - F.expr(f"INTERVAL {self.horizon} SECONDS"))

    def add(self, keys: DataFrame, epoch: int) -> None:
        """Remember a micro-batch's keys (``key, _seen_at``)."""
        self._write(keys, "recent", "_slot", epoch % (2 * self.merge_every), epoch)


def first_copy_sink(stream: DataFrame, key: str, order: Callable[[], list], event_time: str,
                    output_path: str, checkpoint: str, horizon: str | None = "48 hours",
                    finish: Callable[[DataFrame], DataFrame] | None = None,
                    once: bool = False, fmt: str = "parquet", processing_time: str | None = None,
                    merge_every: int = 20) -> StreamingQuery:
    """Start a stream that appends each key's first copy once to ``output_path``.

    ``finish`` shapes the emitted rows (it may also drop some, such as rows whose
    cleaned text is empty; their keys still count as seen). Copies that come later than
    ``horizon`` after the first count as new; without a horizon no key is ever forgotten.
    """
    seen = SeenKeys(stream.sparkSession, f"{checkpoint}/seen", key, stream.schema[key].dataType, horizon, merge_every)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        latest, rows_read = batch.agg(F.max(event_time), F.count(F.lit(1))).first()
        # Also for a batch without rows, as its turn may be to merge the keys.
        known = seen.before(epoch, latest)
        with _spread(batch.sparkSession, rows_read):
            fresh = dedup_by_id(batch, order=order(), key=key).join(known, key, "left_anti").persist()
        try:
            seen.add(fresh.select(key, F.col(event_time).alias("_seen_at")), epoch)
            rows = finish(fresh) if finish else fresh
            (rows.withColumn(EPOCH, F.lit(epoch)).write.format(fmt).mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).save(output_path))
        finally:
            fresh.unpersist()

    return start(stream.writeStream.foreachBatch(write_batch), checkpoint, once=once,
                 processing_time=processing_time)
