"""Session construction and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times, adaptive execution with skew
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "threadlens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream state and stored layer tables all live below it, so that
    any executor can read what another wrote and a lost executor loses nothing.
    When no checkpoint folder is configured, a folder below the session's
    warehouse directory (where Spark also stores managed tables) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_threadlens_checkpoints")
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when none is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return shared_dir(spark)
