"""The lake: source tables in, Silver and Gold tables out, each built once per run.

A :class:`Lake` reads Bronze, topic records and dictionaries from a folder of
Parquet tables (``<source>/<name>.parquet``) and stores every table it derives
below a root in the session's shared checkpoint folder. A derived table is
written once, then read back by every report that needs it, so a chain such as
Bronze -> Silver -> labelled comments -> domain report never recomputes a layer
and each stage's lineage is cut at the stored table.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import dictionaries as dicts
from threadlens.session import shared_dir
from threadlens.sources.tables import table_overwrite, table_path, table_scan


ROOT_SETTING = "spark.threadlens.root"


def _digest(source_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(source_dir.rstrip("/")).encode()).hexdigest()[:12]


def source_mark(spark: SparkSession, source_dir: str) -> tuple:
    """Time, size and number of files of every source table, to tell whether one has changed."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return ()
    marks = []
    for table in files.listStatus(folder):
        held = files.getContentSummary(table.getPath())
        marks.append((table.getPath().getName(), table.getModificationTime(), held.getLength(), held.getFileCount()))
    return tuple(sorted(marks))


class Lake:
    """Source folder plus the stored layers derived from it."""

    _open: dict = {}

    BRONZE = ("bronze_stories", "bronze_comments")

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 fmt: str = "parquet", bronze_paths: dict[str, list[str]] | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        if root is None:
            root = f"{shared_dir(spark)}/threadlens/{_digest(self.source_dir)}"
        self.root = root.rstrip("/")
        self.fmt = fmt
        # Bronze may span several locations, e.g. landed loads plus a streamed tail.
        self.bronze_paths = {name: [table_path(self.source_dir, name)] for name in self.BRONZE}
        self.bronze_paths.update(bronze_paths or {})
        self._built: set[str] = set()
        self._memo: dict = {}
        self._mark: tuple | None = None

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> "Lake":
        """The lake of ``source_dir`` for this application, created on first use.

        Once a source table has changed, stored layers are built anew when next read.

        With the setting ``spark.threadlens.root`` tables and stream checkpoints live in that
        shared folder, and streams of a later application resume there. Without it each
        application starts afresh in its own checkpoint folder.
        """
        durable = spark.conf.get(ROOT_SETTING, None)
        key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), durable)
        lake = cls._open.get(key)
        if lake is None or lake.spark is not spark:
            root = f"{durable.rstrip('/')}/{_digest(source_dir)}" if durable else None
            lake = cls._open[key] = cls(spark, source_dir, root)
        mark = source_mark(spark, source_dir)
        if mark != lake._mark:
            lake.refresh()
            lake._mark = mark
        return lake

    def refresh(self) -> None:
        """Forget stored layers so the next read rebuilds them from the sources."""
        self._built.clear()
        self._memo.clear()

    # -- storage ---------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        if name in self.bronze_paths:
            from threadlens.schemas import BRONZE_COMMENTS, BRONZE_STORIES
            schema = BRONZE_STORIES if name == "bronze_stories" else BRONZE_COMMENTS
            parts = [table_scan(self.spark, p).select(*[F.col(f.name).cast(f.dataType)
                                                        for f in schema.fields])
                     for p in self.bronze_paths[name]]
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return out
        return table_scan(self.spark, table_path(self.source_dir, name))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def scratch(self, name: str) -> str:
        """A fresh folder for one run of a stream or an iterative job."""
        return f"{self.root}/runs/{name}-{uuid.uuid4().hex[:10]}"

    def stored(self, layer: str, name: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None) -> DataFrame:
        """Build, overwrite and read back a layer table, once per lake."""
        path = self.path(layer, name)
        if path not in self._built:
            table_overwrite(build(), path, self.fmt, partition_by)
            self._built.add(path)
        return table_scan(self.spark, path, self.fmt)

    def forget(self, layer: str, name: str) -> "Lake":
        """Have a stored table written anew when it is next asked for."""
        self._built.discard(self.path(layer, name))
        return self

    def rebuilt(self, layer: str, name: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
        """Like :meth:`stored`, but written anew on every call."""
        return self.forget(layer, name).stored(layer, name, build, partition_by)

    def memo(self, key: str, build: Callable):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -- dictionaries ------------------------------------------------------------
    # Each dictionary is inlined when it passes the size check; otherwise the
    # table itself is returned and batch operators join to it instead.
    def _inline_or_table(self, key: str, name: str, load: Callable):
        def build():
            try:
                return load(self.source(name))
            except dicts.DictionaryTooLarge:
                return self.source(name)
        return self.memo(key, build)

    def polarity(self) -> dict[str, int] | DataFrame:
        return self._inline_or_table("polarity", "sentiment_words", dicts.lexicon)

    def stop_words(self) -> list[str] | DataFrame:
        return self._inline_or_table("stop_words", "stop_words", dicts.word_set)

    def lemmas(self) -> dict[str, str] | DataFrame:
        return self._inline_or_table("lemmas", "lemma_forms", dicts.lemma_map)
