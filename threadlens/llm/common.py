"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import shared_dir

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


# What removes the files made since each open ``leaving_nothing`` began.
_open_runs: list[list[Callable[[], None]]] = []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made through :func:`new_folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def when_done(remove: Callable[[], None]) -> None:
    """Have ``remove`` called at the end of the enclosing ``leaving_nothing``, if there is one."""
    if _open_runs:
        _open_runs[-1].append(remove)


@contextmanager
def leaving_nothing() -> Iterator[None]:
    """Remove all intermediate files that operators make inside, once their results are written."""
    _open_runs.append([])
    try:
        yield
    finally:
        for remove in _open_runs.pop():
            remove()


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name, never used before, that driver and executors can all reach."""
    folder = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    when_done(lambda: remove_folder(spark, folder))
    return folder


def store(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read files that survive a lost executor, and don't repeat the work.
    """
    spark = df.sparkSession
    path = folder or new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column | str, buckets: int = 3) -> Column:
    """``crc32`` of the id written as text, modulo ``buckets``: a stable split of documents."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % buckets
