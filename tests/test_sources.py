"""Table sources: read-or-empty, time travel on the append-only Bronze, load history."""

from __future__ import annotations

import os
import tempfile

import pytest

from threadlens.schemas import GOLD_SCHEMAS
from threadlens.sources import tables
from threadlens.plans.lake import Lake


def test_missing_table_reads_as_empty_with_its_schema(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "not_written")
    df = tables.read_or_empty(spark, missing, GOLD_SCHEMAS["sentiment_by_domain"])
    assert df.count() == 0 and df.schema == GOLD_SCHEMAS["sentiment_by_domain"]


def test_written_table_reads_back_and_broken_one_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("a.com", 5, 3, 1, 60.0)], GOLD_SCHEMAS["sentiment_by_domain"])
    tables.table_overwrite(rows, f"{folder}/ok")
    assert tables.read_or_empty(spark, f"{folder}/ok", GOLD_SCHEMAS["sentiment_by_domain"]).count() == 1
    # Made-up corrupt file: not Parquet at all.
    os.makedirs(f"{folder}/broken")
    with open(f"{folder}/broken/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        tables.read_or_empty(spark, f"{folder}/broken", GOLD_SCHEMAS["sentiment_by_domain"]).collect()


def test_time_travel_laws(spark, sf001):
    bronze = Lake.open(spark, sf001).source("bronze_comments")
    loads = sorted(r[0] for r in bronze.select("_batch_id").distinct().collect())
    assert tables.read_as_of(bronze, loads[0] - 1).count() == 0
    assert tables.read_as_of(bronze, loads[-1]).count() == bronze.count()
    small, large = tables.read_as_of(bronze, loads[len(loads) // 3]), \
        tables.read_as_of(bronze, loads[2 * len(loads) // 3])
    assert small.exceptAll(large).count() == 0
    history = tables.ingest_history(bronze)
    assert history.agg({"num_rows": "sum"}).first()[0] == bronze.count()
    assert history.count() == len(loads)
