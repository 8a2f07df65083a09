"""Physical plans: JVM-only operators, no pair-forming joins, pushdown and top-k."""

from __future__ import annotations

import inspect

import pytest

from threadlens.operators import sentiment, silver
from threadlens.plans import layers, queries
from threadlens.plans.lake import Lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
              if fn.__module__ == queries.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_stays_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_JOINS), plan


def test_flagship_prunes_pushes_and_takes_top_k(spark, sf001):
    lake = Lake.open(spark, sf001)
    df = sentiment.sentiment_by_domain(layers.gold_comments_sentiment(lake),
                                       layers.silver_stories(lake))
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "IsNotNull(parent)" in plan and "IsNotNull(domain)" in plan
    assert "ReadSchema: struct<parent:bigint,sentiment_result:string>" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    df = silver.silver_comments(Lake.open(spark, sf001).source("bronze_comments"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("regexp_replace") == 2      # cleaning is evaluated once
