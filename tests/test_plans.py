"""Physical plan checks for the flagship query and its sizing pass."""

from __future__ import annotations

import re

import pytest

from cadenza.operators.sessions import sessionize
from cadenza.plans import session_analyses


def _executed(df) -> str:
    """The plan adaptive execution finally ran (its initial plan is left out)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_sizing_shuffles_plays_once_by_user_and_chunk(spark, sf0001):
    plan = _executed(session_analyses.top_sessions(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A reused exchange repeats the original's description, plan id included.
    exchanges = re.findall(r"Exchange hashpartitioning\(_user_key#\d+, _user_null#\d+, _chunk#\d+L.*?plan_id=(\d+)", plan)
    assert len(set(exchanges)) == 1


@pytest.mark.parametrize("columns", [["*"], ["user_id", "session_id"]])
def test_sessionize_scans_and_shuffles_the_plays_once(spark, sf0001, columns):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _executed(sessionize(session_analyses.load_plays(spark, sf0001)).select(*columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
    # One shuffle of the plays and two of the summary: by user, and back to the plays' partitions.
    shuffles = re.findall(r"(?<!ReusedExchange )Exchange hashpartitioning\(([^)]*)\)[^\n]*plan_id=(\d+)", plan)
    assert len({number for _, number in shuffles}) == 3


def test_flagship_selects_plays_with_a_pushed_user_filter_and_a_broadcast(spark, sf0001):
    df = session_analyses.top_tracks_in_top_sessions(spark, sf0001)
    plan = _formatted(spark, df)
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert re.search(r"PushedFilters: \[[^\]]*In\(user_id", plan)
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "artist_id" not in schema and "track_id" not in schema


def test_sessionize_joins_back_without_reshuffling_the_plays(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _executed(session_analyses.sessionize_listens(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"hashpartitioning\(_user_key#\d+, _user_null#\d+, _chunk#\d+L, _gap", plan)
