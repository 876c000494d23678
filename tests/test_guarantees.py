"""Promises that hold at the edges: times before 1970, the exact day limit, old files, broken runs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cadenza.operators.graphs import connected_components, pagerank
from cadenza.operators.sessions import session_sizes, sessionize, with_play_time
from cadenza.plans.ingest import ingest_increment
from cadenza.streaming import store
from cadenza.streaming.feed import FEED_SCHEMA, is_late


def test_sessions_on_both_sides_of_1970(spark):
    times = ["1969-12-31T20:00:00Z", "1969-12-31T22:00:00Z", None, "1970-01-01T00:00:01Z", "1969-12-31T23:59:59Z", "2009-01-01T00:00:00Z", "junk"]
    plays = with_play_time(spark.createDataFrame([("u", t, f"t{i}") for i, t in enumerate(times)], "user_id string, timestamp string, track_name string"))
    got = {r.track_name: r.session_id for r in sessionize(plays).collect()}
    assert got == {"t0": 3, "t1": 4, "t2": 2, "t3": 5, "t4": 5, "t5": 6, "t6": 2}
    assert {(r.session_id, r.track_count) for r in session_sizes(plays).collect()} == {(2, 2), (3, 1), (4, 1), (5, 2), (6, 1)}


@pytest.mark.parametrize(("micros", "late"), [(0, False), (1, True), (500_000, True), (1_000_000, True), (-1, False)])
def test_a_play_is_late_after_exactly_a_day(spark, micros, late):
    played = datetime(2010, 1, 1, 12)
    row = [(played, played + timedelta(days=1, microseconds=micros))]
    df = spark.createDataFrame(row, "played_at timestamp, first_arrived_at timestamp")
    assert df.select(is_late()).first()[0] is late


def test_old_files_are_ingested_too(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = [os.path.join(landing, name) for name in ("new.tsv", "old.tsv")]
    for path in paths:
        with open(path, "w") as out:
            out.write("user_1\t2009-01-01T00:00:00Z\ta\tA\tt\tT\n")
        ingested = os.path.join(scratch_dir, "staged")
        if path.endswith("old.tsv"):
            month_ago = os.path.getmtime(paths[0]) - 30 * 86400
            os.utime(path, (month_ago, month_ago))
        ingest_increment(spark, landing, ingested, os.path.join(scratch_dir, "checkpoint"))
    assert spark.read.parquet(ingested).count() == 2


def test_long_paths_are_one_component_and_unfinished_ranks_raise(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(160)] + [(500, 501)], "a long, b long")
    vertices = spark.range(161).union(spark.range(500, 503)).withColumnRenamed("id", "v")
    labels = connected_components(edges, vertices)
    assert {(r.label, r.n) for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()} == {(0, 161), (500, 2), (502, 1)}
    with pytest.raises(RuntimeError):
        pagerank(edges.select(F.col("a").cast("string").alias("src"), F.col("b").cast("string").alias("dst"), F.lit(1.0).alias("weight")), max_iter=2)


def _deliveries(spark, uids):
    at = datetime(2010, 1, 1)
    rows = [{"play_uid": u, "feed_partition": 0, "feed_offset": i, "arrived_at": at, "user_id": "u", "played_at": at} for i, u in enumerate(uids)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FEED_SCHEMA) for r in rows], FEED_SCHEMA)


def test_a_store_update_that_broke_off_is_finished_by_its_repeat(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    store.upsert_batch(path, _deliveries(spark, [f"p{i}" for i in range(60)]), 0)
    second = _deliveries(spark, [f"p{i}" for i in range(50, 70)])
    store.upsert_batch(path, second, 1)
    # As if the run had broken off after it removed a bucket: the repeat must bring it back.
    bucket = next(x for x in sorted(os.listdir(path)) if x.startswith("bucket="))
    for name in os.listdir(os.path.join(path, bucket)):
        os.remove(os.path.join(path, bucket, name))
    touched = {r.bucket for r in store.deliveries_by_play(second).select("bucket").distinct().collect()}
    store.upsert_batch(path, second, 1)
    assert int(bucket.split("=")[1]) in touched
    assert store.read_store(spark, path).count() == 70


def test_an_unreadable_store_stops_the_batch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as out:
        out.write("not a table")  # a damaged file made for this test
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        store.upsert_batch(path, _deliveries(spark, ["a"]), 0)
