"""The feed jobs: reference SQL, restarts over a feed landing in several files, idempotent upserts."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.plans import feed_analyses
from cadenza.sources.tables import read_table
from cadenza.streaming.feed import FEED_SCHEMA, FeedStore, earliest_deliveries, process_batch, read_output, start_feed_job
from cadenza.streaming import buckets
from cadenza.streaming.buckets import finish_replacement, replace_buckets
from cadenza.streaming.store import deliveries_by_play, merge_deliveries, read_store, run_store_job, upsert_batch
from tests.support import assert_same, duck, rows_of_spark

FEED_QUERIES = [
    "stream_feed_ingest",
    "stream_feed_dedupe",
    "stream_late_plays",
    "stream_hourly_track_counts",
    "stream_active_listeners",
    "stream_sliding_top_tracks",
    "stream_session_windows",
    "stream_top_tracks_in_top_sessions",
    "feed_offset_audit",
    "merge_feed_into_store",
]


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_feed_matches_reference_sql(spark, odd, name):
    df = getattr(feed_analyses, name)(spark, odd)
    ordered = name == "stream_top_tracks_in_top_sessions"
    assert_same(df, duck(odd), getattr(feed_analyses, name.upper() + "_SQL"), ordered=ordered)


def _land_in_parts(spark, folder, target, parts):
    """Split the feed by arrival into ``parts`` files, as a feed landing over time would."""
    feed = read_table(spark, folder, "listen_feed")
    ranked = feed.withColumn("part", F.ntile(parts).over(_arrival()))
    for p in range(1, parts + 1):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(target, f"part-{p:03d}"))
    return [os.path.join(target, f"part-{p:03d}") for p in range(1, parts + 1)]


def _arrival():
    return Window.orderBy("arrived_at", "feed_partition", "feed_offset")


def test_feed_job_survives_stops_and_reruns(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    parts = _land_in_parts(spark, odd, os.path.join(scratch_dir, "parts"), 4)
    store = FeedStore(os.path.join(scratch_dir, "store"))
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i == 1:
            start_feed_job(spark, landing, store).stop()
        q = start_feed_job(spark, landing, store)
        q.awaitTermination()
        start_feed_job(spark, landing, store).awaitTermination()
    con = duck(odd)
    assert_same(read_output(spark, store, "plays"), con, feed_analyses.STREAM_FEED_DEDUPE_SQL)
    assert_same(read_output(spark, store, "positions"), con, feed_analyses.STREAM_FEED_INGEST_SQL)


def test_earliest_delivery_counts_whatever_the_order(spark, scratch_dir):
    at = lambda day, hour: datetime(2024, 1, day, hour)
    rows = [("p", 0, 5, at(2, 14), "u", at(1, 13), None, "a", None, "t"), ("p", 1, 9, at(2, 12), "u", at(1, 13), None, "a", None, "t")]
    store = FeedStore(os.path.join(scratch_dir, "overtaken"))
    for i, row in enumerate(rows):  # the later delivery is processed first
        process_batch(store, spark.createDataFrame([row], FEED_SCHEMA), i)
    process_batch(store, spark.createDataFrame(rows[1:], FEED_SCHEMA), 2)
    (play,) = read_output(spark, store, "plays").collect()
    assert play.first_arrived_at == at(2, 12)
    assert read_output(spark, store, "positions").count() == 2
    assert read_output(spark, store, "late").isEmpty()
    assert [r.plays for r in read_output(spark, store, "hourly").collect()] == [1]


def test_upsert_is_idempotent(spark, odd, scratch_dir):
    feed = read_table(spark, odd, "listen_feed")
    first, second = feed.where(F.col("feed_offset") % 2 == 0), feed.where(F.col("feed_offset") % 2 == 1)
    path = os.path.join(scratch_dir, "store")
    upsert_batch(path, first, 0)
    upsert_batch(path, second, 1)
    once = rows_of_spark(read_store(spark, path))
    upsert_batch(path, second, 1)
    upsert_batch(path, first, 2)
    upsert_batch(path, first, 0)
    assert sorted(rows_of_spark(read_store(spark, path)), key=str) == sorted(once, key=str)
    assert_same(read_store(spark, path), duck(odd), feed_analyses.MERGE_FEED_INTO_STORE_SQL)


def test_a_new_checkpoint_repeats_the_feed_without_harm(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land_in_parts(spark, odd, landing, 3)
    for run in ("first", "again"):
        run_store_job(spark, f"{landing}/*", f"{scratch_dir}/plays", f"{scratch_dir}/{run}")
        assert_same(read_store(spark, f"{scratch_dir}/plays"), duck(odd), feed_analyses.MERGE_FEED_INTO_STORE_SQL)


def test_a_stop_while_buckets_are_replaced_loses_nothing(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/table"
    rows = lambda first, n: spark.range(first, first + n).withColumn("bucket", (F.col("id") % 4).cast("int"))
    replace_buckets(rows(0, 8), table, 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(buckets, "finish_replacement", lambda *_: None)
        replace_buckets(rows(100, 2), table, 1)
    shutil.rmtree(f"{table}/bucket=1")  # cut off after the old files went
    finish_replacement(spark, table)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [2, 3, 6, 7, 100, 101]


@pytest.mark.parametrize("name", ["merge_feed_into_store", "stream_feed_sessions_state", "stream_feed_ingest", "stream_hourly_track_counts", "stream_late_plays"])
def test_small_files_share_a_batch(spark, odd, scratch_dir, monkeypatch, name):
    _land_in_parts(spark, odd, f"{scratch_dir}/parts", 5)
    os.makedirs(f"{scratch_dir}/listen_feed.parquet")
    for file in glob.glob(f"{scratch_dir}/parts/*/*.parquet"):
        os.link(file, f"{scratch_dir}/listen_feed.parquet/{os.path.basename(file)}")
    monkeypatch.setattr(feed_analyses, "run_folder", lambda *_: f"{scratch_dir}/run")
    assert_same(getattr(feed_analyses, name)(spark, scratch_dir), duck(odd), getattr(feed_analyses, name.upper() + "_SQL"))
    offsets = glob.glob(f"{scratch_dir}/run*/**/sources/0/[0-9]*", recursive=True)
    assert len(offsets) == 1  # the source has given out all files at once


def test_merge_of_summaries_is_order_free(spark, odd):
    feed = read_table(spark, odd, "listen_feed")
    a, b = deliveries_by_play(feed.where(F.col("feed_partition") < 4)), deliveries_by_play(feed)
    ab = merge_deliveries(a, b)
    ba = merge_deliveries(b, a)
    assert sorted(map(str, ab.collect())) == sorted(map(str, ba.collect()))


def test_delay_percentiles_rank_error(spark, odd):
    rows = feed_analyses.feed_delay_percentiles(spark, odd).collect()
    con = duck(odd)
    delays = {}
    for day, d in con.execute(
        "WITH " + feed_analyses._DEDUPED + " SELECT CAST(first_arrived_at AS DATE), "
        "(epoch_us(first_arrived_at) - epoch_us(played_at)) / 1e6 FROM deduped WHERE played_at IS NOT NULL"
    ).fetchall():
        delays.setdefault(day, []).append(d)
    assert {r.day for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.day])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(v - x) < 1e-6 for x in values)
            lo = sum(1 for x in values if x < v - 1e-6)
            hi = sum(1 for x in values if x <= v + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_late_plays_carry_only_what_they_report(spark, sf0001):
    plan = feed_analyses.stream_late_plays(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("FileScan parquet [")[1].split("]")[0]
    assert "played_at" in read and "track_name" not in read


def test_deliveries_are_sorted_once_to_find_the_earliest(spark, sf0001):
    found = earliest_deliveries(read_table(spark, sf0001, "listen_feed"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
