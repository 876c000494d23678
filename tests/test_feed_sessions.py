"""Complete sessions from the feed: equal to one batch computation, however the feed lands and wherever the job stops."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest

from cadenza.plans import feed_analyses
from cadenza.sources.tables import read_table
from cadenza.streaming.feed import FEED_SCHEMA
from cadenza.streaming.sessions import start_session_job
from tests.support import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_equals_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(feed_analyses.stream_feed_sessions_state(spark, folder), duck(folder), feed_analyses.STREAM_FEED_SESSIONS_STATE_SQL)


def _land(spark, feed, folder, parts):
    """One file per part, each later than the one before."""
    rows = sorted(feed.collect(), key=lambda r: (r.arrived_at, r.feed_partition, r.feed_offset))
    for i in range(parts):
        part = rows[i * len(rows) // parts : (i + 1) * len(rows) // parts]
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        (name,) = [x for x in os.listdir(f"{folder}/part-{i:03d}") if x.endswith(".parquet")]
        os.makedirs(f"{folder}/landing", exist_ok=True)
        os.link(f"{folder}/part-{i:03d}/{name}", f"{folder}/landing/{i:03d}.parquet")
        os.utime(f"{folder}/landing/{i:03d}.parquet", (1e9 + i, 1e9 + i))
    return f"{folder}/landing"


def test_batches_and_stops_change_nothing(spark, odd, scratch_dir):
    landing = _land(spark, read_table(spark, odd, "listen_feed"), scratch_dir, 9)
    stops = 0
    for _ in range(3):
        query = start_session_job(spark, landing, f"{scratch_dir}/sessions")
        while query.isActive and not any(p["numInputRows"] for p in query.recentProgress):
            time.sleep(0.02)
        stops += query.isActive
        query.stop()
    assert stops  # at least one run was cut off after its first batch
    start_session_job(spark, landing, f"{scratch_dir}/sessions", files_per_batch=2).awaitTermination()
    assert_same(spark.read.parquet(f"{scratch_dir}/sessions"), duck(odd), feed_analyses.STREAM_FEED_SESSIONS_STATE_SQL)


def test_a_session_is_complete_at_the_very_second(spark, scratch_dir):
    start = datetime(2024, 1, 1, 12, 0, 0, 700_000)
    record = lambda i, user, played, arrived: (f"p{i}", 0, i, arrived, user, played, None, None, None, "t")
    seconds = lambda n: timedelta(seconds=n)
    ends = start.replace(microsecond=0) + timedelta(days=1, seconds=1201)
    rows = [
        record(0, "a", start - seconds(1200), start),
        record(1, "a", start, start),
        record(1, "a", start, start + seconds(9)),  # delivered again
        record(2, "b", start + seconds(1), start + seconds(2)),
        record(3, "c", start - timedelta(days=1, seconds=1), start + seconds(2)),  # too late to count
        record(4, None, None, ends - timedelta(microseconds=1)),
    ]
    for name, last in (("before", []), ("after", [record(5, None, None, ends)])):
        landing = _land(spark, spark.createDataFrame(rows + last, FEED_SCHEMA), f"{scratch_dir}/{name}", 3)
        start_session_job(spark, landing, f"{scratch_dir}/{name}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/before/out").isEmpty()
    assert rows_of_spark(spark.read.parquet(f"{scratch_dir}/after/out")) == [("a", (start - seconds(1200)).isoformat(), start.isoformat(), 2)]
