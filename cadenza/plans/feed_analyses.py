"""Named analyses of the play feed: the streaming job's outputs and batch audits of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, top_k, top_k_per_group
from cadenza.functions.time import day_of, epoch_seconds
from cadenza.operators.rankings import item_counts, top_items
from cadenza.operators.sessions import SessionSpec, plays_in_sessions, session_bounds
from cadenza.sources.tables import read_table, table_path
from cadenza.streaming.feed import FeedStore, read_output, run_feed_job
from cadenza.streaming.sessions import start_session_job
from cadenza.streaming.store import read_store, run_store_job
from cadenza.workspace import run_folder

FEED_SPEC = SessionSpec(time="played_at", gap_minutes=20)

# Reference SQL shares the earliest-delivery rule.
_DEDUPED = """deduped AS (
  SELECT play_uid, user_id, played_at AT TIME ZONE 'UTC' AS played_at, artist_id, artist_name, track_id, track_name,
         arrived_at AT TIME ZONE 'UTC' AS first_arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY play_uid ORDER BY arrived_at, feed_partition, feed_offset) AS rn
        FROM listen_feed) WHERE rn = 1
), timely AS (
  SELECT * FROM deduped WHERE played_at IS NOT NULL
    AND epoch_us(first_arrived_at) - epoch_us(played_at) <= 86400000000
)"""


def feed_job(spark: SparkSession, folder: str) -> FeedStore:
    """Run the streaming feed job over the folder's feed into a fresh store and return it."""
    store = FeedStore(run_folder(spark, "feed"))
    run_feed_job(spark, table_path(folder, "listen_feed"), store, files_per_batch=None)
    return store


STREAM_FEED_INGEST_SQL = "SELECT DISTINCT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at, played_at AT TIME ZONE 'UTC' AS played_at) FROM listen_feed"


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The feed appended once per (feed_partition, feed_offset), all ten columns."""
    return read_output(spark, feed_job(spark, folder), "positions")


STREAM_FEED_DEDUPE_SQL = "WITH " + _DEDUPED + " SELECT * FROM deduped"


def stream_feed_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per play_uid from its earliest delivery, with first_arrived_at."""
    return read_output(spark, feed_job(spark, folder), "plays")


STREAM_LATE_PLAYS_SQL = (
    "WITH "
    + _DEDUPED
    + """
SELECT play_uid, user_id, played_at, first_arrived_at,
       CAST(floor((epoch_us(first_arrived_at) - epoch_us(played_at)) / 1000000) AS BIGINT) AS delay_s
FROM deduped WHERE played_at IS NOT NULL AND epoch_us(first_arrived_at) - epoch_us(played_at) > 86400000000"""
)


def stream_late_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays that reached the feed more than a day after they happened (the side output)."""
    return read_output(spark, feed_job(spark, folder), "late")


STREAM_HOURLY_TRACK_COUNTS_SQL = (
    "WITH "
    + _DEDUPED
    + """
SELECT date_trunc('hour', played_at) AS window_start, track_name, count(*) AS plays
FROM timely WHERE track_name IS NOT NULL GROUP BY 1, 2"""
)


def stream_hourly_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per title per UTC hour of play time, plays over a day late left out."""
    hourly = read_output(spark, feed_job(spark, folder), "hourly")
    return hourly.groupBy("window_start", "track_name").agg(F.sum("plays").cast("long").alias("plays"))


STREAM_ACTIVE_LISTENERS_SQL = (
    "WITH "
    + _DEDUPED
    + """
SELECT date_trunc('hour', played_at) AS window_start, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM timely WHERE user_id IS NOT NULL GROUP BY 1"""
)


def stream_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners and plays per UTC hour of play time."""
    active = read_output(spark, feed_job(spark, folder), "active")
    return active.groupBy("window_start").agg(
        F.countDistinct("user_id").alias("listeners"), F.sum("plays").cast("long").alias("plays")
    )


STREAM_SLIDING_TOP_TRACKS_SQL = (
    "WITH "
    + _DEDUPED
    + """, q AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, played_at) AS q, track_name FROM timely WHERE track_name IS NOT NULL
), w AS (
  SELECT q - k * INTERVAL 15 MINUTE AS window_start, track_name, count(*) AS plays
  FROM q, (VALUES (0), (1), (2), (3)) AS t(k) GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, track_name, plays
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, track_name) AS rank FROM w)
WHERE rank <= 3"""
)


def stream_sliding_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 titles of every one-hour window sliding by 15 minutes.

    The job keeps counts per quarter-hour; a window is the sum of its four quarters, so each
    play is counted once per window without being copied four times.
    """
    quarters = read_output(spark, feed_job(spark, folder), "quarters")
    per_quarter = quarters.groupBy("quarter_start", "track_name").agg(F.sum("plays").alias("plays"))
    shifted = per_quarter.select(
        F.explode(F.array(*[F.col("quarter_start") - F.expr(f"INTERVAL {15 * k} MINUTES") for k in range(4)])).alias(
            "window_start"
        ),
        "track_name",
        "plays",
    )
    windows = shifted.groupBy("window_start", "track_name").agg(F.sum("plays").cast("long").alias("plays"))
    ranked = top_k_per_group(windows, ["window_start"], [desc("plays"), asc("track_name")], 3)
    return ranked.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("rank").cast("int"),
        "track_name",
        "plays",
    )


_FEED_SESSIONS = (
    _DEDUPED
    + """, keyed AS (
  SELECT *, CAST(floor(epoch_us(played_at) / 1000000) AS BIGINT) AS sec FROM deduped
  WHERE user_id IS NOT NULL AND played_at IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) <= 1200 THEN 0 ELSE 1 END AS opens FROM keyed
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
), sessions AS (
  SELECT user_id, sid, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays
  FROM numbered GROUP BY 1, 2
)"""
)

STREAM_SESSION_WINDOWS_SQL = "WITH " + _FEED_SESSIONS + " SELECT user_id, session_start, session_end, plays FROM sessions"


def _feed_plays(spark: SparkSession, folder: str) -> DataFrame:
    plays = read_output(spark, feed_job(spark, folder), "plays")
    return plays.where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull())


def stream_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions (20-minute gap, whole seconds) over the deduplicated feed, late plays included.

    The stream keeps each play once; sessions are then cut over the stored plays, so a play that
    arrives days late still joins (or bridges) the sessions it belongs to.
    """
    plays = _feed_plays(spark, folder).select("user_id", "played_at", "play_uid")
    bounds = session_bounds(plays, FEED_SPEC)
    return bounds.select(
        "user_id",
        F.col("first_time").alias("session_start"),
        F.col("last_time").alias("session_end"),
        F.col("track_count").alias("plays"),
    )


STREAM_FEED_SESSIONS_STATE_SQL = """WITH clock AS (SELECT max(arrived_at) AS latest FROM listen_feed),
plays AS (
  SELECT DISTINCT play_uid, user_id, played_at, CAST(floor(epoch_us(played_at) / 1000000) AS BIGINT) AS sec FROM listen_feed
  WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(played_at) <= 86400000000
), starts AS (
  SELECT *, sec - lag(sec, 1, -100000000000) OVER (PARTITION BY user_id ORDER BY sec) > 1200 AS opens FROM plays
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY sec RANGE UNBOUNDED PRECEDING) AS n FROM starts
)
SELECT user_id, min(played_at) AT TIME ZONE 'UTC' AS session_start, max(played_at) AT TIME ZONE 'UTC' AS session_end, count(*) AS plays
FROM numbered GROUP BY user_id, n
HAVING epoch_us((SELECT latest FROM clock)) >= (max(sec) + 86400 + 1201) * 1000000"""


def stream_feed_sessions_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the live feed that are complete by its end, each emitted once by a stateful stream."""
    target = run_folder(spark, "complete_sessions")
    start_session_job(spark, table_path(folder, "listen_feed"), target, files_per_batch=None).awaitTermination()
    return spark.read.parquet(target)


STREAM_TOP_TRACKS_IN_TOP_SESSIONS_SQL = (
    "WITH "
    + _FEED_SESSIONS
    + """, top AS (SELECT * FROM sessions ORDER BY plays DESC, user_id, session_start LIMIT 50)
SELECT n.track_name, count(*) AS "count" FROM numbered n JOIN top t ON n.user_id = t.user_id AND n.sid = t.sid
GROUP BY 1 ORDER BY "count" DESC, track_name NULLS LAST LIMIT 10"""
)


def stream_top_tracks_in_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 titles within the 50 largest feed sessions (ties: user_id, session_start)."""
    plays = _feed_plays(spark, folder).select("user_id", "played_at", "play_uid", "track_name")
    bounds = session_bounds(plays, FEED_SPEC)
    chosen = top_k(bounds, [desc("track_count"), asc("user_id"), asc("first_time")], 50)
    selected = plays_in_sessions(plays, chosen.select("user_id", "session_id", "first_sec", "last_sec"), FEED_SPEC)
    return top_items(item_counts(selected, ["track_name"]), ["track_name"], 10)


def feed_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of first arrival: exact count and approximate p50 / p90 / p99 of delay seconds."""
    plays = read_output(spark, feed_job(spark, folder), "plays").where(F.col("played_at").isNotNull())
    delay = (F.unix_micros("first_arrived_at") - F.unix_micros("played_at")) / F.lit(1e6)
    with_delay = plays.select(day_of(epoch_seconds("first_arrived_at")).alias("day"), delay.alias("delay_s"))
    pct = F.percentile_approx("delay_s", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), 10000)
    out = with_delay.groupBy("day").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return out.select("day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


FEED_OFFSET_AUDIT_SQL = """WITH d AS (SELECT DISTINCT feed_partition, feed_offset FROM listen_feed),
runs AS (
  SELECT feed_partition, count(*) AS starts FROM d
  WHERE NOT EXISTS (SELECT 1 FROM d e WHERE e.feed_partition = d.feed_partition AND e.feed_offset = d.feed_offset - 1)
  GROUP BY 1
), base AS (
  SELECT feed_partition, min(feed_offset) AS min_offset, max(feed_offset) AS max_offset,
         count(DISTINCT feed_offset) AS distinct_offsets, count(*) - count(DISTINCT feed_offset) AS replayed
  FROM listen_feed GROUP BY 1
), uo AS (SELECT DISTINCT feed_partition, play_uid, feed_offset FROM listen_feed),
red AS (
  SELECT feed_partition, count(*) - count(DISTINCT play_uid) AS redelivered FROM uo GROUP BY 1
)
SELECT b.feed_partition, b.min_offset, b.max_offset, b.distinct_offsets, r.starts - 1 AS gaps, b.replayed,
       coalesce(x.redelivered, 0) AS redelivered
FROM base b JOIN runs r USING (feed_partition) LEFT JOIN red x USING (feed_partition)"""


def feed_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed partition: offset range, distinct offsets, gaps, replayed and redelivered records.

    Gaps come from run starts (offsets whose predecessor is missing), found by an anti-join of
    the distinct offsets with themselves shifted by one; no per-partition sort is needed.
    """
    feed = read_table(spark, folder, "listen_feed")
    offsets = feed.select("feed_partition", "feed_offset").distinct()
    shifted = offsets.select("feed_partition", (F.col("feed_offset") + 1).alias("feed_offset"))
    starts = offsets.join(shifted, ["feed_partition", "feed_offset"], "left_anti").groupBy("feed_partition").agg(
        F.count(F.lit(1)).alias("starts")
    )
    base = feed.groupBy("feed_partition").agg(
        F.min("feed_offset").alias("min_offset"),
        F.max("feed_offset").alias("max_offset"),
        F.countDistinct("feed_offset").alias("distinct_offsets"),
        F.count(F.lit(1)).alias("rows"),
    )
    uid_offsets = feed.select("feed_partition", "play_uid", "feed_offset").distinct()
    redelivered = uid_offsets.groupBy("feed_partition").agg(
        (F.count(F.lit(1)) - F.countDistinct("play_uid")).alias("redelivered")
    )
    return base.join(starts, "feed_partition").join(redelivered, "feed_partition", "left").select(
        "feed_partition",
        "min_offset",
        "max_offset",
        "distinct_offsets",
        (F.col("starts") - 1).cast("long").alias("gaps"),
        (F.col("rows") - F.col("distinct_offsets")).alias("replayed"),
        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
    )


MERGE_FEED_INTO_STORE_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY play_uid ORDER BY arrived_at DESC, feed_partition DESC, feed_offset DESC) AS rn
  FROM listen_feed
), counts AS (
  SELECT play_uid, count(*) AS deliveries FROM (SELECT DISTINCT play_uid, feed_partition, feed_offset FROM listen_feed)
  GROUP BY 1
)
SELECT r.play_uid, r.user_id, r.played_at AT TIME ZONE 'UTC' AS played_at, r.artist_id, r.artist_name, r.track_id,
       r.track_name, r.arrived_at AT TIME ZONE 'UTC' AS last_arrived_at, c.deliveries
FROM ranked r JOIN counts c USING (play_uid) WHERE r.rn = 1"""


def merge_feed_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a play store keyed by play_uid (latest delivery, delivery count)."""
    root = run_folder(spark, "play_store")
    run_store_job(spark, table_path(folder, "listen_feed"), f"{root}/store", f"{root}/_checkpoint", files_per_batch=None)
    return read_store(spark, f"{root}/store")
