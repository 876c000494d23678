"""Named session analyses over a folder of staged tables.

Each function takes a SparkSession and the folder that holds ``listens.parquet`` (and the other
tables) and returns a lazy DataFrame with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, top_k, top_k_per_group
from cadenza.functions.time import month_start
from cadenza.operators.rankings import top_items_in_top_sessions, top_sessions as _top_sessions
from cadenza.operators.sessions import (
    SessionSpec,
    plays_in_sessions,
    session_bounds,
    session_totals_by_gap,
    sessionize,
    with_play_time,
)
from cadenza.plans.sql_common import sessionized, top_items_in_top_sessions as top_in_top_sql
from cadenza.sources.tables import PLAYS_COLUMNS, read_table

DEFAULT_SPEC = SessionSpec()
LONG_GAP_SPEC = SessionSpec(gap_minutes=720)

# Reference SQL for the analyses below.
SESSIONIZE_LISTENS_SQL = (
    "WITH "
    + sessionized(20)
    + """
SELECT user_id, "timestamp", artist_id, artist_name, track_id, track_name, play_time, session_id
FROM sessionized"""
)

SESSION_SIZES_SQL = "WITH " + sessionized(20) + "\nSELECT user_id, session_id, track_count FROM sizes"

TOP_SESSIONS_SQL = (
    "WITH "
    + sessionized(20)
    + """
SELECT user_id, session_id, track_count FROM sizes
ORDER BY track_count DESC, user_id NULLS LAST, session_id LIMIT 50"""
)

TOP_TRACKS_IN_TOP_SESSIONS_SQL = top_in_top_sql(20, ["track_name"])
TOP_TRACKS_IN_TOP_SESSIONS_LONG_GAP_SQL = top_in_top_sql(720, ["track_name"])
TOP_ARTISTS_IN_TOP_SESSIONS_SQL = top_in_top_sql(20, ["artist_name"])
TOP_TRACK_IDENTITIES_IN_TOP_SESSIONS_SQL = top_in_top_sql(20, ["artist_name", "track_name"])


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play log with ``play_time`` parsed from its text."""
    return with_play_time(read_table(spark, folder, "listens"))


def load_titles(spark: SparkSession, folder: str, *others: str) -> DataFrame:
    """The play log with only the user, the time, the title and ``others``."""
    return load_plays(spark, folder).select("user_id", "play_time", "timestamp", "track_name", *others)


def sessionize_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with its ``play_time`` and ``session_id`` (20-minute gap)."""
    plays = load_plays(spark, folder)
    return sessionize(plays, DEFAULT_SPEC).select(*PLAYS_COLUMNS, "play_time", "session_id")


def session_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per (user_id, session_id), the NULL user and untimed sessions included."""
    plays = load_plays(spark, folder).select("user_id", "play_time", "timestamp", "track_name")
    return session_bounds(plays, DEFAULT_SPEC).select("user_id", "session_id", "track_count")


def top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 largest sessions by plays, ties by user_id (NULL last) then session_id."""
    plays = load_plays(spark, folder).select("user_id", "play_time", "timestamp", "track_name")
    return _top_sessions(session_bounds(plays, DEFAULT_SPEC)).select("user_id", "session_id", "track_count")


def _top_in_top(spark: SparkSession, folder: str, items: list[str], spec: SessionSpec) -> DataFrame:
    plays = load_plays(spark, folder).select("user_id", "play_time", "timestamp", *items)
    return top_items_in_top_sessions(plays, items, spec)


def top_tracks_in_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 titles played most within the 50 largest sessions (20-minute gap)."""
    return _top_in_top(spark, folder, ["track_name"], DEFAULT_SPEC)


def top_tracks_in_top_sessions_long_gap(spark: SparkSession, folder: str) -> DataFrame:
    """As the flagship, with sessions split only at gaps above 12 hours."""
    return _top_in_top(spark, folder, ["track_name"], LONG_GAP_SPEC)


def top_artists_in_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 artist names played most within the 50 largest sessions."""
    return _top_in_top(spark, folder, ["artist_name"], DEFAULT_SPEC)


def top_track_identities_in_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 (artist_name, track_name) pairs played most within the 50 largest sessions."""
    return _top_in_top(spark, folder, ["artist_name", "track_name"], DEFAULT_SPEC)


def _sizing_plays(spark: SparkSession, folder: str) -> DataFrame:
    return load_plays(spark, folder).select("user_id", "play_time", "timestamp", "artist_name", "track_name")


LONGEST_SESSION_PER_USER_SQL = (
    "WITH "
    + sessionized(20)
    + """
SELECT user_id, session_id, track_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY track_count DESC, session_id) AS rn FROM sizes
) WHERE rn = 1"""
)


def longest_session_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's largest session (ties: smallest session_id), the NULL user included.

    One aggregate keeps the best (size, -id) pair per user, so no window holds a user's sessions.
    """
    bounds = session_bounds(_sizing_plays(spark, folder), DEFAULT_SPEC)
    best = F.max(F.struct(F.col("track_count"), (-F.col("session_id")).alias("neg_id"))).alias("best")
    return bounds.groupBy("user_id").agg(best).select(
        "user_id", (-F.col("best.neg_id")).alias("session_id"), F.col("best.track_count").alias("track_count")
    )


SESSION_SIZE_HISTOGRAM_SQL = (
    "WITH " + sessionized(20) + "\nSELECT track_count, count(*) AS n_sessions FROM sizes GROUP BY track_count"
)


def session_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions have each number of plays."""
    bounds = session_bounds(_sizing_plays(spark, folder), DEFAULT_SPEC)
    return bounds.groupBy("track_count").agg(F.count(F.lit(1)).alias("n_sessions"))


SWEEP_GAPS = [5, 10, 20, 30, 60, 720]

SESSION_GAP_SWEEP_SQL = " UNION ALL ".join(
    f"""(WITH {sessionized(g)}
SELECT CAST({g} AS INTEGER) AS gap_minutes, count(*) AS n_sessions, max(track_count) AS largest,
       sum(track_count) / count(*) AS mean_size FROM sizes)"""
    for g in SWEEP_GAPS
)


def session_gap_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Number, largest and mean size of sessions for gaps of 5 to 720 minutes, from one sort."""
    totals = session_totals_by_gap(_sizing_plays(spark, folder), SWEEP_GAPS, DEFAULT_SPEC)
    return totals.select("gap_minutes", "n_sessions", "largest", (F.col("plays") / F.col("n_sessions")).alias("mean_size"))


TOP_SESSIONS_BY_DURATION_SQL = (
    "WITH "
    + sessionized(20)
    + """
SELECT user_id, session_id, max(sec) - min(sec) AS duration_s, count(*) AS plays
FROM sessionized GROUP BY user_id, session_id HAVING min(sec) IS NOT NULL
ORDER BY duration_s DESC, plays DESC, user_id NULLS LAST, session_id LIMIT 50"""
)


def top_sessions_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 timed sessions that last longest (whole seconds), then most plays, user, id."""
    bounds = session_bounds(_sizing_plays(spark, folder), DEFAULT_SPEC).where(F.col("first_sec").isNotNull())
    timed = bounds.select(
        "user_id",
        "session_id",
        (F.col("last_sec") - F.col("first_sec")).alias("duration_s"),
        F.col("track_count").alias("plays"),
    )
    return top_k(timed, [desc("duration_s"), desc("plays"), asc("user_id"), asc("session_id")], 50)


APPROX_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_session_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper percentiles of session size (rank error at most 0.0001 n).

    ``percentile_approx`` keeps a mergeable summary per partition, so the sizes never meet in
    one place; every returned value is a size that occurs.
    """
    bounds = session_bounds(_sizing_plays(spark, folder), DEFAULT_SPEC)
    qs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    agg = bounds.agg(F.percentile_approx("track_count", qs, 10000).alias("v"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("track_count")))).select(
        F.col("quantile").cast("double"), F.col("track_count").cast("long")
    )


MONTHLY_TOP_TRACKS_IN_TOP_SESSIONS_SQL = (
    "WITH "
    + sessionized(20)
    + """, timed_sizes AS (
  SELECT user_id, session_id, count(*) AS track_count, min(play_time) AS started
  FROM sessionized WHERE user_id IS NOT NULL GROUP BY user_id, session_id HAVING min(play_time) IS NOT NULL
), ranked AS (
  SELECT *, CAST(date_trunc('month', started) AS DATE) AS month,
         row_number() OVER (PARTITION BY date_trunc('month', started)
                            ORDER BY track_count DESC, user_id, session_id) AS rn
  FROM timed_sizes
), counts AS (
  SELECT r.month, s.track_name, count(*) AS "count"
  FROM sessionized s JOIN ranked r ON s.user_id = r.user_id AND s.session_id = r.session_id
  WHERE r.rn <= 50 GROUP BY r.month, s.track_name
)
SELECT month, CAST(rank AS INTEGER) AS rank, track_name, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY "count" DESC, track_name NULLS LAST) AS rank
  FROM counts) WHERE rank <= 10"""
)


def monthly_top_tracks(plays: DataFrame) -> DataFrame:
    """Per UTC month of a session's first play: the 10 titles played most in its 50 largest sessions.

    The per-month top 50 is cut in hash slices first, so a busy month never sorts all its
    sessions in one task. The chosen sessions (at most 50 per month) select their plays by
    time bounds in a broadcast join.
    """
    bounds = session_bounds(plays, DEFAULT_SPEC).where(
        F.col("user_id").isNotNull() & F.col("first_sec").isNotNull()
    )
    with_month = bounds.withColumn("month", month_start("first_sec"))
    chosen = top_k_per_group(
        with_month,
        ["month"],
        [desc("track_count"), asc("user_id"), asc("session_id")],
        50,
        split_by=["user_id", "session_id"],
        splits=64,
    ).select("user_id", "session_id", "first_sec", "last_sec", "month")
    selected = plays_in_sessions(plays.select("user_id", "play_time", "track_name"), chosen, DEFAULT_SPEC)
    counts = selected.groupBy("month", "track_name").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["month"], [desc("count"), asc("track_name")], 10)
    return ranked.select("month", F.col("rank").cast("int"), "track_name", "count")


def monthly_top_tracks_in_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking of ``monthly_top_tracks`` over the play log."""
    return monthly_top_tracks(_sizing_plays(spark, folder))


LISTENER_DEMOGRAPHIC_SESSIONS_SQL = (
    "WITH "
    + sessionized(20)
    + """, people AS (
  SELECT DISTINCT user_id, lower(gender) AS gender, age FROM listeners
), s AS (
  SELECT z.track_count, p.gender,
         CASE WHEN p.age BETWEEN 10 AND 99 THEN CAST(floor(p.age / 10) * 10 AS INTEGER) END AS age_band
  FROM sizes z LEFT JOIN people p ON z.user_id = p.user_id WHERE z.user_id IS NOT NULL
)
SELECT gender, age_band, count(*) AS sessions, avg(track_count) AS mean_size, max(track_count) AS largest
FROM s GROUP BY gender, age_band"""
)


def listener_demographic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, mean and largest session size by listener gender and age decade (10-99)."""
    bounds = session_bounds(_sizing_plays(spark, folder), DEFAULT_SPEC).where(F.col("user_id").isNotNull())
    people = (
        read_table(spark, folder, "listeners")
        .select("user_id", F.lower("gender").alias("gender"), "age")
        .dropDuplicates(["user_id"])
    )
    band = F.when(F.col("age").between(10, 99), (F.floor(F.col("age") / 10) * 10).cast("int"))
    joined = bounds.join(people, "user_id", "left").withColumn("age_band", band)
    return joined.groupBy("gender", "age_band").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("track_count").alias("mean_size"),
        F.max("track_count").alias("largest"),
    )
