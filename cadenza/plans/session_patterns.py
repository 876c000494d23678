"""What happens inside sessions: summaries, openers, repeats, transitions and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, top_k
from cadenza.functions.time import epoch_seconds
from cadenza.operators.cooccurrence import basket_items, frequent_itemsets, top_pairs
from cadenza.operators.graphs import pagerank
from cadenza.operators.sequences import chunk_of, with_next
from cadenza.operators.sessions import session_bounds, sessionize
from cadenza.operators.title_sequences import frequent_sequences
from cadenza.plans.session_analyses import DEFAULT_SPEC, load_plays, load_titles
from cadenza.plans.sql_common import sessionized
from cadenza.sources.tables import write_parquet
from cadenza.workspace import run_folder

SESSION_SUMMARIES_SQL = (
    "WITH "
    + sessionized(20)
    + """
SELECT user_id, session_id, min(play_time) AS started_at, max(play_time) AS ended_at, count(*) AS plays,
       count(DISTINCT track_name) AS distinct_tracks, count(DISTINCT artist_name) AS distinct_artists,
       max(sec) - min(sec) AS duration_s
FROM sessionized GROUP BY user_id, session_id"""
)


def summarize_sessions(sessionized_plays: DataFrame) -> DataFrame:
    """One row per (user_id, session_id): bounds, plays, distinct titles and artists, duration."""
    sec = epoch_seconds("play_time")
    return sessionized_plays.groupBy("user_id", "session_id").agg(
        F.min("play_time").alias("started_at"),
        F.max("play_time").alias("ended_at"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("track_name").alias("distinct_tracks"),
        F.countDistinct("artist_name").alias("distinct_artists"),
        (F.max(sec) - F.min(sec)).alias("duration_s"),
    )


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sessions table (one summary row per session) and return it read back."""
    plays = load_titles(spark, folder, "artist_name")
    summary = summarize_sessions(sessionize(plays, DEFAULT_SPEC))
    path = run_folder(spark, "sessions")
    write_parquet(summary, path)
    return spark.read.parquet(path)


USER_LISTENING_SUMMARY_SQL = (
    "WITH "
    + sessionized(20)
    + """
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT track_name) AS distinct_tracks, count(DISTINCT artist_name) AS distinct_artists,
       min(play_time) AS first_play, max(play_time) AS last_play
FROM sessionized GROUP BY user_id"""
)


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: plays, sessions, distinct titles and artists, first and last play time.

    Session counts come from the session bounds (one row per session); the other totals are
    one grouped pass over the plays. The two per-user tables meet in a NULL-safe join.
    """
    plays = load_plays(spark, folder).select("user_id", "play_time", "timestamp", "artist_name", "track_name")
    totals = plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("track_name").alias("distinct_tracks"),
        F.countDistinct("artist_name").alias("distinct_artists"),
        F.min("play_time").alias("first_play"),
        F.max("play_time").alias("last_play"),
    )
    sessions = (
        session_bounds(plays, DEFAULT_SPEC)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .withColumnRenamed("user_id", "s_user")
    )
    joined = totals.join(sessions, totals["user_id"].eqNullSafe(sessions["s_user"]), "inner")
    return joined.select(
        "user_id", "plays", "sessions", "distinct_tracks", "distinct_artists", "first_play", "last_play"
    )


SESSION_OPENERS_SQL = (
    "WITH "
    + sessionized(20)
    + """, starts AS (
  SELECT user_id, session_id, min(play_time) AS t FROM sessionized
  WHERE user_id IS NOT NULL GROUP BY user_id, session_id HAVING min(play_time) IS NOT NULL
), openers AS (
  SELECT DISTINCT s.user_id, s.session_id, s.track_name FROM sessionized s
  JOIN starts b ON s.user_id = b.user_id AND s.session_id = b.session_id AND s.play_time = b.t
  WHERE s.track_name IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_name) AS INTEGER) AS rank, track_name,
       count(*) AS opened
FROM openers GROUP BY track_name ORDER BY rank LIMIT 20"""
)


def session_openers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 titles that most often open a session (played at the session's first instant).

    Sessions come from the bounds pass, which keeps each session's exact first play time;
    plays then meet their session's start in an equi-join on (user, time).
    """
    plays = load_plays(spark, folder).select("user_id", "play_time", "timestamp", "track_name")
    starts = (
        session_bounds(plays, DEFAULT_SPEC)
        .where(F.col("user_id").isNotNull() & F.col("first_time").isNotNull())
        .select("user_id", "session_id", F.col("first_time").alias("play_time"))
    )
    openers = (
        plays.where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
        .join(starts, ["user_id", "play_time"], "inner")
        .select("user_id", "session_id", "track_name")
        .distinct()
    )
    counts = openers.groupBy("track_name").agg(F.count(F.lit(1)).alias("opened"))
    ranked = top_k(counts, [desc("opened"), asc("track_name")], 20)
    return ranked.select(
        F.row_number().over(_global_order()).cast("int").alias("rank"), "track_name", "opened"
    )


def _global_order() -> Window:
    # Ranks a result already cut to 20 rows by top_k, so one partition is fine here.
    return Window.orderBy(F.col("opened").desc(), F.col("track_name").asc())


REPEAT_PLAYS_IN_SESSION_SQL = (
    "WITH "
    + sessionized(20)
    + """, per AS (
  SELECT user_id, session_id, track_name, count(*) AS n FROM sessionized
  WHERE user_id IS NOT NULL AND track_name IS NOT NULL GROUP BY user_id, session_id, track_name
)
SELECT track_name, count(*) AS sessions, max(n) AS max_plays FROM per WHERE n >= 3 GROUP BY track_name"""
)


def repeat_plays_in_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: sessions that play it at least 3 times, and the most plays in one session."""
    rows = sessionize(load_titles(spark, folder), DEFAULT_SPEC).where(
        F.col("user_id").isNotNull() & F.col("track_name").isNotNull()
    )
    per = rows.groupBy("user_id", "session_id", "track_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.where(F.col("n") >= 3)
        .groupBy("track_name")
        .agg(F.count(F.lit(1)).alias("sessions"), F.max("n").alias("max_plays"))
    )


_TRANSITIONS_CTE = (
    sessionized(20)
    + """, kept AS (
  SELECT user_id, session_id, play_time, track_name, count(*) AS c FROM sessionized
  WHERE user_id IS NOT NULL AND play_time IS NOT NULL AND track_name IS NOT NULL
  GROUP BY user_id, session_id, play_time, track_name
), instants AS (
  SELECT *, lead(play_time) OVER (PARTITION BY user_id, session_id ORDER BY play_time) AS next_time
  FROM (SELECT DISTINCT user_id, session_id, play_time FROM kept)
), moves AS (
  SELECT a.track_name AS from_track, b.track_name AS to_track, sum(a.c * b.c) AS transitions
  FROM kept a JOIN instants i ON a.user_id = i.user_id AND a.session_id = i.session_id AND a.play_time = i.play_time
  JOIN kept b ON b.user_id = i.user_id AND b.session_id = i.session_id AND b.play_time = i.next_time
  GROUP BY 1, 2
)"""
)

TRACK_TRANSITIONS_SQL = (
    "WITH "
    + _TRANSITIONS_CTE
    + """
SELECT from_track, to_track, CAST(transitions AS BIGINT) AS transitions FROM moves
ORDER BY transitions DESC, from_track, to_track LIMIT 1000"""
)


def transition_counts(plays: DataFrame) -> DataFrame:
    """``from_track, to_track, transitions`` over all sessions (20-minute gap).

    Plays at one instant are not ordered: every title at an instant moves to every title at the
    session's next instant, weighted by their multiplicities. Titles per instant are gathered
    into a small array, and each instant finds its successor with the chunked ``with_next``. The plays
    are shuffled by session and chunk once; all of these steps then run where the rows are.
    """
    rows = sessionize(plays, DEFAULT_SPEC).where(
        F.col("user_id").isNotNull() & F.col("play_time").isNotNull() & F.col("track_name").isNotNull()
    )
    place = ["user_id", "session_id", "chunk"]
    placed = rows.select("user_id", "session_id", chunk_of("play_time").alias("chunk"), "play_time", "track_name").repartition(*place)
    per_title = placed.groupBy(*place, "play_time", "track_name").agg(F.count(F.lit(1)).alias("c"))
    instants = per_title.groupBy(*place, "play_time").agg(F.collect_list(F.struct("track_name", "c")).alias("titles"))
    linked = with_next(instants, ["user_id", "session_id"], "play_time", ["titles"], chunk="chunk").where(
        F.col("next_play_time").isNotNull()
    )
    pairs = linked.select(F.explode("titles").alias("a"), "next_titles").select(
        "a", F.explode("next_titles").alias("b")
    )
    return pairs.groupBy(F.col("a.track_name").alias("from_track"), F.col("b.track_name").alias("to_track")).agg(
        F.sum(F.col("a.c") * F.col("b.c")).cast("long").alias("transitions")
    )


def track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 most frequent direct title-to-title transitions within sessions."""
    counts = transition_counts(load_titles(spark, folder))
    return top_k(counts, [desc("transitions"), asc("from_track"), asc("to_track")], 1000)


def track_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of titles over the weighted graph of all transitions."""
    counts = transition_counts(load_plays(spark, folder))
    edges = counts.select(
        F.col("from_track").alias("src"), F.col("to_track").alias("dst"), F.col("transitions").cast("double").alias("weight")
    )
    return pagerank(edges).select(F.col("node").alias("track_name"), "score")


SESSION_TRACK_PAIRS_SQL = (
    "WITH "
    + sessionized(20)
    + """, sets AS (
  SELECT DISTINCT user_id, session_id, track_name FROM sessionized
  WHERE user_id IS NOT NULL AND track_name IS NOT NULL
)
SELECT a.track_name AS track_a, b.track_name AS track_b, count(*) AS sessions
FROM sets a JOIN sets b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.track_name < b.track_name
GROUP BY 1, 2 ORDER BY sessions DESC, track_a, track_b LIMIT 1000"""
)


def _session_titles(spark: SparkSession, folder: str) -> DataFrame:
    rows = sessionize(load_titles(spark, folder), DEFAULT_SPEC).where(F.col("user_id").isNotNull())
    return basket_items(rows, ["user_id", "session_id"], "track_name")


def session_track_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 title pairs (track_a < track_b) shared by most sessions."""
    pairs = top_pairs(_session_titles(spark, folder), ["user_id", "session_id"], "track_name", 1000)
    return pairs.select(
        F.col("item_a").alias("track_a"), F.col("item_b").alias("track_b"), F.col("baskets").alias("sessions")
    )


def frequent_track_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Title sets contained in at least max(2, 0.5%) of the non-empty sessions (FP-growth)."""
    titles = _session_titles(spark, folder)
    n = titles.select("user_id", "session_id").distinct().count()
    min_count = max(2, -(-5 * n // 1000))
    # Titles of too few sessions are in no frequent set; without them the sets stay short.
    common = titles.groupBy("track_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    kept = titles.join(common.select("track_name"), "track_name")
    baskets = kept.groupBy("user_id", "session_id").agg(F.collect_set("track_name").alias("items")).cache()
    return frequent_itemsets(baskets.select("items"), "items", min_count)


def frequent_title_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that at least 0.1% of the sessions, and no fewer than 10, hold in the same order."""
    rows = sessionize(load_titles(spark, folder), DEFAULT_SPEC)
    plays = rows.where(F.col("user_id").isNotNull() & F.col("play_time").isNotNull() & F.col("track_name").isNotNull())
    session = ["user_id", "session_id"]
    least = max(10, -(-plays.select(*session).distinct().count() // 1000))
    found = frequent_sequences(plays, session, "play_time", "track_name", least)
    return found.select(F.col("items").alias("titles"), "size", F.col("baskets").alias("sessions"))
