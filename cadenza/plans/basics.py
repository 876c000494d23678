"""Step-by-step views of the session rule and simple whole-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.ranking import asc, desc, top_k
from cadenza.functions.time import epoch_seconds
from cadenza.operators.rankings import item_counts, top_items, top_sessions
from cadenza.operators.sequences import with_next
from cadenza.operators.sessions import plays_in_sessions, session_bounds, sessionize
from cadenza.plans.session_analyses import DEFAULT_SPEC, SESSIONIZE_LISTENS_SQL, load_plays
from cadenza.plans.sql_common import TIMED
from cadenza.sources.tables import PLAYS_COLUMNS, read_table
from cadenza.sources.tsv import read_tsv_report, write_tsv_report
from cadenza.workspace import run_folder

SESSION_GAPS_SQL = (
    "WITH "
    + TIMED
    + """, d AS (SELECT DISTINCT user_id, sec FROM secs WHERE sec IS NOT NULL),
p AS (SELECT user_id, sec, lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS prev_sec FROM d)
SELECT s.user_id, s."timestamp", s.track_name, s.play_time,
       make_timestamp(p.prev_sec * 1000000) AS previous_play_time,
       (s.sec - p.prev_sec) / 60.0 AS gap_minutes,
       CASE WHEN p.prev_sec IS NULL OR s.sec - p.prev_sec > 1200 THEN 1 ELSE 0 END AS new_session
FROM secs s LEFT JOIN p ON s.user_id IS NOT DISTINCT FROM p.user_id AND s.sec = p.sec"""
)


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per play: the user's previous distinct whole second, the idle gap in minutes and whether
    the play opens a session (no previous second, or a gap above 20 minutes).

    Plays at one second share the same previous second, so they agree on the gap and the flag.
    The previous second is found with the chunked neighbour lookup, never by sorting a whole
    user in one task.
    """
    plays = load_plays(spark, folder)
    keyed = plays.select(
        "user_id",
        "timestamp",
        "track_name",
        "play_time",
        F.coalesce(F.col("user_id"), F.lit("")).alias("_uk"),
        F.col("user_id").isNull().alias("_un"),
        epoch_seconds("play_time").alias("_sec"),
    )
    seconds = keyed.where(F.col("_sec").isNotNull()).select(
        "_uk", "_un", F.timestamp_seconds("_sec").alias("t")
    ).distinct()
    linked = with_next(seconds, ["_uk", "_un"], "t", []).where(F.col("next_t").isNotNull())
    previous = linked.select(
        "_uk", "_un", F.unix_seconds("next_t").alias("_sec"), F.unix_seconds("t").alias("_prev")
    )
    joined = keyed.join(previous, ["_uk", "_un", "_sec"], "left")
    gap = (F.col("_sec") - F.col("_prev")) / F.lit(60.0)
    opens = F.when(F.col("_prev").isNull() | (F.col("_sec") - F.col("_prev") > DEFAULT_SPEC.gap_seconds), 1).otherwise(0)
    return joined.select(
        "user_id",
        "timestamp",
        "track_name",
        "play_time",
        F.timestamp_seconds("_prev").alias("previous_play_time"),
        gap.alias("gap_minutes"),
        opens.cast("int").alias("new_session"),
    )


SESSION_STEPS_SQL = f"""WITH s AS ({SESSIONIZE_LISTENS_SQL}),
p AS (SELECT user_id, play_time, track_name, session_id,
             lag(play_time) OVER (PARTITION BY user_id ORDER BY play_time NULLS FIRST, track_name NULLS LAST) AS prev_time FROM s),
g AS (SELECT *, (floor(epoch_us(play_time) / 1000000) - floor(epoch_us(prev_time) / 1000000)) / 60.0 AS gap_minutes FROM p)
SELECT user_id, play_time, track_name, prev_time, gap_minutes,
       CASE WHEN gap_minutes IS NULL OR gap_minutes > 20 THEN 1 ELSE 0 END AS new_session, session_id FROM g"""


def session_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Per play what the session rule saw: the play before it, the idle gap, the start flag and the session.

    A user's plays are ordered by time and, at one instant, by title. Only the first play of an
    instant follows an earlier one; the others follow a play of the same instant. So instants are
    linked by the chunked neighbour lookup, and no user is sorted in one task. The flags of a user's
    plays add up to the session number.
    """
    plays = sessionize(load_plays(spark, folder), DEFAULT_SPEC)
    keyed = plays.select(
        "user_id",
        "play_time",
        "track_name",
        "session_id",
        F.coalesce(F.col("user_id"), F.lit("")).alias("_uk"),
        F.col("user_id").isNull().alias("_un"),
        F.when(F.col("play_time").isNull(), F.pmod(F.xxhash64("track_name"), F.lit(64))).alias("_slice"),
    )
    instants = keyed.where(F.col("play_time").isNotNull()).select("_uk", "_un", F.col("play_time").alias("t")).distinct()
    linked = with_next(instants, ["_uk", "_un"], "t", []).where(F.col("next_t").isNotNull())
    before = linked.select("_uk", "_un", F.col("next_t").alias("play_time"), F.col("t").alias("_before"))
    same = Window.partitionBy("_uk", "_un", "play_time", "_slice").orderBy(asc("track_name"))
    steps = keyed.withColumn("_nth", F.row_number().over(same)).join(before, ["_uk", "_un", "play_time"], "left")
    steps = steps.withColumn("prev_time", F.when(F.col("_nth") == 1, F.col("_before")).otherwise(F.col("play_time")))
    gap = (epoch_seconds("play_time") - epoch_seconds("prev_time")) / F.lit(60.0)
    steps = steps.withColumn("gap_minutes", gap)
    opens = F.when(F.col("gap_minutes").isNull() | (F.col("gap_minutes") > DEFAULT_SPEC.gap_minutes), 1).otherwise(0)
    return steps.select("user_id", "play_time", "track_name", "prev_time", "gap_minutes", opens.cast("int").alias("new_session"), "session_id")


PLAYS_IN_TOP_SESSIONS_SQL = f"""WITH s AS ({SESSIONIZE_LISTENS_SQL}),
t AS (SELECT user_id, session_id, count(*) AS track_count FROM s GROUP BY ALL
      ORDER BY track_count DESC, user_id NULLS LAST, session_id LIMIT 50)
SELECT s.user_id, s.session_id, s."timestamp", s.artist_id, s.artist_name, s.track_id, s.track_name, s.play_time, t.track_count
FROM s JOIN t ON s.user_id = t.user_id AND s.session_id = t.session_id"""


def plays_in_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every play of the 50 largest sessions, with the number of plays in its session."""
    plays = load_plays(spark, folder)
    chosen = top_sessions(session_bounds(plays, DEFAULT_SPEC)).select("user_id", "session_id", "track_count", "first_sec", "last_sec")
    found = plays_in_sessions(plays, chosen, DEFAULT_SPEC)
    return found.select("user_id", "session_id", *PLAYS_COLUMNS[1:], "play_time", "track_count")


TABLE_PREVIEW_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in PLAYS_COLUMNS)} FROM listens ORDER BY ALL NULLS FIRST LIMIT 10"


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 10 plays ordered by all six columns (ascending, NULL first): a stable preview."""
    plays = read_table(spark, folder, "listens").select(*PLAYS_COLUMNS)
    return top_k(plays, [F.col(c).asc_nulls_first() for c in PLAYS_COLUMNS], 10)


TOP_TRACKS_SQL = 'SELECT track_name, count(*) AS "count" FROM listens GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10'


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most played titles over the whole log (NULL is a title; ties by title)."""
    plays = read_table(spark, folder, "listens")
    return top_items(item_counts(plays, ["track_name"]), ["track_name"], 10)


TRACK_COUNTS_REPORT_SQL = """SELECT CASE WHEN trim(track_name) = '' AND track_name IS NOT NULL THEN '' ELSE trim(track_name) END AS track_name,
       count(*) AS "count" FROM listens GROUP BY track_name"""

_COUNTS_SCHEMA = T.StructType([T.StructField("track_name", T.StringType()), T.StructField("count", T.LongType())])


def track_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per title exported as a TAB-separated report, written in parallel and returned as read back."""
    path = run_folder(spark, "track_counts_report")
    counts = item_counts(read_table(spark, folder, "listens"), ["track_name"]).orderBy(desc("count"), asc("track_name"))
    write_tsv_report(counts, path, one_file=False)
    return read_tsv_report(spark, path, _COUNTS_SCHEMA)
