"""Who listens and when: subtotals by month and profile, listeners gone silent, and the load at the busiest moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.time import day_of, epoch_seconds, month_start
from cadenza.operators.sessions import session_bounds
from cadenza.plans.play_analyses import listener_profiles
from cadenza.plans.session_analyses import DEFAULT_SPEC, load_plays
from cadenza.plans.sql_common import TIMED, sessionized

# --- subtotals --------------------------------------------------------------------------------

MONTHLY_AUDIENCE_CUBE_SQL = (
    "WITH "
    + TIMED
    + """, people AS (
  SELECT DISTINCT user_id, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country, lower(gender) AS gender FROM listeners
), known AS (
  SELECT CAST(date_trunc('month', s.play_time) AS DATE) AS month, p.country, p.gender, s.user_id
  FROM secs s LEFT JOIN people p ON s.user_id = p.user_id WHERE s.play_time IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS grouped_by,
       month, country, gender, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM known GROUP BY CUBE (month, country, gender)"""
)


def _subtotals(rows: DataFrame, fixed: list[str]) -> DataFrame:
    """Sums over ``rows``, one per listener and ``fixed`` value, for each subset of country and gender."""
    keys = [*fixed, "country", "gender"]
    sets = [[F.col(c) for c in [*fixed, *chosen]] for chosen in (["country", "gender"], ["country"], ["gender"], [])]
    label = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in keys))
    sums = rows.groupingSets(sets, *keys)
    out = sums.agg(label.alias("grouped_by"), F.sum("plays").cast("long").alias("plays"), F.count("user_id").alias("listeners"))
    return out.select("grouped_by", F.col("month") if fixed else F.lit(None).cast("date").alias("month"), "country", "gender", "plays", "listeners")


def monthly_audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners by month, country and gender, with the subtotals of every subset.

    A listener has one country and one gender. So once plays are reduced to one row per listener and month,
    and again to one per listener, counting rows counts distinct listeners exactly at every level, and the
    eight groupings never see a single play.
    """
    plays = load_plays(spark, folder).where(F.col("play_time").isNotNull())
    monthly = plays.groupBy("user_id", month_start(epoch_seconds("play_time")).alias("month")).agg(F.count(F.lit(1)).alias("plays"))
    known = monthly.join(listener_profiles(spark, folder), "user_id", "left")
    overall = known.groupBy("user_id", "country", "gender").agg(F.sum("plays").alias("plays"))
    return _subtotals(known, ["month"]).unionByName(_subtotals(overall, []))


# --- silence ----------------------------------------------------------------------------------

SILENT_DAYS = 30

LISTENER_CHURN_SQL = (
    "WITH "
    + sessionized(20)
    + f""", lasts AS (SELECT user_id, max(play_time) AS last_play FROM sessionized WHERE user_id IS NOT NULL GROUP BY 1),
held AS (
  SELECT l.user_id, l.last_play, max(s.session_id) AS session_id FROM lasts l JOIN sessionized s
  ON s.user_id = l.user_id AND s.play_time = l.last_play
  WHERE l.last_play < (SELECT max(play_time) FROM sessionized) - INTERVAL {SILENT_DAYS} DAY GROUP BY 1, 2
)
SELECT h.user_id, h.last_play, h.session_id, min(s.play_time) AS session_start, count(*) AS session_plays
FROM held h JOIN sessionized s ON s.user_id = h.user_id AND s.session_id = h.session_id GROUP BY 1, 2, 3"""
)


def listener_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners whose last play lies more than 30 days before the end of the log, with their last session."""
    plays = load_plays(spark, folder).select("user_id", "play_time", "timestamp", "track_name")
    end = F.lit(plays.agg(F.max(F.unix_micros("play_time"))).first()[0]).cast("long")
    timed = session_bounds(plays, DEFAULT_SPEC).where(F.col("user_id").isNotNull() & F.col("last_time").isNotNull())
    last = timed.groupBy("user_id").agg(F.max(F.struct("last_time", "session_id", "first_time", "track_count")).alias("s"))
    silent = end - F.unix_micros("s.last_time") > SILENT_DAYS * 86_400_000_000
    return last.where(silent).select(
        "user_id",
        F.col("s.last_time").alias("last_play"),
        "s.session_id",
        F.col("s.first_time").alias("session_start"),
        F.col("s.track_count").alias("session_plays"),
    )


# --- load ---------------------------------------------------------------------------------------

PEAK_CONCURRENT_SESSIONS_SQL = (
    "WITH "
    + sessionized(20)
    + """, spans AS (
  SELECT min(play_time) AS a, max(play_time) AS b FROM sessionized
  WHERE user_id IS NOT NULL AND play_time IS NOT NULL GROUP BY user_id, session_id
), daily AS (
  SELECT CAST(d AS DATE) AS day, greatest(a, d) AS a, b
  FROM (SELECT a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS d FROM spans)
), instants AS (SELECT DISTINCT day, a AS t FROM daily),
loads AS (
  SELECT i.day, i.t, count(*) AS n FROM instants i JOIN daily s ON s.day = i.day AND s.a <= i.t AND s.b >= i.t GROUP BY 1, 2
)
SELECT day, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM loads GROUP BY day"""
)

HOUR = 3_600_000_000  # microseconds


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: the most sessions under way at one instant, and the first instant that reaches it.

    Each session is cut at full hours. The load within an hour then depends on that hour's pieces alone, so
    hours are swept side by side: a running sum adds a session where its piece begins and takes it away just
    after it ends. No day has to fit one task.
    """
    plays = load_plays(spark, folder).where(F.col("user_id").isNotNull() & F.col("play_time").isNotNull())
    spans = session_bounds(plays.select("user_id", "play_time", "track_name"), DEFAULT_SPEC).select(
        F.unix_micros("first_time").alias("a"), F.unix_micros("last_time").alias("b")
    )
    hour = lambda t: F.floor(F.col(t) / HOUR)
    pieces = spans.withColumn("hour", F.explode(F.sequence(hour("a"), hour("b"))))
    begins = F.struct(F.greatest("a", F.col("hour") * HOUR).alias("t"), F.lit(1).alias("change"))
    ends = F.struct((F.col("b") + 1).alias("t"), F.lit(-1).alias("change"))
    steps = pieces.select("hour", F.explode(F.array(begins, ends)).alias("e")).where(F.col("e.t") < (F.col("hour") + 1) * HOUR)
    changes = steps.groupBy("hour", F.col("e.t").alias("t")).agg(F.sum("e.change").alias("change"))
    load = F.sum("change").over(Window.partitionBy("hour").orderBy("t"))
    highest = changes.withColumn("load", load).groupBy("hour").agg(F.max(F.struct("load", (-F.col("t")).alias("before"))).alias("top"))
    top = highest.select(day_of(F.col("hour") * 3600).alias("day"), F.col("top.load").alias("load"), "top.before")
    days = top.groupBy("day").agg(F.max(F.struct("load", "before")).alias("top"))
    return days.select("day", F.col("top.load").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"))
