"""Sharing each month's royalties among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_seconds, month_start
from cadenza.plans.session_analyses import load_plays
from cadenza.plans.sql_common import TIMED
from cadenza.sources.tables import PLAYS_COLUMNS

MONTHLY_ROYALTY_SPLIT_SQL = (
    "WITH "
    + TIMED
    + """, once AS (
  SELECT DISTINCT user_id, "timestamp", artist_id, artist_name, track_id, track_name, CAST(date_trunc('month', play_time) AS DATE) AS month
  FROM secs WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_time IS NOT NULL
), months AS (SELECT month, count(*) AS n, count(DISTINCT user_id) AS people FROM once GROUP BY 1),
people AS (SELECT month, user_id, count(*) AS n FROM once GROUP BY 1, 2),
mine AS (SELECT month, user_id, artist_id, count(*) AS n FROM once GROUP BY 1, 2, 3)
SELECT a.month, a.artist_id, CAST(sum(a.n) AS BIGINT) AS plays, count(*) AS listeners,
       sum(a.n) / any_value(m.n) AS share_by_plays, sum(a.n / p.n) / any_value(m.people) AS share_by_listener
FROM mine a JOIN people p ON p.month = a.month AND p.user_id = a.user_id JOIN months m ON m.month = a.month GROUP BY 1, 2"""
)


def monthly_royalty_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and artist: the share of all plays, and the mean share of each listener's plays.

    The first pays for volume, the second gives every listener the same say. Repeated log rows pay once.
    Plays are counted per listener, month and artist before anything else, so later steps never see single
    plays. Each listener is marked on one of their artists, which makes distinct listeners a plain sum.
    """
    plays = load_plays(spark, folder).where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("play_time").isNotNull())
    once = plays.select(*PLAYS_COLUMNS, month_start(epoch_seconds("play_time")).alias("month")).distinct()
    mine = once.groupBy("month", "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    listener = Window.partitionBy("month", "user_id")
    shares = mine.withColumns(
        {"share": F.col("n") / F.sum("n").over(listener), "marked": (F.row_number().over(listener.orderBy("artist_id")) == 1).cast("long")}
    )
    artists = shares.groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("share").alias("share"), F.sum("marked").alias("marked")
    )
    month = Window.partitionBy("month")  # one narrow row per artist
    return artists.select(
        "month",
        "artist_id",
        "plays",
        "listeners",
        (F.col("plays") / F.sum("plays").over(month)).alias("share_by_plays"),
        (F.col("share") / F.sum("marked").over(month)).alias("share_by_listener"),
    )
