"""Which title comes next in a session, judged by the titles played so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, top_k_per_group
from cadenza.functions.time import epoch_seconds
from cadenza.operators.sessions import DEFAULT_GAP_MINUTES
from cadenza.plans.session_analyses import load_titles
from cadenza.workspace import run_folder

#: So many titles back still count; the last one 60, the one before 30, then 20, 15 and 12.
WEIGHTS = [60, 30, 20, 15, 12]
FOLLOWERS = 20
CHOICES = 3
GAP = DEFAULT_GAP_MINUTES * 60
#: Each gap within a session is at most ``GAP``, so the titles that count for a play lie in its chunk or the one before.
CHUNK = GAP * (len(WEIGHTS) + 1)


def with_earlier_titles(plays: DataFrame) -> DataFrame:
    """Each play (user_id, play_time, track_name) with the titles before it in its session as ``earlier``, last one first.

    Plays without listener, time or title are left out, and repeated ones count once. A listener's plays are
    cut into chunks of two hours, each with a copy of the chunk before, so that no listener has to fit one task.
    """
    known = plays.select("user_id", "play_time", "track_name").dropna().distinct().withColumn("sec", epoch_seconds("play_time"))
    chunk = F.floor(F.col("sec") / CHUNK)
    copies = known.select("*", F.posexplode(F.array(chunk, chunk + 1)).alias("copy", "chunk"))
    order = Window.partitionBy("user_id", "chunk").orderBy("play_time", "track_name")
    breaks = F.when(F.col("sec") - F.lag("sec").over(order) > GAP, 1).otherwise(0)
    runs = copies.withColumn("breaks", breaks).withColumn("run", F.sum("breaks").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.collect_list(F.struct("run", "track_name")).over(order.rowsBetween(-len(WEIGHTS), -1))
    same = F.filter("before", lambda x: x["run"] == F.col("run"))
    return (
        runs.withColumn("before", before)
        .where("copy = 0")
        .select("user_id", "play_time", "track_name", F.reverse(F.transform(same, lambda x: x["track_name"])).alias("earlier"))
    )


def _weighted(table: DataFrame, heard: str, *columns: str) -> DataFrame:
    """One row per title heard, with its weight."""
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("back") + 1)
    return table.select(*columns, F.posexplode(heard).alias("back", "heard")).select(*columns, "heard", weight.alias("weight"))


def learn_followers(plays: DataFrame) -> DataFrame:
    """For each title the ``FOLLOWERS`` titles that come soonest and most often after it, with their shares.

    ``plays`` comes from ``with_earlier_titles``.
    """
    sums = _weighted(plays, "earlier", "track_name").groupBy("heard", "track_name").agg(F.sum("weight").alias("weight"))
    totals = sums.groupBy("heard").agg(F.sum("weight").alias("total"))
    best = top_k_per_group(sums, ["heard"], [desc("weight"), asc("track_name")], FOLLOWERS)
    return best.join(totals, "heard").select("heard", F.col("track_name").alias("next_track"), (F.col("weight") / F.col("total")).alias("share"))


def predict_next(contexts: DataFrame, followers: DataFrame, key: list[str]) -> DataFrame:
    """The ``CHOICES`` likeliest next titles for each ``key``, from the titles in ``heard``, last one first.

    Every title heard votes for its followers. A score is the weighted mean of their shares.
    """
    votes = _weighted(contexts, "heard", *key).join(followers, "heard")
    score = F.round(F.sum(F.col("weight") * F.col("share")) / sum(WEIGHTS), 9)  # equal scores stay equal in any order of adding
    scored = votes.groupBy(*key, "next_track").agg(score.alias("score"))
    return top_k_per_group(scored, key, [desc("score"), asc("next_track")], CHOICES).select(*key, F.col("rank").cast("int"), "next_track", "score")


def next_track_model(spark: SparkSession, folder: str) -> DataFrame:
    """For each listener the three likeliest titles to follow their latest plays, learned from all sessions.

    Listeners whose last title nothing has ever followed have no row unless an earlier title of the session helps.
    """
    path = run_folder(spark, "next_title")
    with_earlier_titles(load_titles(spark, folder)).write.parquet(path)
    plays = spark.read.parquet(path)
    last = plays.groupBy("user_id").agg(F.max(F.struct("play_time", "track_name", "earlier")).alias("p"))
    heard = F.slice(F.concat(F.array("p.track_name"), "p.earlier"), 1, len(WEIGHTS))
    return predict_next(last.select("user_id", heard.alias("heard")), learn_followers(plays), ["user_id"])
