"""One play history from the landed log and the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_seconds
from cadenza.operators.sessions import with_play_time
from cadenza.sources.tables import read_table
from cadenza.sources.tsv import parse_lines
from cadenza.workspace import run_folder

PLAY = ["user_id", "played_at", "artist_id", "artist_name", "track_id", "track_name"]


def _records(rows: DataFrame, time: str, source: str) -> DataFrame:
    """Timed records with a listener, at whole seconds; an empty text is no text."""
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in PLAY if c != "played_at"]
    known = rows.select(*texts, F.timestamp_seconds(epoch_seconds(time)).alias("played_at")).where("user_id IS NOT NULL AND played_at IS NOT NULL")
    return known.select(*PLAY, *(F.lit(int(source == s)).alias(f"{s}_records") for s in ("log", "feed")))


def combine(lines: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Each play of either source once, with its number of records in both.

    ``lines`` has raw log lines in ``line``. Records are the same play when listener, second, artist and title
    agree. Writes ``<target>/plays``, which is returned, and ``<target>/coverage``: how many plays were only in
    the log, only in the feed, and in both. Records are added up before they are shuffled.
    """
    spark = lines.sparkSession
    log = with_play_time(parse_lines(lines.select(F.col("line").alias("value"))))
    delivered = feed.dropDuplicates(["feed_partition", "feed_offset"])
    records = _records(log, "play_time", "log").union(_records(delivered, "played_at", "feed"))
    plays = records.groupBy(*PLAY).agg(*(F.sum(c).alias(c) for c in ("log_records", "feed_records")))
    plays.write.parquet(f"{target}/plays")
    plays = spark.read.parquet(f"{target}/plays")
    found = F.when(F.col("feed_records") == 0, "log").when(F.col("log_records") == 0, "feed").otherwise("both")
    plays.groupBy(found.alias("found_in")).agg(F.count(F.lit(1)).alias("plays")).write.parquet(f"{target}/coverage")
    return plays


def combine_log_and_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The play history of all raw log lines and the whole feed."""
    return combine(read_table(spark, folder, "listen_lines"), read_table(spark, folder, "listen_feed"), run_folder(spark, "history"))
