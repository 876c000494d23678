"""From raw logs to the analysis-ready play table, in one job with an account of every line.

The lines are read and parsed once. Those that cannot be used are set aside with their place and the reason;
the others are timed, brought down to one row per play, and given their catalog track and the listener's
profile. Rows are counted while they are written, so the report costs no further pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.time import parse_play_time
from cadenza.operators.catalog import match_catalog
from cadenza.plans.ingest import classify_lines, numbered_lines, require_input
from cadenza.plans.quality import quarantine_reason
from cadenza.sources.tables import PLAYS_COLUMNS, write_parquet
from cadenza.workspace import run_folder

REASONS = ["header", "ragged", "missing_user", "bad_time", "missing_track"]
PLAY = ["user_id", "play_time", "artist_id", "artist_name", "track_id", "track_name"]


def distinct_plays(lines: DataFrame) -> DataFrame:
    """One row per play with the number of ``lines`` that report it, however they write its time."""
    timed = lines.withColumn("play_time", parse_play_time("timestamp"))
    return timed.groupBy(*PLAY).agg(F.count(F.lit(1)).alias("lines"))


def clean_play_table(spark: SparkSession, source: str, tracks: DataFrame, profiles: DataFrame, output: str) -> DataFrame:
    """Build three tables below ``output`` from the log files in ``source`` and return the first, read back:

    * ``plays``: one row per play, with ``lines``, ``catalog_track_id``, ``gender`` and ``country``;
    * ``rejects``: ``file_name``, ``line_no``, ``reason`` and the fields of every line that is not used;
    * ``report``: the number of lines read, plays kept, lines merged as repeats, and lines rejected by reason.

    ``profiles`` has one row per listener. Earlier output is replaced; a missing input raises before that.
    """
    require_input(spark, source)
    read, kept = Observation("lines"), Observation("plays")
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("reason"))
    tagged = quarantine_reason(classify_lines(numbered_lines(spark, source))).withColumn("reason", reason)
    rejected = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    folder = run_folder(spark, "clean_plays")
    lines = tagged.select("file_name", "line_no", "reason", *PLAYS_COLUMNS, F.col("reason").isNull().cast("int").alias("usable"))
    write_parquet(lines.observe(read, F.count(F.lit(1)).alias("read"), *rejected), folder, partition_by=["usable"])
    lines = spark.read.parquet(folder)
    write_parquet(lines.where("usable = 0").drop("usable"), f"{output}/rejects")
    plays = match_catalog(distinct_plays(lines.where("usable = 1")), tracks)
    table = plays.join(profiles, "user_id", "left").select(*PLAY, "lines", "catalog_track_id", "gender", "country")
    write_parquet(table.observe(kept, F.count(F.lit(1)).alias("kept"), F.sum("lines").alias("used")), f"{output}/plays")
    counts = read.get
    plays_kept, used = kept.get["kept"], kept.get["used"] or 0
    report = [("read", counts["read"]), ("kept", plays_kept), ("merged", used - plays_kept), *((f"rejected: {r}", counts[r]) for r in REASONS)]
    write_parquet(spark.createDataFrame(report, "measure string, rows long").coalesce(1), f"{output}/report")
    return spark.read.parquet(f"{output}/plays")
