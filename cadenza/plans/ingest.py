"""Batch and incremental ingest of landed TAB-separated play logs, and the end-to-end report job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.contracts import require_contract
from cadenza.operators.rankings import top_items_in_top_sessions
from cadenza.operators.sessions import with_play_time
from cadenza.plans.quality import field_count
from cadenza.plans.session_analyses import monthly_top_tracks
from cadenza.sources.tables import PLAYS_COLUMNS, PLAYS_SCHEMA, write_parquet
from cadenza.sources.tsv import LINES, line_body, parse_line, parse_lines, read_tsv, read_tsv_report, write_tsv_report, write_tsv_reports
from cadenza.streaming.feed import ANY_AGE
from cadenza.workspace import exists, run_folder

HEADER_LINE = "\t".join(PLAYS_COLUMNS)
TAGGED_SCHEMA = "file_name string, line_no long, status string, " + ", ".join(f"{c} string" for c in PLAYS_COLUMNS)
REPORT_SCHEMA = T.StructType([T.StructField("track_name", T.StringType()), T.StructField("count", T.LongType())])


def require_input(spark: SparkSession, path: str) -> None:
    """Fail with ``ValueError`` when nothing exists at ``path`` (checked before any write)."""
    if not exists(spark, path):
        raise ValueError(f"input not found: {path}")


def ingest_tsv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read landed logs with the fixed six-string schema, check it, replace ``target`` with Parquet.

    A scan feeding a write: no shuffle. Returns the staged table as written.
    """
    require_input(spark, source)
    plays = read_tsv(spark, source)
    require_contract(plays, PLAYS_SCHEMA)
    write_parquet(plays, target)
    return spark.read.parquet(target)


def relative_name(path_col: F.Column, base: str) -> F.Column:
    """The file path below ``base`` (scheme and base folder removed)."""
    base_path = re.sub(r"^[a-z]+:(//)?", "", base.rstrip("/"))
    return F.regexp_replace(path_col, "^.*?" + re.escape(base_path) + "/", "")


def numbered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every line of the files under ``source`` with ``file_name`` (relative) and 1-based ``line_no``.

    A file may be split over several tasks. Within a split the reader keeps line order, so a
    row's place in its split plus the line counts of the file's earlier splits gives its line
    number. Only a per-split count summary is ranked per file; no file is gathered in one task.
    """
    raw = spark.read.options(**LINES).text(source)
    tagged = raw.select(
        relative_name(F.col("_metadata.file_path"), source).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("seq")
    blocks = tagged.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (
        tagged.withColumn("pos", F.row_number().over(in_block))
        .join(offsets, ["file_name", "block"])
        .select("file_name", (F.col("offset") + F.col("pos")).cast("long").alias("line_no"), "line")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag lines 'header', 'ragged' (not exactly 5 TABs, quotes ignored) or 'ok' and parse the ok ones.

    Blank lines (empty once a final CR is removed) are dropped. Ok lines go through the same
    CSV parser as ``read_tsv``; other lines keep NULL fields.
    """
    body = line_body(F.col("line"))
    status = F.when(body == HEADER_LINE, "header").when(field_count(body) != 6, "ragged").otherwise("ok")
    tagged = lines.withColumn("body", body).where(F.col("body") != "").withColumn("status", status)
    parsed = parse_line(F.col("body"))
    fields = [F.when(F.col("status") == "ok", parsed[c]).alias(c) for c in PLAYS_COLUMNS]
    return tagged.select("file_name", "line_no", "status", *fields)


def ingest_with_rejects(spark: SparkSession, source: str, staged: str, rejects: str) -> DataFrame:
    """Write ok lines to ``staged`` and header / ragged lines (with file and line) to ``rejects``.

    Returns one row per non-blank line with its status, read back from both tables.
    """
    require_input(spark, source)
    # All lines are read, numbered and parsed once, into one folder per status.
    tagged = run_folder(spark, "tagged_lines")
    write_parquet(classify_lines(numbered_lines(spark, source)), tagged, partition_by=["status"])
    lines = spark.read.schema(TAGGED_SCHEMA).parquet(tagged).select("file_name", "line_no", "status", *PLAYS_COLUMNS)
    write_parquet(lines.where(F.col("status") == "ok"), staged)
    write_parquet(lines.where(F.col("status") != "ok"), rejects)
    return spark.read.parquet(staged).unionByName(spark.read.parquet(rejects))


def session_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest logs to ``<output>/parquet``, rank titles in the largest sessions and export the
    ranking as one TAB-separated file under ``<output>/final_results``.

    The ranking is computed once, by the write; the returned rows are the file read back. A
    missing input raises before anything under ``output`` is touched.
    """
    require_input(spark, source)
    staged = ingest_tsv(spark, source, f"{output}/parquet")
    plays = with_play_time(staged).select("user_id", "play_time", "timestamp", "track_name")
    write_tsv_report(top_items_in_top_sessions(plays), f"{output}/final_results")
    return read_tsv_report(spark, f"{output}/final_results", REPORT_SCHEMA)


def session_report_by_month(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest logs to ``<output>/parquet`` and export each month's most played titles of its largest sessions.

    Every month gets one TAB-separated file below ``<output>/by_month``. The files of an earlier run are
    replaced as a whole, and a missing input raises before anything is touched. Returns the files read back.
    """
    require_input(spark, source)
    staged = ingest_tsv(spark, source, f"{output}/parquet")
    plays = with_play_time(staged).select("user_id", "play_time", "timestamp", "track_name")
    reports = f"{output}/by_month"
    write_tsv_reports(monthly_top_tracks(plays), reports, "month", "rank")
    by_month = T.StructType([*REPORT_SCHEMA, T.StructField("month", T.DateType())])
    return read_tsv_report(spark, reports, by_month).select("month", "track_name", "count")


def landed_plays_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    """Plays of log files as they land in ``source``, with their ``file_name`` below it."""
    lines = (
        spark.readStream.options(**LINES)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("maxFileAge", ANY_AGE)
        .text(source)
    )
    return parse_lines(lines, relative_name(F.col("_metadata.file_path"), source).alias("file_name"))


def start_increment(spark: SparkSession, source: str, staged: str, checkpoint: str, files_per_batch: int = 100):
    """Start the incremental ingest and return the running query (see ``ingest_increment``)."""
    return (
        landed_plays_stream(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(staged)
    )


def ingest_increment(spark: SparkSession, source: str, staged: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Append every landed file not ingested yet to ``staged``, exactly once.

    A Structured Streaming file source over the landing folder, run until it has taken what
    is there (``availableNow``). The checkpoint records which files each micro-batch committed;
    the Parquet sink's log makes a batch's output visible only once it commits. A run stopped
    part-way resumes from the last committed batch on the next start, and reruns skip committed
    files, so no file is lost or ingested twice.
    """
    start_increment(spark, source, staged, checkpoint, files_per_batch).awaitTermination()
