"""Erasing listeners who asked for it from every stored table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table, table_path
from cadenza.sources.tsv import line_body, parse_line
from cadenza.workspace import run_folder

#: Where each table names the listener; raw lines are parsed as they are when logs are ingested.
LISTENER = {
    "listens": F.col,
    "listen_lines": lambda _: parse_line(line_body(F.col("line")))["user_id"],
    "listen_feed": F.col,
    "listeners": F.col,
}
REPORT = "table_name string, rows_before long, rows_erased long, rows_after long"
ERASED = ("user_000000001", "user_000000002")

ERASE_LISTENERS_SQL = f"""
WITH named AS (
  SELECT 'listens' AS table_name, user_id FROM listens
  UNION ALL SELECT 'listen_lines', split_part(rtrim(line, chr(13)), chr(9), 1) FROM listen_lines
  UNION ALL SELECT 'listen_feed', user_id FROM listen_feed
  UNION ALL SELECT 'listeners', user_id FROM listeners
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (user_id IN {ERASED}) AS rows_erased,
       count(*) FILTER (user_id IS NULL OR user_id NOT IN {ERASED}) AS rows_after
FROM named GROUP BY table_name"""


def _theirs(table: str, user_ids: Collection[str]) -> Column:
    return F.coalesce(LISTENER[table]("user_id").isin(*user_ids), F.lit(False))


def erase(spark: SparkSession, folder: str, target: str, user_ids: Collection[str]) -> DataFrame:
    """Write the tables of ``folder`` to ``target`` without the rows of ``user_ids``, and report the rows of each.

    All other rows stay as they are, with their copies; rows without a listener belong to nobody. The written
    tables are read again, and the job fails if a row of an erased listener is left. The originals stay until
    their owner replaces them, so a run that stops half-way loses nothing and can be repeated.
    """
    report = []
    for table in LISTENER:
        rows = read_table(spark, folder, table)
        rows.where(~_theirs(table, user_ids)).write.parquet(table_path(target, table))
        kept = read_table(spark, target, table)
        if not kept.where(_theirs(table, user_ids)).isEmpty():
            raise RuntimeError(f"{table} still has rows of erased listeners")
        before, after = rows.count(), kept.count()  # from the files' footers
        report.append((table, before, before - after, after))
    return spark.createDataFrame(report, REPORT)


def erase_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each table two listeners had, after writing all tables without them."""
    return erase(spark, folder, run_folder(spark, "erasure"), ERASED)
