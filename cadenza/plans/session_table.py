"""A sessions table that follows the landed logs, recomputing only listeners with new plays.

A streaming file source hands out the files that have landed since the last run. Their plays join the
history, which is kept in buckets of listeners. For the listeners in the batch, and for no others, all
sessions are worked out anew from their history, as a late play may extend, join or renumber any of them.
Their rows replace the old ones in the buckets that hold them; other buckets' files stay as they are.

Each batch of the history has its own folder, so a batch that is repeated after a stop writes the same
plays again instead of further ones, and the sessions follow from the history alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.sessions import SessionSpec, sessionize, with_play_time
from cadenza.plans.ingest import landed_plays_stream
from cadenza.plans.session_patterns import summarize_sessions
from cadenza.sources.tables import PLAYS_COLUMNS
from cadenza.streaming.buckets import bucket_of, finish_replacement, replace_buckets
from cadenza.workspace import exists, read_if_written


@dataclass(frozen=True)
class SessionTable:
    """Where the table, the plays behind it and the record of files taken lie."""

    root: str

    @property
    def sessions(self) -> str:
        return f"{self.root}/sessions"

    @property
    def history(self) -> str:
        return f"{self.root}/plays"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def read(self, spark: SparkSession) -> DataFrame:
        """The current sessions of all listeners, one row each."""
        return spark.read.parquet(self.sessions).drop("bucket")


def _of(rows: DataFrame, listeners: DataFrame, how: str) -> DataFrame:
    """Rows whose listener is (``left_semi``) or is not (``left_anti``) among ``listeners``; null is one of them."""
    return rows.join(listeners, rows["user_id"].eqNullSafe(listeners["listener"]), how)


def refresh_batch(table: SessionTable, batch: DataFrame, batch_id: int, spec: SessionSpec = SessionSpec()) -> None:
    """Add the plays of one batch of files to the history and renew the sessions of their listeners."""
    spark = batch.sparkSession
    finish_replacement(spark, table.sessions, batch_id)
    new = f"{table.history}/batch={batch_id}"
    plays = batch.select(*PLAYS_COLUMNS, bucket_of("user_id").alias("bucket"))
    plays.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(new)
    listeners = spark.read.parquet(new).select(F.col("user_id").alias("listener"), "bucket").distinct().persist()
    buckets = [r.bucket for r in listeners.select("bucket").distinct().collect()]  # a fixed number at most
    if buckets:
        listeners = listeners.drop("bucket")
        history = spark.read.parquet(table.history).where(F.col("bucket").isin(buckets)).select(*PLAYS_COLUMNS)
        renewed = summarize_sessions(sessionize(with_play_time(_of(history, listeners, "left_semi")), spec))
        renewed = renewed.withColumn("bucket", bucket_of("user_id"))
        stored = read_if_written(spark, table.sessions)
        if stored is not None:
            renewed = renewed.unionByName(_of(stored.where(F.col("bucket").isin(buckets)), listeners, "left_anti"))
        replace_buckets(renewed, table.sessions, batch_id)
    listeners.unpersist()


def start_refresh(spark: SparkSession, source: str, table: SessionTable, files_per_batch: int = 100):
    """Start taking the files that landed in ``source`` since the last run; returns the running query."""
    if exists(spark, table.history) and not exists(spark, table.checkpoint):
        raise ValueError(f"{table.root} has plays but no record of the files they came from")
    return (
        landed_plays_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: refresh_batch(table, batch, batch_id))
        .option("checkpointLocation", table.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def refresh_session_table(spark: SparkSession, source: str, table: SessionTable, files_per_batch: int = 100) -> DataFrame:
    """Bring the sessions table up to date with all files in ``source`` and return it."""
    start_refresh(spark, source, table, files_per_batch).awaitTermination()
    return table.read(spark)
