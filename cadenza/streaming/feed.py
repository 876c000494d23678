"""The play feed as a Structured Streaming job with exactly-once outputs.

One streaming query reads the feed in arrival order and, per micro-batch (``foreachBatch``), stores

* ``positions`` - every record once per (feed_partition, feed_offset);
* ``plays`` - the batch's earliest delivery of each play_uid.

Reading merges the batches: a replayed record is shown once, and of several deliveries of a play
the earliest counts (least arrived_at, then feed_partition, then feed_offset), in whichever order
they were processed. Late plays and the counts per window follow from the merged plays, so a
delivery that overtook an earlier one never leaves a wrong count behind.

Batch ``b`` goes to ``<table>/batch=b`` with overwrite and reads nothing of other batches, so its cost
does not grow with what is stored. A batch that runs again after a failure rewrites exactly what it
wrote before, and the checkpoint makes the source resume after the last committed batch: no record
is lost or shown twice across stops.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.time import epoch_seconds
from cadenza.workspace import is_file

FEED_SCHEMA = T.StructType(
    [
        T.StructField("play_uid", T.StringType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
    ]
)
CONTENT = ["user_id", "played_at", "artist_id", "artist_name", "track_id", "track_name"]
POSITION = ["feed_partition", "feed_offset"]
LATE_AFTER_SECONDS = 24 * 3600
# Files count as new whatever their modification time; by default a stream skips those a week older than the newest.
ANY_AGE = "36500d"
# Every batch has a fixed cost, so a backlog of many small files is taken in batches of this size.
BATCH_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class FeedStore:
    """Folders of the feed job's outputs below one root."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def source_path(spark: SparkSession, path: str) -> str:
    """A streaming file source needs a folder or a glob; a single file becomes a glob of itself."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """The feed as a stream of Parquet files, taken in file order.

    A batch takes ``files_per_batch`` files, or with None as many as make up ``BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option(*limit)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_path(spark, path))
    )


def _together(records: DataFrame, *key: str) -> DataFrame:
    """Records shuffled by a key that few of them share.

    Merging them before the shuffle as well would sort them twice and leave out next to none.
    """
    return records.repartition(*key)


def earliest_deliveries(records: DataFrame, content: Sequence[str] = CONTENT) -> DataFrame:
    """One row per play_uid from its earliest delivery, with ``first_arrived_at`` and the columns ``content``."""
    first = F.min(F.struct("arrived_at", *POSITION, *content)).alias("d")
    return _together(records, "play_uid").groupBy("play_uid").agg(first).select(
        "play_uid", *[F.col(f"d.{c}").alias(c) for c in content], F.col("d.arrived_at").alias("first_arrived_at")
    )


def _delay_micros() -> F.Column:
    return F.unix_micros("first_arrived_at") - F.unix_micros("played_at")


def delay_seconds() -> F.Column:
    """Whole seconds from played_at to first_arrived_at, rounded down."""
    return F.floor(_delay_micros() / F.lit(1_000_000))


def is_late() -> F.Column:
    """Whether more than a day, to the microsecond, lies between the play and its arrival."""
    return _delay_micros() > LATE_AFTER_SECONDS * 1_000_000


def on_time(plays: DataFrame) -> DataFrame:
    """Timed plays that reached the feed at most a day after they happened."""
    return plays.where(F.col("played_at").isNotNull() & ~is_late())


def _bucket(seconds: int) -> F.Column:
    sec = epoch_seconds("played_at")
    return F.timestamp_seconds(sec - F.pmod(sec, F.lit(seconds)))


def process_batch(store: FeedStore, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch (idempotent for a given batch id).

    The batch's files are read for each table: that takes less time than to keep all columns in memory.
    """
    first = F.min(F.struct("arrived_at", *POSITION, *CONTENT)).alias("d")
    plays = _together(batch, "play_uid").groupBy("play_uid").agg(first).select("play_uid", "d.*")
    stored = {"positions": _together(batch, *POSITION).dropDuplicates(POSITION), "plays": plays}
    for name, rows in stored.items():
        rows.write.mode("overwrite").parquet(f"{store.table(name)}/batch={batch_id}")


def start_feed_job(spark: SparkSession, source: str, store: FeedStore, files_per_batch: int | None = 1):
    """Start the feed job over what has landed so far; returns the running streaming query."""
    return (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(store, df, batch_id))
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_feed_job(spark: SparkSession, source: str, store: FeedStore, files_per_batch: int | None = 1) -> None:
    """Process everything that has landed and stop; rerunning continues where it stopped."""
    start_feed_job(spark, source, store, files_per_batch).awaitTermination()


def _counts(plays: DataFrame, start: str, seconds: int, key: str) -> DataFrame:
    """On-time plays per window of so many seconds and ``key``."""
    known = on_time(plays).where(F.col(key).isNotNull())
    return known.groupBy(_bucket(seconds).alias(start), key).agg(F.count(F.lit(1)).alias("plays"))


def read_output(spark: SparkSession, store: FeedStore, name: str) -> DataFrame:
    """An output of the feed job over all committed batches.

    ``positions`` and ``plays`` are the merged tables; ``late`` has the plays that reached the feed more than
    a day after they happened, ``hourly`` and ``quarters`` the counts of the others per hour or quarter
    of an hour and title, and ``active`` those per hour and user.
    """
    if name == "positions":
        return spark.read.parquet(store.table(name)).drop("batch").dropDuplicates(POSITION)
    plays = spark.read.parquet(store.table("plays"))
    if name == "plays":
        return earliest_deliveries(plays)
    if name == "late":
        late = earliest_deliveries(plays, ["user_id", "played_at"]).where(F.col("played_at").isNotNull() & is_late())
        return late.select("play_uid", "user_id", "played_at", "first_arrived_at", delay_seconds().alias("delay_s"))
    windows = {"hourly": ("window_start", 3600, "track_name"), "quarters": ("quarter_start", 900, "track_name"), "active": ("window_start", 3600, "user_id")}
    start, seconds, key = windows[name]
    return _counts(earliest_deliveries(plays, ["played_at", key]), start, seconds, key)
