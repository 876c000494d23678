"""Upsert feed deliveries into a play store keyed by play_uid.

The store keeps, per play, its latest delivery (greatest arrived_at, then feed_partition,
then feed_offset) and the set of (feed_partition, feed_offset) positions it was delivered
at. Merging takes the greater delivery and the union of positions, both of which give the
same result when a batch is applied again, so replays and retried batches change nothing.

The store is hash-partitioned into buckets of play_uid. A batch rewrites only the buckets
its plays fall in: they are read, merged with the batch and replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.streaming.feed import CONTENT, read_feed_stream
from cadenza.streaming.buckets import bucket_of, finish_replacement, replace_buckets
from cadenza.workspace import read_if_written


def deliveries_by_play(batch: DataFrame) -> DataFrame:
    """One row per play_uid of a batch: latest delivery and delivered positions."""
    latest = F.max(F.struct("arrived_at", "feed_partition", "feed_offset", *CONTENT)).alias("latest")
    positions = F.array_sort(F.collect_set(F.struct("feed_partition", "feed_offset"))).alias("positions")
    return batch.groupBy("play_uid").agg(latest, positions).withColumn("bucket", bucket_of("play_uid"))


def merge_deliveries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two delivery summaries (same columns) into one row per play_uid."""
    both = stored.select("play_uid", "latest", "positions", "bucket").unionByName(incoming)
    return both.groupBy("play_uid", "bucket").agg(
        F.max("latest").alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("positions"),
    )


def upsert_batch(store_path: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch of feed records to the store at ``store_path``.

    Batches may come again and in any order, as merging one that is already there changes nothing.
    """
    spark = batch.sparkSession
    finish_replacement(spark, store_path, batch_id)
    incoming = deliveries_by_play(batch).persist()
    merged, stored = incoming, read_if_written(spark, store_path)
    if stored is not None:
        touched = incoming.select("bucket").distinct()
        merged = merge_deliveries(stored.join(F.broadcast(touched), "bucket", "left_semi"), incoming)
    replace_buckets(merged, store_path, batch_id)
    incoming.unpersist()


def run_store_job(spark: SparkSession, source: str, store_path: str, checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Stream the feed into the store, one upsert per micro-batch, until the landed feed is done.

    An upsert reads and writes the buckets it touches whole, so a long feed is best taken in large batches
    (``files_per_batch=None``).
    """
    query = (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: upsert_batch(store_path, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store as one row per play: the latest delivery's values, its arrival and delivery count."""
    store = spark.read.parquet(store_path)
    return store.select(
        "play_uid",
        *[F.col(f"latest.{c}").alias(c) for c in CONTENT],
        F.col("latest.arrived_at").alias("last_arrived_at"),
        F.size("positions").cast("long").alias("deliveries"),
    )
