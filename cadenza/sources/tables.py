"""Staged tables: the play log's fixed schema and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The play log: six nullable text columns bound by position.
PLAYS_COLUMNS = ["user_id", "timestamp", "artist_id", "artist_name", "track_id", "track_name"]
PLAYS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PLAYS_COLUMNS])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a staged Parquet directory (schema from the file footers)."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with Snappy Parquet; no shuffle unless the caller partitions."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
