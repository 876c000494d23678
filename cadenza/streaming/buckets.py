"""Tables kept in buckets, of which a job replaces some and leaves the others' files alone.

Replacing files is not one step, so the new rows are first written in full beside the table. A run that stops
while buckets are being put in place leaves a complete copy, and the next run finishes from it before it
reads the table. The copy of one replacement is overwritten by the next, so it never grows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.workspace import is_complete, read_if_written

BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def finish_replacement(spark: SparkSession, table: str, repeated: int | None = None) -> None:
    """Put a complete copy in place that an earlier run has not, or that belongs to a ``repeated`` batch.

    The copy is always that of the last replacement, so putting it in place again does no harm.
    """
    if not is_complete(spark, f"{table}_staging/rows"):
        return
    staged = spark.read.parquet(f"{table}_staging/rows")
    copy, done = staged.select("_copy").first(), read_if_written(spark, f"{table}_staging/done")
    if copy is None or (done is not None and done.first() == copy and copy[0].split(":")[0] != str(repeated)):
        return
    (
        staged.drop("_copy")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )
    spark.createDataFrame([copy], "_copy string").write.mode("overwrite").parquet(f"{table}_staging/done")


def replace_buckets(rows: DataFrame, table: str, batch_id: int) -> None:
    """Make ``rows`` the whole content of every ``bucket`` that they have in the Parquet table ``table``.

    Rows are gathered by bucket first, or every task would write a small file into each bucket.
    """
    rows.repartition("bucket").withColumn("_copy", F.lit(f"{batch_id}:{uuid.uuid4().hex}")).write.mode("overwrite").parquet(f"{table}_staging/rows")
    finish_replacement(rows.sparkSession, table)
