"""Comparing all members of a group with each other, in tasks of bounded size.

A group that is larger than a block is dealt out to blocks, and every pair of blocks is a task of
its own. So one group may hold any share of the rows without meeting in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_tasks(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Add ``task`` (long), ``block`` and ``cross`` to ``members``, repeating rows as needed.

    Rows of ``group`` that share a task are to be compared: all of them, or only those of
    different ``block`` where ``cross`` is true. Each pair of the group's members meets in exactly
    one task. ``member`` decides the block of a row.
    """
    large = members.groupBy(group).agg(F.count("*").alias("n")).where(F.col("n") > size)
    large = large.select(group, F.ceil(F.col("n") / size).cast("int").alias("blocks"))
    out = members.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    out = out.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    out = out.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return out.withColumns(
        {
            "task": F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")),
            "cross": F.col("block") != F.col("other"),
        }
    ).drop("blocks", "other")


def together(rows: DataFrame, *order: str) -> DataFrame:
    """Bring the rows of each ``task`` into one partition, next to each other."""
    return rows.repartition("task").sortWithinPartitions("task", *order)


def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one task after the other, from batches sorted by ``task``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("task").to_numpy()
        start = 0
        while start < len(keys):
            end = start + int((keys[start:] == keys[start]).argmin() or len(keys) - start)
            if held and held[-1].column("task")[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held)
