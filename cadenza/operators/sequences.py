"""Ordered neighbours inside a group without sorting a whole group in one task.

``Window.partitionBy(group).orderBy(t)`` with ``lead`` is the textbook way to find each row's
successor, but a single group (a long session of a very active user) then lands in one task.
Here the group's timeline is cut into time chunks: ``lead`` runs inside (group, chunk), and
the last row of a chunk takes the first row of the group's next non-empty chunk from a small
per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_seconds

DEFAULT_CHUNK_SECONDS = 3600


def chunk_of(time_col: str, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """The number of the time chunk that holds a time."""
    return F.floor(epoch_seconds(time_col) / F.lit(seconds))


def with_next(
    rows: DataFrame,
    group: Sequence[str],
    time_col: str,
    payload: Sequence[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    chunk: str | None = None,
) -> DataFrame:
    """Add ``next_<time_col>`` and ``next_<p>`` for every payload column.

    ``rows`` must be unique per (group, time) and carry no NULL time. The successor is the row
    with the next greater time in the same group; NULL for the group's last row. Rows that are already
    shuffled by group and chunk name the column of their ``chunk_of`` the time, and stay where they are.
    """
    group = list(group)
    payload = list(payload)
    chunked = rows.withColumnRenamed(chunk, "_chunk") if chunk else rows.withColumn("_chunk", chunk_of(time_col, chunk_seconds))
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy(time_col)
    local = chunked.withColumn(f"next_{time_col}", F.lead(time_col).over(in_chunk))
    for p in payload:
        local = local.withColumn(f"next_{p}", F.lead(p).over(in_chunk))

    first = F.min_by(F.struct(time_col, *payload), F.col(time_col))
    summary = chunked.groupBy(*group, "_chunk").agg(first.alias("_first"))
    by_chunk = Window.partitionBy(*group).orderBy("_chunk")
    summary = summary.select(*group, "_chunk", F.lead("_first").over(by_chunk).alias("_following"))

    joined = local.join(summary, [*group, "_chunk"], "inner").withColumn(
        "_last_in_chunk", F.col(f"next_{time_col}").isNull()
    )
    out = joined
    for c in [time_col, *payload]:
        out = out.withColumn(
            f"next_{c}", F.when(F.col("_last_in_chunk"), F.col(f"_following.{c}")).otherwise(F.col(f"next_{c}"))
        )
    return out.drop("_chunk", "_following", "_last_in_chunk")
