"""Deterministic ordering and top-k helpers.

Text keys sort ascending in code-point order (Spark compares UTF-8 bytes, which agrees with
code points) with NULL last; counts sort descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.workspace import checkpoint_root


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add each row's place (from 1) in a total ``order``, without bringing all rows into one task.

    The rows are sorted in ranges. A row's place is its place in its range plus the sizes of the ranges
    before it. The sorted rows are checkpointed, so that sizes and places belong to the same ranges.
    """
    checkpoint_root(df.sparkSession)
    part = F.spark_partition_id()
    at = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)  # the id holds the partition above bit 33
    placed = df.orderBy(*order).withColumns({"_part": part, "_at": at}).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return placed.join(F.broadcast(bases), "_part").withColumn(name, F.col("_base") + F.col("_at") + 1).drop("_part", "_at", "_base")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top-k: each partition keeps its k best rows and the driver merges them.

    ``orderBy().limit()`` plans as TakeOrderedAndProject, so no full sort and no shuffle of
    the input happens; at most ``k`` rows per partition travel.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    split_by: Sequence[str] | None = None,
    splits: int = 0,
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order`` and number them 1..k.

    With ``splits > 0`` a group is first cut into ``splits`` slices by a hash of
    ``split_by``; each slice keeps its own top k and only those candidates meet in the
    final ranking. A group holding a large share of all rows then never lands whole in one
    task. The result is exact: the global top k of a group is contained in the union of its
    slices' top k.
    """
    group = list(group)
    order = list(order)
    if splits and split_by:
        slice_col = "_slice"
        sliced = df.withColumn(
            slice_col, F.pmod(F.xxhash64(*[F.col(c) for c in split_by]), F.lit(splits))
        )
        w_slice = Window.partitionBy(*group, slice_col).orderBy(*order)
        df = (
            sliced.withColumn("_slice_rank", F.row_number().over(w_slice))
            .where(F.col("_slice_rank") <= k)
            .drop(slice_col, "_slice_rank")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
