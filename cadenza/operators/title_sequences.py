"""Frequent sequences: items that many baskets hold in the same order, with or without others in between."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = "items array<string>, size int, baskets bigint"


def frequent_sequences(events: DataFrame, basket: Sequence[str], time: str, item: str, least: int, longest: int = 1000) -> DataFrame:
    """Every sequence of two or more items that at least ``least`` baskets hold at strictly increasing times.

    ``events`` has the columns of ``basket``, ``time`` and ``item``, none of them null; repeated rows do not matter.
    Returns ``items`` in order, their number ``size``, and ``baskets``. Items that too few baskets hold cannot be
    part of a result, so they go before the sequences are put together, which keeps these short.
    """
    keys = list(basket)
    once = events.select(*keys, time, item).distinct()
    common = once.select(*keys, item).distinct().groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    # Items at one instant have no order: they form one step of the sequence.
    steps = once.join(common.select(item), item).groupBy(*keys, time).agg(F.collect_list(item).alias("step"))
    ordered = steps.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(time, "step"))).alias("steps"))
    sequences = ordered.select(F.col("steps.step").alias("sequence")).persist()
    n = sequences.count()
    if not n:
        return events.sparkSession.createDataFrame([], EMPTY)
    # Half a basket below the wanted count survives the rounding of the share.
    found = PrefixSpan(minSupport=max(0.0, (least - 0.5) / n), maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    single = F.forall("sequence", lambda step: F.size(step) == 1) & (F.size("sequence") > 1)
    return found.where(single).select(F.flatten("sequence").alias("items"), F.size("sequence").alias("size"), F.col("freq").alias("baskets"))
