"""Items that occur together in baskets (sessions as sets of titles).

``top_pairs`` finds the k pairs shared by most baskets without forming every pair of every
basket. A pair can be in at most as many baskets as its rarer item, so pairs with count >= t
only involve items whose own basket count is >= t. Starting from a high threshold (the count
of the few most frequent items), only pairs of those items are formed and counted; the
threshold is lowered until at least k pairs reach it. The answer is exact: every pair at or
above the final threshold has been counted, and the k-th best pair is among them.

``frequent_itemsets`` runs Spark ML's parallel FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, number_rows, top_k
from cadenza.workspace import run_folder

START_ITEMS = 64
GROWTH = 4


def basket_items(rows: DataFrame, basket: Sequence[str], item: str) -> DataFrame:
    """Distinct (basket, item) rows with a non-NULL item."""
    return rows.where(F.col(item).isNotNull()).select(*basket, item).distinct()


def top_pairs(items: DataFrame, basket: Sequence[str], item: str, k: int) -> DataFrame:
    """The ``k`` item pairs (item_a < item_b) in most baskets, ties by item_a then item_b.

    ``items`` holds distinct (basket, item) rows. Returns ``item_a, item_b, baskets``.

    The rows are worked out once and stored with a number in place of each item, the most frequent first. Every
    round reads only the items frequent enough for its threshold.
    """
    spark, folder = items.sparkSession, run_folder(items.sparkSession, "pairs")
    items.select(*basket, item).dropna().write.parquet(f"{folder}/items")
    rows = spark.read.parquet(f"{folder}/items")
    freq = number_rows(rows.groupBy(item).agg(F.count(F.lit(1)).alias("f")), [desc("f"), asc(item)], "n")
    freq.write.parquet(f"{folder}/numbers")
    freq = spark.read.parquet(f"{folder}/numbers")
    rows.join(freq, item).select(*basket, "n", "f").write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    n_items = freq.count()
    want = START_ITEMS
    while True:
        threshold = freq.where(F.col("n") <= want).agg(F.min("f")).first()[0] or 1
        together = numbered.where(F.col("f") >= threshold).groupBy(*basket).agg(F.collect_list("n").alias("ns"))
        a = together.where(F.size("ns") > 1).select(F.explode("ns").alias("a"), "ns")
        pairs = a.select("a", F.explode("ns").alias("b")).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
        pairs = pairs.where(F.col("baskets") >= threshold).cache()
        if want >= n_items or threshold <= 1 or pairs.count() >= k:
            break
        pairs.unpersist()
        want *= GROWTH
    names = freq.select("n", item)
    named = pairs.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b")
    named = named.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"), "baskets")
    return top_k(named, [desc("baskets"), asc("item_a"), asc("item_b")], k)


def frequent_itemsets(baskets: DataFrame, items_col: str, min_count: int, partitions: int | None = None) -> DataFrame:
    """Every item set contained in at least ``min_count`` baskets: ``items`` (sorted), ``size``, ``sessions``.

    ``baskets`` holds one array of distinct items per basket.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, sessions bigint")
    # FP-growth keeps sets with count >= ceil(minSupport * n); half a basket below the
    # wanted count survives floating-point rounding.
    fp = FPGrowth(itemsCol=items_col, minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    sets = fp.fit(baskets).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").alias("sessions")
    )
