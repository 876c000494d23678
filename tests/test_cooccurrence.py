"""Pairs of items against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cadenza.operators import cooccurrence


def test_top_pairs_are_exact_and_read_the_baskets_once(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "START_ITEMS", 2)
    baskets = {b: {f"t{b % m}" for m in range(1, 12)} for b in range(60)}
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(item):
        read.add(1)
        return item

    rows = [(b, x) for b, items in baskets.items() for x in sorted(items)]
    items = spark.createDataFrame(rows, "b int, item string").select("b", seen("item").alias("item"))
    got = [tuple(r) for r in cooccurrence.top_pairs(items, ["b"], "item", 20).collect()]
    assert got == [(*pair, n) for pair, n in sorted(want.items(), key=lambda x: (-x[1], x[0]))[:20]]
    assert read.value <= 2 * len(rows)  # a filter on the item may ask for it a second time
