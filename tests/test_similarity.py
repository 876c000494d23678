"""Similar sets: planted pairs are found and scored exactly among many that share common items only."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cadenza.operators.similarity import minhash_signatures, similar_sets


def _sets(spark):
    chance = random.Random(3)
    sets = {f"s{i:04d}": {*range(8), *chance.sample(range(100, 100_000), 40)} for i in range(600)}
    for i in range(0, 100, 2):  # every second set of the first hundred shares 30 of 40 items with the next
        a, b = f"s{i:04d}", f"s{i + 1:04d}"
        sets[b] = {*sorted(sets[a])[:38], *chance.sample(range(200_000, 300_000), 10)}
    rows = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "k string, v array<long>")
    return sets, rows.select("k", F.transform("v", lambda x: F.xxhash64(x)).alias("v"))


def test_planted_pairs_are_found_and_scored_exactly(spark):
    sets, rows = _sets(spark)
    got = {(r.a, r.b): r.jaccard for r in similar_sets(rows, "k", "v", 0.3).collect()}
    assert set(got) == {(f"s{i:04d}", f"s{i + 1:04d}") for i in range(0, 100, 2)}
    assert all(abs(j - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-12 for (a, b), j in got.items())


def test_common_items_alone_make_few_candidates(spark):
    """All 180,000 pairs share eight items; bands of two hashes took a tenth of them as candidates."""
    _, rows = _sets(spark)
    banded = minhash_signatures(rows, "k", "v").select("entity", F.explode("bands").alias("band"))
    pairs = banded.join(banded.withColumnRenamed("entity", "other"), "band").where("entity < other")
    assert pairs.select("entity", "other").distinct().count() < 2_500
