"""Components of items that share baskets, against union-find over every pair."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from cadenza.operators.graphs import shared_basket_components


def _by_every_pair(rows, at_least):
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    label = {item: item for _, item in rows}
    shared = Counter(pair for held in baskets.values() for pair in itertools.combinations(sorted(held), 2))
    for (a, b), n in shared.items():
        if n >= at_least and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {item: low if x == high else x for item, x in label.items()}
    return label


@pytest.mark.parametrize("hubs", [1, 4])
def test_no_link_is_missed(spark, hubs):
    chance = random.Random(5)
    rows = {("all", f"i{i:03d}") for i in range(150)}  # one basket holds every item
    for basket in range(90):
        group = basket % 6 * 25
        rows |= {(f"b{basket:02d}", f"i{group + int(25 * chance.random() ** 2):03d}") for _ in range(5)}
        rows.add((f"b{basket:02d}", f"i{chance.randrange(150):03d}"))
    want = _by_every_pair(rows, 3)
    assert 10 < len(set(want.values())) < 140
    got = shared_basket_components(spark.createDataFrame(sorted(rows), "b string, i string"), "b", "i", 3, hubs)
    assert {r.v: r.label for r in got.collect()} == want


def test_large_baskets_do_not_form_every_pair(spark):
    """Three baskets of 30,000 items would give 1,350 million pairs."""
    items = spark.range(30_000).selectExpr("explode(array('x', 'y', 'z')) AS b", "format_string('%05d', id) AS i")
    got = shared_basket_components(items, "b", "i", 3)
    assert got.count() == 30_000 and {r.label for r in got.select("label").distinct().collect()} == {"00000"}
