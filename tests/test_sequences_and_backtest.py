"""Title sequences against counting all short ones, hidden plays in the backtest, and names that differ only in looks."""

from __future__ import annotations

import collections
import itertools
import os
import random
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from cadenza.operators.catalog import match_catalog
from cadenza.operators.title_sequences import frequent_sequences
from cadenza.plans import backtest as backtests
from cadenza.plans.backtest import backtest
from cadenza.plans.session_analyses import load_plays, load_titles
from cadenza.plans.session_patterns import transition_counts
from cadenza.sources.tables import read_table


def test_sequences_equal_a_count_of_all_short_ones(spark):
    rng = random.Random(4)
    baskets = {b: [(rng.randint(1, 6), rng.choice("aabcd")) for _ in range(rng.randint(0, 7))] for b in range(60)}
    rows = [(b, t, x) for b, plays in baskets.items() for t, x in plays for _ in range(rng.randint(1, 2))]
    want = collections.Counter()
    for plays in baskets.values():
        held = set()
        for n in range(2, 7):
            for chosen in itertools.combinations(sorted(set(plays)), n):
                if all(a[0] < b[0] for a, b in itertools.pairwise(chosen)):
                    held.add(tuple(x for _, x in chosen))
        want.update(held)
    got = frequent_sequences(spark.createDataFrame(rows, "b int, t int, x string"), ["b"], "t", "x", 4).collect()
    assert {tuple(r["items"]): r["baskets"] for r in got} == {k: n for k, n in want.items() if n >= 4}
    assert all(r["size"] == len(r["items"]) for r in got)


def test_no_events_give_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], "b int, t int, x string"), ["b"], "t", "x", 2).collect() == []


def test_backtest_recommends_only_unheard_titles_and_judges_them_by_hidden_plays(spark, sf001, scratch_dir):
    plays = load_plays(spark, sf001).select("user_id", "play_time", "timestamp", "track_name")
    got = backtest(plays, os.path.join(scratch_dir, "backtest")).collect()
    rows = [r for r in plays.collect() if None not in (r.user_id, r.play_time, r.track_name)]
    end = max(r.play_time for r in rows)
    past, future = collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for r in rows:
        if (end - r.play_time).total_seconds() > 30 * 86400:
            past[r.user_id][r.track_name] += 1
        else:
            future[r.user_id].add(r.track_name)
    tested, popular = past.keys() & future.keys(), sum(past.values(), collections.Counter())
    ranking = sorted(popular, key=lambda t: (-popular[t], t.encode()))
    found = collections.defaultdict(dict)
    for r in got:
        found[r.model, r.user_id][r.rank] = r.track_name
        assert r.track_name in popular and r.track_name not in past[r.user_id] and r.hit == (r.track_name in future[r.user_id])
    assert found.keys() == {(m, u) for m in ("popular", "learned") for u in tested}
    for (model, user), titles in found.items():
        assert sorted(titles) == list(range(1, 11)) and len(set(titles.values())) == 10
        if model == "popular":
            assert list(dict(sorted(titles.items())).values()) == [t for t in ranking if t not in past[user]][:10]
    rates = {r.model: r.hit_rate for r in spark.read.parquet(os.path.join(scratch_dir, "backtest", "hit_rates")).collect()}
    assert rates == {m: len({r.user_id for r in got if r.model == m and r.hit}) / len(tested) for m in ("popular", "learned")}


def test_best_candidates_are_the_unheard_ones_of_highest_score(spark, monkeypatch):
    monkeypatch.setattr(backtests, "TITLES_AT_ONCE", 7)
    monkeypatch.setattr(backtests, "SCORES_AT_ONCE", 3)
    rng = np.random.default_rng(5)
    titles = {3 * i: rng.integers(-4, 5, 4).astype(float).tolist() for i in range(40)}
    people = [(u, rng.integers(-4, 5, 4).astype(float).tolist(), *(rng.choice(list(titles), n).tolist() for n in (9, 30))) for u in range(12)]
    people.append((99, [1.0] * 4, [0, 3], [3, 0, 0]))  # has heard every candidate
    listeners = spark.createDataFrame(people, "u int, p array<float>, had array<int>, near array<int>")
    got = backtests.best_candidates(listeners, spark.createDataFrame(list(titles.items()), "id int, features array<float>"), 5).collect()
    want = set()
    for u, p, had, near in people:
        scores = {i: float(np.dot(p, titles[i])) for i in set(near) - set(had)}
        least = min(sorted(scores.values(), reverse=True)[:5], default=0)
        want |= {(u, i, x) for i, x in scores.items() if x >= least}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_moves_between_titles_shuffle_the_plays_of_a_session_once(spark, sf0001):
    plan = transition_counts(load_titles(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    by_session = {x.split("hashpartitioning(")[1].split("), ")[0] for x in plan.splitlines() if "hashpartitioning(" in x and "session_id" in x}
    # The plays by session and hour; one row per hour by session, to find the next hour, and back.
    assert len(by_session) <= 3, by_session


def test_looks_of_a_name_do_not_change_its_match(spark, odd):
    plays, tracks = read_table(spark, odd, "listens").select("user_id", "artist_name", "track_id", "track_name").distinct(), read_table(spark, odd, "tracks")
    disguise = F.udf(lambda s: s and f"\t {unicodedata.normalize('NFD', s)}　", "string")
    changed = plays.withColumns({"artist_name": disguise("artist_name"), "track_name": disguise("track_name")})
    key = lambda row: tuple(str(x) for x in row)
    result = lambda found: sorted((key(r) for r in found.select("user_id", "track_id", "catalog_track_id", "matched_by").collect()))
    assert result(match_catalog(plays, tracks)) == result(match_catalog(changed, tracks))
    assert result(match_catalog(plays, tracks)) == result(match_catalog(plays, tracks, broadcast_rows=0))
