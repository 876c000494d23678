"""Approximate and iterative analyses, checked against exact brute force on small tables."""

from __future__ import annotations

import itertools

import numpy as np

from cadenza.plans import play_analyses, session_analyses, session_patterns
from cadenza.plans.sql_common import TIMED
from tests.support import duck


def test_listeners_per_track_within_five_percent(spark, odd):
    got = {r.track_name: r.listeners for r in play_analyses.approx_listeners_per_track(spark, odd).collect()}
    exact = dict(
        duck(odd)
        .execute(
            "SELECT track_name, count(DISTINCT user_id) FROM listens "
            "WHERE user_id IS NOT NULL AND track_name IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_daily_listeners_within_five_percent_and_roll_up(spark, odd):
    got = {r.day: r.listeners for r in play_analyses.approx_daily_listeners(spark, odd).collect()}
    exact = dict(
        duck(odd)
        .execute(
            "WITH " + TIMED + " SELECT CAST(play_time AS DATE), count(DISTINCT user_id) FROM secs "
            "WHERE play_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    months = play_analyses.roll_up_listener_sketches(play_analyses.daily_listener_sketches(spark, odd)).collect()
    assert sum(r.listeners for r in months) > 0


def test_heavy_hitters_bounds(spark, odd):
    con = duck(odd)
    n = con.execute("SELECT count(*) FROM listens").fetchall()[0][0]
    exact = dict(con.execute("SELECT track_name, count(*) FROM listens WHERE track_name IS NOT NULL GROUP BY 1").fetchall())
    got = {r.track_name: r.est_plays for r in play_analyses.approx_heavy_hitter_tracks(spark, odd).collect()}
    assert {k for k, v in exact.items() if v >= 0.001 * n} <= set(got)
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0005 * n for k, v in got.items())


def test_session_size_quantiles_rank_error(spark, odd):
    sizes = sorted(r.track_count for r in session_analyses.session_sizes(spark, odd).collect())
    n = len(sizes)
    for r in session_analyses.approx_session_size_quantiles(spark, odd).collect():
        assert r.track_count in sizes
        lo = sizes.index(r.track_count)
        hi = n - 1 - sizes[::-1].index(r.track_count)
        target = r.quantile * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_transition_rank_is_the_fixed_point(spark, sf0001):
    got = {r.track_name: r.score for r in session_patterns.track_transition_rank(spark, sf0001).collect()}
    edges = duck(sf0001).execute("WITH " + session_patterns._TRANSITIONS_CTE + " SELECT * FROM moves").fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    p = np.zeros((n, n))
    for a, b, c in edges:
        p[idx[a], idx[b]] += c
    out = p.sum(1)
    dangling = out == 0
    p[~dangling] /= out[~dangling, None]
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = 0.15 / n + 0.85 * (p.T @ x + x[dangling].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - x[idx[v]]) / x[idx[v]] for v in nodes) < 1e-4


def test_frequent_track_sets_are_complete_and_exact(spark, sf0001):
    got = {tuple(r.items): (r.size, r.sessions) for r in session_patterns.frequent_track_sets(spark, sf0001).collect()}
    rows = duck(sf0001).execute(
        "WITH "
        + session_patterns.sessionized(20)
        + " SELECT list(DISTINCT track_name) FROM sessionized WHERE user_id IS NOT NULL AND track_name IS NOT NULL"
        " GROUP BY user_id, session_id"
    ).fetchall()
    baskets = [set(r[0]) for r in rows]
    need = max(2, -(-5 * len(baskets) // 1000))
    counts: dict[tuple, int] = {}
    for b in baskets:
        for size in (1, 2, 3):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] = counts.get(combo, 0) + 1
    want = {k: v for k, v in counts.items() if v >= need}
    assert {k for k in got if len(k) <= 3} == set(want)
    assert all(got[k] == (len(k), v) for k, v in want.items())
