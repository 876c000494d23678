"""Sessions and the rankings over them: edge cases built here, and reference SQL on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.operators.rankings import top_items_in_top_sessions
from cadenza.operators.sessions import SessionSpec, session_bounds, session_totals_by_gap, sessionize, with_play_time
from cadenza.plans import session_analyses as sa
from cadenza.sources.tables import PLAYS_SCHEMA
from tests.support import assert_same, duck


def _plays(spark, rows):
    full = [(u, t, None, None, None, n) for u, t, n in rows]
    return with_play_time(spark.createDataFrame(full, PLAYS_SCHEMA))


# Made-up plays for the tests: gap boundaries, fractional seconds and a zone offset.
GAPS = [
    ("u1", "2009-05-04T10:00:00Z", "A"),
    ("u1", "2009-05-04T10:20:00Z", "B"),
    ("u1", "2009-05-04T10:39:59Z", "A"),
    ("u1", "2009-05-04T11:00:00Z", "C"),
    ("u2", "2009-05-04T10:00:00.100Z", "A"),
    ("u2", "2009-05-04T10:20:00.900Z", "B"),
    ("u2", "2009-05-04T10:40:01.000Z", "C"),
    ("u3", "2009-05-04T23:55:00Z", "B"),
    ("u3", "2009-05-05T02:05:00+02:00", "D"),
]

# Made-up plays: a NULL user, untimed and junk times, a missing title, one repeated instant.
NULLS = [
    (None, "2009-05-04T10:00:00Z", "X"),
    (None, "2009-05-04T10:01:00Z", "X"),
    (None, "2009-05-04T10:02:00Z", "X"),
    (None, "2009-05-04T10:03:00Z", "X"),
    ("u1", None, "A"),
    ("u1", "not-a-time", "A"),
    ("u1", "2009-02-30T00:00:00Z", None),
    ("u1", "2009-05-04T10:00:00Z", "B"),
    ("u1", "2009-05-04T10:00:00Z", "B"),
]


def _ids(df):
    return sorted((r.user_id, r.timestamp, r.session_id) for r in df.collect())


def test_gap_boundaries_whole_seconds_and_offsets(spark):
    got = {(r.user_id, r.timestamp): r.session_id for r in sessionize(_plays(spark, GAPS)).collect()}
    assert [got[("u1", t)] for _, t, _ in GAPS[:4]] == [1, 1, 1, 2]
    assert [got[("u2", t)] for _, t, _ in GAPS[4:7]] == [1, 1, 2]
    assert [got[("u3", t)] for _, t, _ in GAPS[7:]] == [1, 1]


def test_gap_rankings(spark):
    plays = _plays(spark, GAPS)
    two = top_items_in_top_sessions(plays, n_sessions=2).collect()
    assert [(r.track_name, r["count"]) for r in two] == [("A", 3), ("B", 2)]
    fifty = top_items_in_top_sessions(plays).collect()
    assert [(r.track_name, r["count"]) for r in fifty] == [("A", 3), ("B", 3), ("C", 2), ("D", 1)]


def test_untimed_plays_form_session_k_and_null_user_is_one_user(spark):
    got = sessionize(_plays(spark, NULLS)).collect()
    by = sorted(((r.user_id or "~"), r.timestamp or "", r.session_id) for r in got)
    assert [s for u, _, s in by if u == "~"] == [1, 1, 1, 1]
    u1 = {t: s for u, t, s in by if u == "u1"}
    assert u1[""] == 3 and u1["not-a-time"] == 3 and u1["2009-02-30T00:00:00Z"] == 3
    assert u1["2009-05-04T10:00:00Z"] == 4


@pytest.mark.parametrize(
    "kept,expected",
    [(1, []), (2, [("A", 2), (None, 1)]), (50, [("A", 2), ("B", 2), (None, 1)])],
)
def test_null_user_session_takes_a_place_but_selects_nothing(spark, kept, expected):
    rows = top_items_in_top_sessions(_plays(spark, NULLS), n_sessions=kept).collect()
    assert [(r.track_name, r["count"]) for r in rows] == expected


def test_titles_compared_exactly(spark):
    # Made-up titles: equal up to case and accents, which must stay apart.
    rows = [
        ("u1", "2009-05-04T10:00:00Z", "Intro"),
        ("u1", "2009-05-04T10:03:00Z", "Intro"),
        ("u1", "2009-05-04T10:06:00Z", "intro"),
        ("u1", "2009-05-04T10:09:00Z", "Été"),
    ]
    got = top_items_in_top_sessions(_plays(spark, rows)).collect()
    assert [(r.track_name, r["count"]) for r in got] == [("Intro", 2), ("intro", 1), ("Été", 1)]


def test_both_default_limits(spark):
    rows = []
    for i in range(1, 61):
        for j in range(i):
            rows.append((f"u{i:02d}", f"2009-05-04T10:{j:02d}:00Z", f"t{j % 12:02d}"))
    got = top_items_in_top_sessions(_plays(spark, rows)).collect()
    want = [170, 166, 162, 158, 154, 150, 146, 142, 138, 134]
    assert [(r.track_name, r["count"]) for r in got] == [(f"t{j:02d}", c) for j, c in enumerate(want)]


def test_chunking_does_not_change_sessions(spark, odd):
    plays = sa.load_plays(spark, odd)
    hourly = sessionize(plays, SessionSpec(chunk_seconds=3600))
    coarse = sessionize(plays, SessionSpec(chunk_seconds=10**9))
    cols = [F.col(c) for c in plays.columns] + [F.col("session_id")]
    assert hourly.select(cols).exceptAll(coarse.select(cols)).count() == 0
    assert coarse.select(cols).exceptAll(hourly.select(cols)).count() == 0


def test_sizes_sum_to_rows_and_larger_gap_never_adds_sessions(spark, odd):
    plays = sa.load_plays(spark, odd).select("user_id", "play_time", "timestamp", "track_name")
    n = plays.count()
    counts = []
    for gap in (5, 20, 720):
        b = session_bounds(plays, SessionSpec(gap_minutes=gap))
        assert b.agg(F.sum("track_count")).first()[0] == n
        counts.append(b.count())
    assert counts == sorted(counts, reverse=True)


def test_totals_by_gap_equal_the_sessions_and_never_copy_plays(spark, odd):
    plays = sa.load_plays(spark, odd).select("user_id", "play_time", "timestamp", "track_name")
    gaps = [1, 20, 59, 60, 720]
    for chunk in (600, 3600):
        totals = session_totals_by_gap(plays, gaps, SessionSpec(chunk_seconds=chunk))
        want = []
        for gap in gaps:
            sizes = session_bounds(plays, SessionSpec(gap_minutes=gap))
            want.append((gap, *sizes.agg(F.count("*"), F.max("track_count"), F.sum("track_count")).first()))
        assert sorted(tuple(r) for r in totals.collect()) == want
        # Only the one row of the result is taken apart into a row per gap.
        assert totals._jdf.queryExecution().optimizedPlan().toString().count("Generate") == 1
    assert session_totals_by_gap(plays.limit(0), gaps).count() == 0


SESSION_QUERIES = [
    ("sessionize_listens", False),
    ("session_sizes", False),
    ("top_sessions", True),
    ("top_tracks_in_top_sessions", True),
    ("top_tracks_in_top_sessions_long_gap", True),
    ("top_artists_in_top_sessions", True),
    ("top_track_identities_in_top_sessions", True),
]


@pytest.mark.parametrize("name,ordered", SESSION_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, ordered, which):
    folder = request.getfixturevalue(which)
    df = getattr(sa, name)(spark, folder)
    assert_same(df, duck(folder), getattr(sa, name.upper() + "_SQL"), ordered=ordered)
