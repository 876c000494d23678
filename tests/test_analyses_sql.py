"""Every analysis with reference SQL matches it on the regular and on the dirty tables."""

from __future__ import annotations

import pytest

from cadenza.plans import audience, basics, erasure, play_analyses, quality, royalties, session_analyses, session_patterns
from tests.support import assert_same, duck

# (module, analysis, rows come in a defined order)
CASES = [
    (basics, "session_gaps", False),
    (basics, "session_steps", False),
    (basics, "plays_in_top_sessions", False),
    (basics, "table_preview", True),
    (basics, "top_tracks", True),
    (basics, "track_counts_report", False),
    (audience, "monthly_audience_cube", False),
    (audience, "listener_churn", False),
    (audience, "peak_concurrent_sessions", False),
    (royalties, "monthly_royalty_split", False),
    (erasure, "erase_listeners", False),
    (session_analyses, "longest_session_per_user", False),
    (session_analyses, "session_size_histogram", False),
    (session_analyses, "session_gap_sweep", False),
    (session_analyses, "top_sessions_by_duration", True),
    (session_analyses, "monthly_top_tracks_in_top_sessions", False),
    (session_analyses, "listener_demographic_sessions", False),
    (session_patterns, "session_summaries", False),
    (session_patterns, "user_listening_summary", False),
    (session_patterns, "session_openers", True),
    (session_patterns, "repeat_plays_in_session", False),
    (session_patterns, "track_transitions", True),
    (session_patterns, "session_track_pairs", True),
] + [
    (play_analyses, name, False)
    for name in [
        "track_play_counts",
        "dedupe_listens",
        "duplicate_listen_groups",
        "artist_reach",
        "artist_name_variants",
        "catalog_orphans",
        "catalog_track_popularity",
        "enrich_listens",
        "match_plays_to_catalog",
        "track_name_variants",
        "normalized_track_counts",
        "top_tracks_per_user",
        "artist_loyalty",
        "country_top_tracks",
        "unheard_popular_tracks",
        "daily_active_listeners",
        "hourly_play_profile",
        "weekly_track_charts",
        "first_listens",
        "new_track_share_monthly",
        "listener_retention_cohorts",
        "implausible_play_bursts",
    ]
]


@pytest.mark.parametrize("module,name,ordered", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, module, name, ordered, which):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_same(df, duck(folder), getattr(module, name.upper() + "_SQL"), ordered=ordered)


QUALITY = ["validate_listen_contract", "listener_profile_audit", "quarantine_bad_listens", "stage_listens_by_day",
           "idle_gap_histogram", "ragged_line_audit"]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_reference_sql(spark, odd, name):
    df = getattr(quality, name)(spark, odd)
    assert_same(df, duck(odd), getattr(quality, name.upper() + "_SQL"))
