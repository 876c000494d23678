"""Analyses over small tables written by the test, holding the awkward cases."""

from __future__ import annotations

import os

from cadenza.plans import play_analyses
from cadenza.sources.tables import PLAYS_SCHEMA


def _folder(spark, root, rows):
    spark.createDataFrame(rows, PLAYS_SCHEMA).write.parquet(os.path.join(root, "listens.parquet"))
    return root


def test_listener_without_titles_still_gets_popular_titles(spark, scratch_dir):
    # Made-up plays: u2 only ever logs plays without a title.
    rows = [("u1", "2009-05-04T10:00:00Z", None, None, None, f"t{i}") for i in range(12)]
    rows += [("u1", "2009-05-04T11:00:00Z", None, None, None, "t0")]
    rows += [("u2", "2009-05-04T10:00:00Z", None, None, None, None)]
    folder = _folder(spark, scratch_dir, rows)
    got = play_analyses.unheard_popular_tracks(spark, folder).collect()
    u2 = sorted((r.rank, r.track_name, r.plays) for r in got if r.user_id == "u2")
    assert [t for _, t, _ in u2] == ["t0", "t1", "t10", "t11", "t2", "t3", "t4", "t5", "t6", "t7"]
    assert [r for r in got if r.user_id == "u1"] == []
