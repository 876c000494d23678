"""The combined play history and the erasure of listeners, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from cadenza.plans import erasure, history
from cadenza.sources.tables import read_table, table_path

FEED = "feed_partition int, feed_offset long, user_id string, played_at timestamp, artist_id string, artist_name string, track_id string, track_name string"


def _at(second, micros=0):
    return dt.datetime(2009, 5, 1, 10, 0, second, micros)


def test_a_play_in_both_sources_is_one_row(spark, scratch_dir):
    lines = [
        "u1\t2009-05-01T10:00:01Z\ta\tArtist\tt\tTitle",
        "u1\t2009-05-01T12:00:01.900+02:00\ta\tArtist\tt\tTitle\r",
        'u1\t2009-05-01T10:00:02Z\ta\tArtist\t\t"One\tTwo"',
        "u1\tyesterday\ta\tArtist\tt\tTitle",
        "\t2009-05-01T10:00:01Z\ta\tArtist\tt\tTitle",
        "u2\t2009-05-01T10:00:03Z\ta",
        "",
    ]
    feed = [
        (0, 1, "u1", _at(1, 500), "a", "Artist", "t", "Title"),
        (0, 1, "u1", _at(1, 500), "a", "Artist", "t", "Title"),
        (0, 2, "u1", _at(1), "a", "Artist", "t", "Title"),
        (0, 3, "u2", _at(3), "a", "", None, ""),
        (1, 1, "u3", _at(4), "a", "Artist", "t", "title"),
        (1, 2, None, _at(4), "a", "Artist", "t", "title"),
        (1, 3, "u3", None, "a", "Artist", "t", "title"),
    ]
    plays = history.combine(spark.createDataFrame([(x,) for x in lines], "line string"), spark.createDataFrame(feed, FEED), scratch_dir)
    assert {tuple(r) for r in plays.collect()} == {
        ("u1", _at(1), "a", "Artist", "t", "Title", 2, 2),
        ("u1", _at(2), "a", "Artist", None, "One\tTwo", 1, 0),
        ("u2", _at(3), "a", None, None, None, 1, 1),
        ("u3", _at(4), "a", "Artist", "t", "title", 0, 1),
    }
    coverage = spark.read.parquet(f"{scratch_dir}/coverage").collect()
    assert {tuple(r) for r in coverage} == {("both", 2), ("log", 1), ("feed", 1)}


def test_erasing_again_or_erasing_nobody_changes_nothing(spark, odd, scratch_dir):
    first, again, nobody = (f"{scratch_dir}/{x}" for x in ("first", "again", "nobody"))
    report = {r.table_name: r for r in erasure.erase(spark, odd, first, erasure.ERASED).collect()}
    assert all(r.rows_before == r.rows_erased + r.rows_after for r in report.values())
    assert report["listens"].rows_erased > 0 < report["listen_lines"].rows_erased
    assert all(r.rows_erased == 0 for r in erasure.erase(spark, first, again, erasure.ERASED).collect())
    assert all(r.rows_erased == 0 for r in erasure.erase(spark, odd, nobody, ["nobody"]).collect())
    for table in erasure.LISTENER:
        before, after = read_table(spark, odd, table), read_table(spark, nobody, table)
        assert before.schema == after.schema and before.exceptAll(after).isEmpty()


def test_ragged_lines_and_exact_ids_are_erased(spark, scratch_dir):
    lines = ["u1", "u1\r", "u1\tx", '"u1"\tx', "u10\tx", " u1\tx", "", "\tu1"]
    for table in erasure.LISTENER:
        rows = [(x,) for x in lines] if table == "listen_lines" else [("u1",), ("U1",), (None,)]
        column = "line string" if table == "listen_lines" else "user_id string"
        spark.createDataFrame(rows, column).write.parquet(table_path(scratch_dir, table))
    report = {r.table_name: r.rows_erased for r in erasure.erase(spark, scratch_dir, f"{scratch_dir}/new", ["u1"]).collect()}
    assert report == {"listens": 1, "listen_lines": 4, "listen_feed": 1, "listeners": 1}
