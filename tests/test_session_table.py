"""The sessions table after several runs, repeated batches and stops equals one computed at once. All plays are made up."""

from __future__ import annotations

import os
import random
import time

import pytest

from cadenza.operators.sessions import sessionize, with_play_time
from cadenza.plans.session_patterns import summarize_sessions
from cadenza.plans.session_table import SessionTable, refresh_batch, refresh_session_table, start_refresh
from cadenza.sources.tables import PLAYS_SCHEMA
from tests.support import rows_of_spark


def _lines(n: int, users: list[str], seed: int) -> list[str]:
    rng = random.Random(seed)
    at = lambda: rng.choice(["not-a-time", "2009-02-30T00:00:00Z"] + [f"2009-01-0{rng.randint(1, 3)}T{rng.randint(0, 23):02}:{rng.randint(0, 59):02}:00Z"] * 12)
    return ["\t".join([rng.choice(users), at(), "a", f"artist {rng.randint(1, 3)}", "t", f"title {rng.randint(1, 9)}"]) for _ in range(n)]


def _land(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write("\n".join(lines) + "\n")


def _at_once(spark, lines):
    plays = spark.createDataFrame([tuple(x or None for x in line.split("\t")) for line in lines], PLAYS_SCHEMA)
    return sorted(rows_of_spark(summarize_sessions(sessionize(with_play_time(plays)))), key=str)


def test_runs_and_stops_give_the_same_table(spark, scratch_dir):
    table, landing, lines = SessionTable(f"{scratch_dir}/table"), f"{scratch_dir}/landing", []
    for run in range(3):
        for i in range(3):
            new = _lines(60, ["", *(f"u{x}" for x in range(run, run + 5))], 10 * run + i)
            _land(landing, f"{run}-{i}.tsv", new)
            lines += new
        if run:
            query = start_refresh(spark, landing, table, files_per_batch=1)
            while query.isActive and not query.recentProgress:
                time.sleep(0.02)
            query.stop()
        got = refresh_session_table(spark, landing, table, files_per_batch=2)
        assert sorted(rows_of_spark(got), key=str) == _at_once(spark, lines)


def test_other_listeners_stay_untouched_and_a_batch_can_be_repeated(spark, scratch_dir):
    table = SessionTable(f"{scratch_dir}/table")
    rows = lambda lines: spark.createDataFrame([tuple(x.split("\t")) for x in lines], PLAYS_SCHEMA)
    first, second = _lines(300, [f"u{x}" for x in range(40)], 1), _lines(5, ["u7"], 2)
    refresh_batch(table, rows(first), 0)
    files = lambda: {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(table.sessions) for f in names if f.endswith(".parquet")}
    before = files()
    for _ in range(2):
        refresh_batch(table, rows(second), 1)
        assert sorted(rows_of_spark(table.read(spark)), key=str) == _at_once(spark, first + second)
    after = files()
    assert len({os.path.dirname(x) for x in before.items() ^ after.items() for x in [x[0]]}) == 1


def test_plays_without_a_record_of_files_are_refused(spark, scratch_dir):
    table = SessionTable(f"{scratch_dir}/table")
    refresh_batch(table, spark.createDataFrame([("u", None, None, None, None, "t")], PLAYS_SCHEMA), 0)
    with pytest.raises(ValueError, match="record"):
        start_refresh(spark, scratch_dir, table)
