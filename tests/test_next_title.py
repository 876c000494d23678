"""The next title of a session, predicted from the titles before it."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from cadenza.plans import next_title
from cadenza.plans.session_analyses import load_titles

START = dt.datetime(2009, 1, 1, 0, 50)


def _plays(spark, sessions):
    """Made-up plays: one listener per list of titles, 19 minutes apart."""
    rows = [(f"u{i}", START + dt.timedelta(minutes=19 * k), x) for i, titles in enumerate(sessions) for k, x in enumerate(titles)]
    return spark.createDataFrame(rows, "user_id string, play_time timestamp, track_name string")


def test_earlier_titles_equal_a_plain_walk(spark, odd):
    plays = load_titles(spark, odd).select("user_id", "play_time", "track_name")
    known = sorted({tuple(r) for r in plays.dropna().collect()})
    expected = {}
    for user, rows in groupby(known, lambda r: r[0]):
        heard, before = [], None
        for _, time, title in rows:
            second = time.replace(microsecond=0)
            if before and second - before > dt.timedelta(minutes=20):
                heard = []
            expected[user, time, title] = heard[:5]
            heard, before = [title, *heard], second
    got = {(r.user_id, r.play_time, r.track_name): r.earlier for r in next_title.with_earlier_titles(plays).collect()}
    assert got == expected


def test_titles_before_the_last_one_decide(spark):
    told = next_title.with_earlier_titles(_plays(spark, [["a", "x", "b"]] * 5 + [["c", "x", "d"]] * 6))
    followers = next_title.learn_followers(told)
    contexts = spark.createDataFrame([(1, ["x", "a"]), (2, ["x", "c"]), (3, ["x"]), (4, ["unknown"])], "id int, heard array<string>")
    predicted = {(r.id, r.rank): r.next_track for r in next_title.predict_next(contexts, followers, ["id"]).collect()}
    after_x = {i: next(t for r in (1, 2, 3) if (t := predicted[i, r]) in "bd") for i in (1, 2, 3)}
    assert after_x == {1: "b", 2: "d", 3: "d"}
    assert not any(i == 4 for i, _ in predicted)


def test_predictions_on_later_plays_beat_the_most_played_titles(spark, sf001):
    told = next_title.with_earlier_titles(load_titles(spark, sf001)).where(F.size("earlier") > 0).cache()
    cut = told.selectExpr("percentile_approx(unix_micros(play_time), 0.8)").first()[0]
    past, later = told.where(F.unix_micros("play_time") < cut), told.where(F.unix_micros("play_time") >= cut)
    key = ["user_id", "play_time", "track_name"]
    found = next_title.predict_next(later.withColumnRenamed("earlier", "heard"), next_title.learn_followers(past), key)
    popular = [r[0] for r in past.groupBy("track_name").count().orderBy(F.desc("count"), "track_name").limit(next_title.CHOICES).collect()]
    hits = found.where("next_track = track_name").count()
    assert hits > later.where(F.col("track_name").isin(popular)).count()


def test_every_listener_gets_ranked_titles(spark, sf0001):
    rows = next_title.next_track_model(spark, sf0001).collect()
    listeners = load_titles(spark, sf0001).dropna(subset=["user_id", "play_time", "track_name"]).select("user_id").distinct().count()
    assert 0.9 * listeners <= len({r.user_id for r in rows}) <= listeners
    for _, own in groupby(sorted(rows), lambda r: r.user_id):
        own = list(own)
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        assert all(0 < r.score <= 1 for r in own)
