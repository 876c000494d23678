"""Complete listening sessions from the live feed, each emitted once, with state kept per listener.

A delivery counts if it arrives at most a day after the play. So a session can no longer change once
anything has arrived a day and a gap (and one second) after its last play: a play that is still to come would
begin a new session. A timer per listener waits for that moment. When it goes off, the finished
sessions are emitted and forgotten, and the state holds only plays that may still be joined by others.

The checkpoint keeps state and timers together with the position in the feed, and the file sink shows a
batch's sessions only once it is committed. A stop at any point neither loses nor repeats a session.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadenza.streaming.feed import LATE_AFTER_SECONDS, read_feed_stream

SECOND = 1_000_000  # microseconds
#: Records may reach the job so much out of order. Timers are set earlier by as much, so nothing waits longer.
DISORDER_SECONDS = 3600
SESSION = "user_id string, session_start long, session_end long, plays long"
STATE = "play_uids array<string>, played array<long>"


def _advance(gap_seconds: int, late_after: int):
    """Take new plays of one listener, emit the sessions that are complete and set the timer for the next.

    Workers receive this function by value, with all that it needs.
    """

    def complete_at(session: list[tuple[int, str]]) -> int:
        """The whole second from which the session cannot change."""
        return session[-1][0] // SECOND + late_after + gap_seconds + 1

    def split(plays: list[tuple[int, str]]) -> list[list[tuple[int, str]]]:
        """Sorted plays (time in microseconds, id) as sessions, by the whole seconds between them."""
        sessions: list[list[tuple[int, str]]] = []
        for play in plays:
            if not sessions or play[0] // SECOND - sessions[-1][-1][0] // SECOND > gap_seconds:
                sessions.append([])
            sessions[-1].append(play)
        return sessions

    def advance(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        plays = set(zip(*reversed(state.get), strict=True)) if state.exists else set()
        for batch in batches:
            plays.update(zip(batch["played"].tolist(), batch["play_uid"].tolist(), strict=True))
        arrived = state.getCurrentWatermarkMs() // 1000 + DISORDER_SECONDS
        sessions = split(sorted(plays))
        done = [s for s in sessions if complete_at(s) <= arrived]
        left = [s for s in sessions if complete_at(s) > arrived]
        if left:
            state.update(([uid for s in left for _, uid in s], [at for s in left for at, _ in s]))
            # A timer goes off when the watermark has passed it, hence one millisecond less.
            state.setTimeoutTimestamp(max((complete_at(left[0]) - DISORDER_SECONDS) * 1000 - 1, 1))
        elif state.exists:
            state.remove()
        if done:
            rows = [(key[0], s[0][0], s[-1][0], len(s)) for s in done]
            yield pd.DataFrame(rows, columns=["user_id", "session_start", "session_end", "plays"])

    return advance


def complete_sessions(feed: DataFrame, gap_seconds: int = 1200, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """A stream of finished sessions from a stream of feed records in order of arrival.

    A session ends after ``gap_seconds`` without a play; a delivery counts within ``late_after`` seconds. Deliveries equal in ``play_uid``, ``user_id`` and ``played_at`` are one play. Every record moves the clock,
    also those that do not count.
    """
    within = F.unix_micros("arrived_at") - F.unix_micros("played_at") <= late_after * SECOND
    # One expression on arrived_at: simple conditions would be moved before the watermark and hide records from it.
    counts = F.when(F.col("arrived_at").isNotNull() & within, F.col("user_id").isNotNull()).otherwise(False)
    plays = (
        feed.withWatermark("arrived_at", f"{DISORDER_SECONDS} seconds")
        .where(counts)
        .select("user_id", "play_uid", F.unix_micros("played_at").alias("played"), "arrived_at")
    )
    found = plays.groupBy("user_id").applyInPandasWithState(_advance(gap_seconds, late_after), SESSION, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("user_id", F.timestamp_micros("session_start").alias("session_start"), F.timestamp_micros("session_end").alias("session_end"), "plays")


def start_session_job(spark: SparkSession, source: str, target: str, files_per_batch: int | None = 1):
    """Start appending finished sessions to the Parquet table ``target``; returns the running query.

    It takes what has landed in ``source`` and stops. Its checkpoint lies beside the table.
    """
    return (
        complete_sessions(read_feed_stream(spark, source, files_per_batch))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{target}_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
