"""Listening sessions: runs of one user's plays with no idle gap above a threshold.

Semantics
---------
* Users are compared exactly; all NULL-user rows together form one user.
* Gaps are measured between the whole-second floors of consecutive play times; a gap of
  exactly ``gap_minutes`` continues a session, one second more splits it. Plays at one instant
  share a session.
* Per user, the k plays without a time form session k (when k > 0); timed sessions are numbered
  k+1, k+2, ... in time order, so a session id is unique only within its user.

Plan
----
A plain ``Window.partitionBy(user).orderBy(time)`` sends every play of a user to one task, and
a single heavy user can hold a large share of the log. Here each user's timeline is cut into
fixed time chunks (one hour by default) and untimed plays are spread over hash slices:

1. one shuffle by (user, chunk) and a sort inside it; a window numbers the session starts that
   fall inside each chunk;
2. a small per-chunk summary (first and last second, number of inner starts, row count) is
   stitched per user with a second window: a chunk opens a new session when its first play is
   more than the gap after the previous chunk's last play;
3. the summary's base number is joined back on (user, chunk), which is already the
   partitioning of the rows. Both uses of the rows share one scan and one shuffle, and after that
   only the summary moves.

The summary has one row per active user-hour, so even the heaviest user's stitching step is
small. ``session_bounds`` stops at one row per session and never joins back to the plays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_seconds, parse_play_time

DEFAULT_GAP_MINUTES = 20
DEFAULT_CHUNK_SECONDS = 3600
# Untimed plays of one user are spread over this many hash slices.
UNTIMED_SLICES = 64
# Chunk numbers of untimed plays lie below this, and so below those of any time before 1970 too.
UNTIMED = -(1 << 60)

_UK, _UN, _SEC, _CHUNK, _STEP, _LOCAL = "_user_key", "_user_null", "_sec", "_chunk", "_step", "_local_session"
_ROW, _TIME = "_row", "_time"


@dataclass(frozen=True)
class SessionSpec:
    """Where to find the user and the play time, and where to split."""

    user: str = "user_id"
    time: str = "play_time"
    gap_minutes: int = DEFAULT_GAP_MINUTES
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS

    @property
    def gap_seconds(self) -> int:
        return int(self.gap_minutes) * 60


def with_play_time(plays: DataFrame, text_col: str = "timestamp", out_col: str = "play_time") -> DataFrame:
    """Add the parsed play time (NULL for junk) next to the text column."""
    return plays.withColumn(out_col, parse_play_time(text_col))


def user_of(key: Column, is_null: Column) -> Column:
    """Rebuild the user id from the NULL-safe key pair."""
    return F.when(is_null, F.lit(None).cast("string")).otherwise(key)


def _keyed(plays: DataFrame, spec: SessionSpec) -> DataFrame:
    """Add NULL-safe user keys, whole seconds and the chunk of every play."""
    user = F.col(spec.user)
    sec = epoch_seconds(spec.time)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in plays.columns]), F.lit(UNTIMED_SLICES))
    chunk = F.when(sec.isNotNull(), F.floor(sec / F.lit(spec.chunk_seconds))).otherwise(F.lit(UNTIMED) - salt)
    # All three keys are non-nullable, so the optimizer infers no extra filter on one side of
    # the join back, which would keep the two uses from sharing a shuffle.
    return (
        plays.withColumn(_SEC, sec)
        .withColumn(_UK, F.coalesce(user, F.lit("")))
        .withColumn(_UN, F.coalesce(user.isNull(), F.lit(True)))
        .withColumn(_CHUNK, F.coalesce(chunk.cast("long"), F.lit(UNTIMED)))
    )


def _local_sessions(keyed: DataFrame, spec: SessionSpec) -> DataFrame:
    """Number the session starts inside each (user, chunk); 0 for the chunk's first session."""
    by_chunk = Window.partitionBy(_UK, _UN, _CHUNK).orderBy(_SEC)
    running = by_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stepped = keyed.withColumn(_STEP, F.col(_SEC) - F.lag(_SEC).over(by_chunk))
    starts = F.sum(F.when(F.col(_STEP) > spec.gap_seconds, 1).otherwise(0)).over(running)
    return stepped.withColumn(_LOCAL, starts.cast("long")).drop(_STEP)


def _pieces(local: DataFrame, time_col: str, rows: Column | None = None) -> DataFrame:
    """One row per (user, chunk, local session): rows, first/last second and exact time.

    Grouping keys extend the window's partitioning, so this runs in the window's tasks.
    """
    return local.groupBy(_UK, _UN, _CHUNK, _LOCAL).agg(
        (F.count(F.lit(1)) if rows is None else rows).alias("_rows"),
        F.min(_SEC).alias("_first"),
        F.max(_SEC).alias("_last"),
        F.min(time_col).alias("_first_time"),
        F.max(time_col).alias("_last_time"),
    )


def _chunk_bases(pieces: DataFrame, spec: SessionSpec) -> DataFrame:
    """Per (user, chunk): the global session id of the chunk's first local session."""
    chunks = pieces.groupBy(_UK, _UN, _CHUNK).agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max(_LOCAL).alias("_inner"),
        F.sum("_rows").alias("_rows"),
    )
    per_user = Window.partitionBy(_UK, _UN)
    in_order = per_user.orderBy(_CHUNK)
    cumulative = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    untimed = F.col(_CHUNK) <= UNTIMED
    prev_last = F.lag("_last").over(in_order)
    opens = (
        F.when(untimed, 0)
        .when(prev_last.isNull() | (F.col("_first") - prev_last > spec.gap_seconds), 1)
        .otherwise(0)
    )
    untimed_rows = F.sum(F.when(untimed, F.col("_rows")).otherwise(0)).over(per_user)
    inner = F.when(untimed, 0).otherwise(F.col("_inner"))
    base = untimed_rows + F.sum(F.col("_opens") + F.col("_inner_n")).over(cumulative) - F.col("_inner_n")
    return (
        chunks.withColumn("_opens", opens)
        .withColumn("_inner_n", inner)
        .withColumn("_base", base.cast("long"))
        .select(_UK, _UN, _CHUNK, "_base")
    )


def sessionize(plays: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Add ``session_id`` (bigint) to every play; all rows and columns are kept.

    The plays are used twice, for the summary and for the result. Both uses need the same columns, packed into
    one, so that Spark scans and shuffles the plays once. Select the columns you need before, not after.
    """
    # The condition always holds, but only the data shows it: the summary's count keeps the packed column.
    row = F.when(F.col(_CHUNK) > F.lit(2 * UNTIMED), F.struct(*(F.col(f"`{c}`") for c in plays.columns)))
    keyed = _keyed(plays, spec).select(_UK, _UN, _CHUNK, _SEC, F.col(spec.time).alias(_TIME), row.alias(_ROW))
    local = _local_sessions(keyed, spec)
    # This joins on exactly the window's partitioning, so the plays are not shuffled again
    # when the bases are too large to broadcast.
    bases = _chunk_bases(_pieces(local, _TIME, F.count(_ROW)), spec)
    # Asking for the packed column as a whole keeps it whole, whatever the caller selects from it.
    return local.where(F.col(_ROW).isNotNull()).join(bases, [_UK, _UN, _CHUNK], "inner").select(
        *(F.col(f"{_ROW}.`{c}`").alias(c) for c in plays.columns), (F.col("_base") + F.col(_LOCAL)).cast("long").alias("session_id")
    )


_BOUND_COLS = ["session_id", "track_count", "first_sec", "last_sec", "first_time", "last_time"]


def session_bounds(plays: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """One row per session: ``user_id, session_id, track_count, first_sec, last_sec, first_time, last_time``.

    ``first_sec``/``last_sec`` are whole epoch seconds and ``first_time``/``last_time`` the exact
    least and greatest play times (all NULL for the untimed session). Rows are reduced to one
    per (user, chunk, local session) right after the window, in the same tasks, so the plays
    are shuffled once. Untimed plays are spread by a hash of all the columns of ``plays``, so
    pass the columns that tell plays apart (at least the title), not only the user and time.
    """
    pieces = _pieces(_local_sessions(_keyed(plays, spec), spec), spec.time)
    sessions = (
        pieces.join(_chunk_bases(pieces, spec), [_UK, _UN, _CHUNK], "inner")
        .withColumn("session_id", (F.col("_base") + F.col(_LOCAL)).cast("long"))
        .groupBy(_UK, _UN, "session_id")
        .agg(
            F.sum("_rows").cast("long").alias("track_count"),
            F.min("_first").alias("first_sec"),
            F.max("_last").alias("last_sec"),
            F.min("_first_time").alias("first_time"),
            F.max("_last_time").alias("last_time"),
        )
    )
    return sessions.withColumn(spec.user, user_of(F.col(_UK), F.col(_UN))).select(spec.user, *_BOUND_COLS)


def session_totals_by_gap(plays: DataFrame, gaps: list[int], spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Per gap in minutes: ``gap_minutes, n_sessions, largest, plays``, with ``largest`` the most plays in one session.

    The plays are shuffled and sorted once for all gaps and never copied per gap. A session is as large as the
    distance between the places of its start and its end in the user's order, so each hour chunk is summed up in
    one row, and these rows, joined up per user, give the sessions that cross chunks.
    """
    by_chunk = Window.partitionBy(_UK, _UN, _CHUNK).orderBy(_SEC)
    by_user = Window.partitionBy(_UK, _UN).orderBy(_CHUNK)

    def splits(gap: int, value: Column) -> Column:
        return F.when(F.col(_STEP) > gap * 60, value)

    at, running = F.col("_at"), by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _keyed(plays, spec).select(_UK, _UN, _CHUNK, _SEC)
    step, more = F.col(_SEC) - F.lag(_SEC).over(by_chunk), F.lead(F.lit(True)).over(by_chunk)
    rows = rows.withColumns({_STEP: step, "_at": F.row_number().over(by_chunk) - 1, "_more": more})
    so_far = {"_first": F.min(_SEC).over(running)}
    for g in gaps:
        so_far |= {
            f"_inner{g}": F.count(splits(g, at)).over(running),
            f"_head{g}": F.min(splits(g, at)).over(running),  # plays before the first split
            f"_tail{g}": F.max(splits(g, at)).over(running),  # plays before the last one
        }
    rows = rows.withColumns(so_far)
    # The largest session that starts at a split.
    rows = rows.withColumns({f"_inside{g}": F.max(at + 1 - F.col(f"_tail{g}")).over(running) for g in gaps})
    # Running totals are complete in a chunk's last row, so no table of all chunks is held in memory.
    chunks = rows.where(F.col("_more").isNull()).withColumns({"_rows": at + 1, "_last": F.col(_SEC)})
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumns(
        {"_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)), "_prev": F.lag("_last").over(by_user), "_prev_chunk": F.lag(_CHUNK).over(by_user)}
    )
    # All untimed plays of a user are one session; their chunks come first.
    untimed, base = F.col(_CHUNK) <= UNTIMED, F.col("_before")
    for g in gaps:
        new = F.when(untimed, F.col("_prev_chunk").isNull()).otherwise(F.col("_prev").isNull() | (F.col("_first") - F.col("_prev") > g * 60))
        chunks = chunks.withColumn(f"_opens{g}", new)
    chunks = chunks.withColumns({f"_latest{g}": F.coalesce(base + F.col(f"_tail{g}"), F.when(F.col(f"_opens{g}"), base)) for g in gaps})
    chunks = chunks.withColumns({f"_since{g}": F.when(F.col(f"_opens{g}"), base).otherwise(F.max(f"_latest{g}").over(before)) for g in gaps})
    found = []
    for g in gaps:
        across = base + F.coalesce(f"_head{g}", "_rows") - F.col(f"_since{g}")
        sessions = F.sum(F.col(f"_inner{g}") + F.col(f"_opens{g}").cast("int"))
        largest = F.max(F.greatest(across, f"_inside{g}"))
        found.append(F.struct(F.lit(g).alias("gap_minutes"), sessions.alias("n_sessions"), largest.alias("largest"), F.sum("_rows").alias("plays")))
    return chunks.agg(F.array(*found).alias("found")).select(F.inline("found")).where(F.col("n_sessions") > 0)


def session_sizes(plays: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """``user_id, session_id, track_count``: plays per session, repeats included."""
    return session_bounds(plays, spec).select(spec.user, "session_id", "track_count")


# Up to this number, selected sessions are broadcast and their users filter the scan.
MAX_SELECTED_SESSIONS = 100_000


def plays_in_sessions(plays: DataFrame, sessions: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """The plays that fall in the given sessions, found by time bounds instead of a re-sessionising.

    ``sessions`` carries ``user_id, session_id, first_sec, last_sec`` (and anything else, which
    is attached to the plays). A user's sessions never overlap in whole seconds, so a play
    belongs to the session whose bounds hold its second; untimed plays belong to the untimed
    session. NULL-user sessions match nothing.

    A selection of at most ``MAX_SELECTED_SESSIONS`` is computed once and broadcast. Its users also
    become an ``IN`` filter that reaches the Parquet scan, so only those users' plays are read on and
    parsed. A larger selection is joined by user with a shuffle.
    """
    spark = plays.sparkSession
    chosen = sessions.where(F.col(spec.user).isNotNull()).limit(MAX_SELECTED_SESSIONS + 1).collect()
    if len(chosen) > MAX_SELECTED_SESSIONS:
        s = sessions.withColumnRenamed(spec.user, "_s_user")
        p = plays.withColumn(_SEC, epoch_seconds(spec.time))
    else:
        s = F.broadcast(spark.createDataFrame(chosen, sessions.schema).withColumnRenamed(spec.user, "_s_user"))
        users = sorted({r[spec.user] for r in chosen})
        p = plays.where(F.col(spec.user).isin(users)).withColumn(_SEC, epoch_seconds(spec.time))
    cond = (F.col(spec.user) == F.col("_s_user")) & (
        F.col(_SEC).between(F.col("first_sec"), F.col("last_sec"))
        | (F.col(_SEC).isNull() & F.col("first_sec").isNull())
    )
    return p.join(s, cond, "inner").drop("_s_user", _SEC)
