"""Rankings over sessions: the largest sessions and the items played most inside them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, top_k
from cadenza.operators.sessions import SessionSpec, plays_in_sessions, session_bounds

DEFAULT_SESSIONS = 50
DEFAULT_ITEMS = 10


def top_sessions(bounds: DataFrame, n: int = DEFAULT_SESSIONS, user: str = "user_id") -> DataFrame:
    """The ``n`` largest sessions: most plays first, then user ascending (NULL last), then id."""
    return top_k(bounds, [desc("track_count"), asc(user), asc("session_id")], n)


def item_counts(plays: DataFrame, items: Sequence[str], count_col: str = "count") -> DataFrame:
    """Plays per item (a title, an artist, a pair ...); NULL is a value; repeats count."""
    return plays.groupBy(*items).agg(F.count(F.lit(1)).alias(count_col))


def top_items(counts: DataFrame, items: Sequence[str], k: int = DEFAULT_ITEMS, count_col: str = "count") -> DataFrame:
    """The ``k`` most played items, ties by the item columns ascending with NULL last."""
    return top_k(counts, [desc(count_col)] + [asc(c) for c in items], k)


def top_items_in_top_sessions(
    plays: DataFrame,
    items: Sequence[str] = ("track_name",),
    spec: SessionSpec = SessionSpec(),
    n_sessions: int = DEFAULT_SESSIONS,
    k: int = DEFAULT_ITEMS,
) -> DataFrame:
    """The ``k`` items played most within the ``n_sessions`` largest sessions.

    ``plays`` needs the user, the parsed time and the item columns. Sessions are sized
    without joining back to the plays; the top ``n_sessions`` (at most that many rows, so
    safe to broadcast) then select their plays by user and time bounds in a map-only pass.
    NULL-user sessions can take a place but select nothing.
    """
    items = list(items)
    bounds = session_bounds(plays, spec)
    chosen = top_sessions(bounds, n_sessions, spec.user).select(spec.user, "session_id", "first_sec", "last_sec")
    selected = plays_in_sessions(plays.select(spec.user, spec.time, *items), chosen, spec)
    return top_items(item_counts(selected, items), items, k)
