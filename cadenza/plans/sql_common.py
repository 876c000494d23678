"""Shared pieces of the reference SQL (DuckDB dialect) that sits beside each analysis.

A reference statement computes the same rows as its analysis by brute force: one window per
user over the whole log, no chunking, no bounds join. The tests run the statements over the
same Parquet tables, registered as views named after the tables, and compare.
"""

from __future__ import annotations

# Play-time rule shared by every statement: the accepted ISO-8601 shapes, zoneless text as UTC.
PLAY_TIME = r"""
CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
     THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                        ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END
"""

# Plays with play_time and whole seconds.
TIMED = f"""
timed AS (
  SELECT *, {PLAY_TIME} AS play_time FROM listens
), secs AS (
  SELECT *, CAST(floor(epoch_us(play_time) / 1000000) AS BIGINT) AS sec FROM timed
)"""


def sessionized(gap_minutes: int) -> str:
    return (
        TIMED
        + f""", flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec NULLS FIRST) <= {gap_minutes * 60}
                 THEN 0 ELSE 1 END AS new_session
  FROM secs
), sessionized AS (
  SELECT *, CAST(sum(new_session) OVER (PARTITION BY user_id ORDER BY sec NULLS FIRST
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM flagged
), sizes AS (
  SELECT user_id, session_id, count(*) AS track_count FROM sessionized GROUP BY user_id, session_id
)"""
    )


def top_items_in_top_sessions(gap_minutes: int, items: list[str]) -> str:
    cols = ", ".join(items)
    order = ", ".join(f"{c} NULLS LAST" for c in items)
    return (
        "WITH "
        + sessionized(gap_minutes)
        + f""", largest AS (
  SELECT * FROM sizes ORDER BY track_count DESC, user_id NULLS LAST, session_id LIMIT 50
), selected AS (
  SELECT s.* FROM sessionized s JOIN largest l ON s.user_id = l.user_id AND s.session_id = l.session_id
)
SELECT {cols}, count(*) AS "count" FROM selected GROUP BY {cols}
ORDER BY "count" DESC, {order} LIMIT 10"""
    )
