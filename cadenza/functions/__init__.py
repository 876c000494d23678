"""Column-level building blocks shared by the operators."""

from cadenza.functions.time import (
    day_of,
    epoch_seconds,
    hour_of_day,
    hour_start,
    minute_start,
    month_start,
    parse_play_time,
    week_start,
    weekday_of,
)

__all__ = [
    "day_of",
    "epoch_seconds",
    "hour_of_day",
    "hour_start",
    "minute_start",
    "month_start",
    "parse_play_time",
    "week_start",
    "weekday_of",
]
