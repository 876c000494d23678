"""Time expressions.

Every calendar quantity is derived from UTC epoch seconds, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted play-time text: ISO-8601 date, 'T' or a space, hh:mm:ss, an optional fraction and an
# optional 'Z' or +hh:mm / -hh:mm offset.
PLAY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_play_time(text: str | Column) -> Column:
    """Parse play-time text to a timestamp; anything else (junk, Feb 30, month 13) is NULL.

    Zoneless text means UTC: a ``Z`` is appended before the cast, so the session time zone
    never applies. ``try_cast`` keeps ANSI mode from raising on impossible dates.
    """
    t = _col(text)
    # Once the pattern holds, a zone is present exactly when the text ends in Z or in +hh:mm
    # / -hh:mm; a substring test is much cheaper than a second regular expression.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(PLAY_TIME_PATTERN), zoned.try_cast("timestamp"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole-second floor of a timestamp as seconds since 1970-01-01 UTC (bigint)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))


def day_of(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int"))


def month_start(seconds: str | Column) -> Column:
    """First day of the UTC month of epoch seconds."""
    return F.trunc(day_of(seconds), "month")


def weekday_of(seconds: str | Column) -> Column:
    """ISO weekday of epoch seconds in UTC: 1 = Monday .. 7 = Sunday."""
    days = F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def hour_of_day(seconds: str | Column) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return F.floor(F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def week_start(seconds: str | Column) -> Column:
    """The Monday (UTC date) of the week holding epoch seconds."""
    return F.date_sub(day_of(seconds), weekday_of(seconds) - F.lit(1))


def _truncate(seconds: Column, unit: int) -> Column:
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(unit)))


def minute_start(seconds: str | Column) -> Column:
    """Epoch seconds truncated to the UTC minute, as a timestamp."""
    return _truncate(_col(seconds), 60)


def hour_start(seconds: str | Column) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    return _truncate(_col(seconds), 3600)
