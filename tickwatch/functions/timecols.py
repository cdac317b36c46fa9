"""Time expressions over epoch-millisecond quote times."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Latest epoch ms with a calendar date (9999-12-31T23:59:59.999Z).  A well-formed but absurd
# quote time beyond it gets a NULL date instead of failing the job on overflow.
MAX_DATED_MS = 253_402_300_799_999

# Zone of the exchange calendar; "since" dates of the dashboard are local midnights here.
MARKET_TZ = "America/New_York"


def floor_to(time_ms: Column, width_ms: int) -> Column:
    """Start of the fixed-width, epoch-aligned bucket holding ``time_ms``."""
    return F.floor(time_ms / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)


def bucket_of(time_ms: Column, width_ms: int) -> Column:
    """Index of the fixed-width, epoch-aligned bucket holding ``time_ms``."""
    return F.floor(time_ms / F.lit(width_ms)).cast("bigint")


def _dated(time_ms: Column) -> Column:
    return F.abs(time_ms) <= F.lit(MAX_DATED_MS)


def utc_date(time_ms: Column) -> Column:
    """UTC calendar date of an epoch-ms time, independent of the session zone."""
    return F.when(_dated(time_ms),
                  F.date_from_unix_date(F.floor(time_ms / F.lit(MS_PER_DAY)).cast("int")))


def local_date(time_ms: Column, tz: str = MARKET_TZ) -> Column:
    """Calendar date of an epoch-ms time in zone ``tz`` (daylight time applied).

    The instant is shifted to the zone's wall clock and the date taken from its epoch
    seconds, so the result does not depend on the session time zone.
    """
    safe = F.when(_dated(time_ms), time_ms)
    wall = F.from_utc_timestamp(F.timestamp_millis(safe), tz)
    return F.date_from_unix_date(F.floor(F.unix_seconds(wall) / 86400).cast("int"))


def local_midnight_ms(date_text: str, tz: str = MARKET_TZ) -> int:
    """Epoch ms of midnight at the start of ``YYYY-MM-DD`` in zone ``tz``.

    Computed once on the driver from a parameter, so the filter it feeds is a literal
    that Catalyst folds and pushes down.
    """
    day = _dt.date.fromisoformat(date_text)
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))
    return int(start.timestamp() * 1000)
