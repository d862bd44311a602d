"""Time helpers that do not depend on the session time zone.

All instants are UTC.  Days and rounds are computed from microseconds since
the epoch, so ``day`` is the UTC date whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_as_col(ts).cast("timestamp"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def floor_to_seconds(ts: str | Column, seconds: int) -> Column:
    """Instant rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def instant(iso: str) -> Column:
    """A fixed UTC instant given as ISO-8601 text, independent of session time zone."""
    return F.timestamp_micros(F.lit(instant_micros(iso)))


def instant_micros(iso: str) -> int:
    """Microseconds since the epoch of a fixed UTC instant given as ISO-8601 text."""
    from datetime import datetime, timedelta, timezone

    dt = datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (dt - epoch) // timedelta(microseconds=1)
