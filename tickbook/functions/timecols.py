"""Time-zone aware column expressions.

Instants are stored as Spark TIMESTAMP (UTC micros). Market days are calendar days of a
named zone (Warsaw by default). These expressions do not depend on the session time
zone: they shift micros with ``from_utc_timestamp``/``to_utc_timestamp`` and do the
calendar arithmetic on the shifted value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_TZ = "Europe/Warsaw"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall(ts: str | Column, tz: str = MARKET_TZ) -> Column:
    """The instant's wall-clock time in ``tz``, encoded as UTC micros."""
    return F.from_utc_timestamp(_col(ts), tz)


def local_day(ts: str | Column, tz: str = MARKET_TZ) -> Column:
    """Calendar day of the instant in ``tz``."""
    micros = F.unix_micros(local_wall(ts, tz))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_time_to_instant(day: Column, hour: Column, minute: Column, tz: str = MARKET_TZ) -> Column:
    """Instant of the wall-clock time ``day hour:minute`` in ``tz``."""
    wall = F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0), F.lit("UTC")
    )
    return F.to_utc_timestamp(wall, tz)


def bucket_start(ts: str | Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned, left-closed bucket of ``width_seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_instant(value) -> Column:
    """An instant from text such as '2026-12-17 23:00:00' (read as UTC unless it names a
    zone) or from a Python datetime."""
    if isinstance(value, str):
        text = value.strip()
        has_zone = text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0
        return F.lit(text if has_zone else text + "Z").cast("timestamp")
    return F.lit(value)
