"""Landed HTTP responses (``payloads``): selection of the counted response per key and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.timecols import MARKET_TZ, local_day


def of_kind(payloads: DataFrame, kind: str) -> DataFrame:
    return payloads.where(F.col("kind") == kind)


def newest_per_day(payloads: DataFrame, tz: str = MARKET_TZ, day_col: str = "payload_day") -> DataFrame:
    """Per (key, market day of fetched_at), the payload with the greatest fetched_at
    (ties: the greater body). Each poll repeats the day so far, so it replaces earlier ones."""
    day = local_day("fetched_at", tz)
    order = F.struct("fetched_at", "body")
    picked = payloads.groupBy("key", day.alias(day_col)).agg(
        F.max_by(F.struct("source", "kind", "fetched_at", "body"), order).alias("_p")
    )
    return picked.select("key", day_col, "_p.*")
