"""Price bars: daily OHLCV from ticks, archive (seed) bars, minute candles and volume.

Every bar is built from current ticks (one row per chart point, newest fetch). The
aggregates are algebraic (min/max/sum and first/last by order key), so Spark computes
partial bars before each shuffle and a hot instrument costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.timecols import MARKET_TZ, bucket_start, local_day, utc_instant
from tickbook.operators.ticks import current_ticks, since_own_start, within_days

BAR_COLUMNS = ("isin", "date", "open", "high", "low", "close", "volume")


def _first(value: str) -> F.Column:
    """Value of the earliest point (by datetime, seq) whose value is non-null."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct("datetime", "seq")))


def _last(value: str) -> F.Column:
    """Value of the latest point (by datetime, seq) whose value is non-null."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.struct("datetime", "seq")))


def bars_from_points(points: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Daily bars from current points: open/close = first/last price, low/high, summed volume."""
    return points.groupBy("isin", local_day("datetime", tz).alias("date")).agg(
        _first("price").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        _last("price").alias("close"),
        F.sum("volume").alias("volume"),
    )


def daily_bars(ticks: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Daily bars per (isin, market day of the point), each point counted once.

    The ticks' own open/high/low/close are ignored: bars come from ``price``.
    """
    points = current_ticks(ticks, ("isin", "datetime", "seq", "price", "volume", "fetched_at"))
    return bars_from_points(points, tz).select(*BAR_COLUMNS)


def latest_seed_bars(seed_bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Archive bars, one per (isin, market day): the row of the newest snapshot.

    Values come from that row even where it holds nulls.
    """
    order = F.struct("snapshot_ts", "datetime")
    cols = ("datetime", "open", "high", "low", "close", "volume", "snapshot_date")
    return seed_bars.groupBy("isin", local_day("datetime", tz).alias("date")).agg(
        *[F.max_by(c, order).alias(c) for c in cols]
    )


def scan_seed_bars(seed_bars: DataFrame, date_from=None, date_to=None, isin: str | None = None,
                   tz: str = MARKET_TZ) -> DataFrame:
    """Newest-snapshot archive bars, filtered after the winner is chosen."""
    src = seed_bars if isin is None else seed_bars.where(F.col("isin") == isin)
    out = latest_seed_bars(src, tz)
    if date_from is not None:
        out = out.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.where(F.col("date") <= F.lit(date_to).cast("date"))
    return out.select("isin", "date", "datetime", "open", "high", "low", "close", "volume", "snapshot_date")


def complete_with_seed(live: DataFrame, seed: DataFrame) -> DataFrame:
    """Bars per (isin, date): the live bar where one exists, else the seed bar.

    A full outer join on (isin, date); both inputs are already clustered on that key by
    their aggregations, so the join adds no shuffle.
    """
    l = live.select(*BAR_COLUMNS).withColumn("_live", F.lit(True)).alias("l")
    s = seed.select(*BAR_COLUMNS).alias("s")
    j = l.join(s, ["isin", "date"], "full_outer")
    has_live = F.col("l._live").isNotNull()
    vals = [F.when(has_live, F.col(f"l.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
            for c in ("open", "high", "low", "close", "volume")]
    origin = F.when(has_live, F.lit("ticks")).otherwise(F.lit("seed")).alias("origin")
    return j.select("isin", "date", *vals, origin)


def daily_history(ticks: DataFrame, seed_bars: DataFrame, date_from=None, date_to=None,
                  isin: str | None = None, tz: str = MARKET_TZ) -> DataFrame:
    """Full daily history: tick bars, completed by newest-snapshot seed bars (with origin).

    A bar depends on rows of its own day only, so the range cuts both inputs.
    """
    if isin is not None:
        ticks = ticks.where(F.col("isin") == isin)
        seed_bars = seed_bars.where(F.col("isin") == isin)
    ticks, seed_bars = (within_days(rows, date_from, date_to, tz) for rows in (ticks, seed_bars))
    return complete_with_seed(daily_bars(ticks, tz), latest_seed_bars(seed_bars, tz))


def overlay_live_bars(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored daily bars with every (isin, date) that has a fresh bar replaced by it."""
    kept = stored.select(*BAR_COLUMNS).join(fresh.select("isin", "date"), ["isin", "date"], "left_anti")
    return fresh.select(*BAR_COLUMNS).unionByName(kept)


def live_session_overlay(ticks: DataFrame, seed_bars: DataFrame, cutoff, as_of,
                         tz: str = MARKET_TZ) -> DataFrame:
    """Daily bars as of ``cutoff`` (ticks fetched before it, plus seed), overlaid with
    bars recomputed from all ticks of the day ``as_of``."""
    stored_ticks = ticks.where(F.col("fetched_at") < utc_instant(cutoff))
    stored = complete_with_seed(daily_bars(stored_ticks, tz), latest_seed_bars(seed_bars, tz))
    day = F.lit(as_of).cast("date")
    fresh = daily_bars(ticks, tz).where(F.col("date") == day)
    return overlay_live_bars(stored, fresh)


def touched_daily_bars(ticks: DataFrame, since, tz: str = MARKET_TZ) -> DataFrame:
    """Daily bars of the (isin, day) pairs having any fetch at or after ``since``.

    Each touched pair is rebuilt from the current rows of all its points, old fetches
    included, so a partial redelivery cannot shrink a bar.
    """
    day = local_day("datetime", tz)
    fetched = ticks.where(F.col("fetched_at") >= utc_instant(since))
    touched = fetched.select("isin", day.alias("date")).distinct()
    # Only ticks from the first touched day on are read; no day is longer than 25 hours.
    first = fetched.select(F.min("datetime") - F.expr("INTERVAL 25 HOURS")).scalar()
    bars = daily_bars(ticks.where(F.col("datetime") >= first), tz)
    return bars.join(touched, ["isin", "date"], "left_semi")


def minute_bars(ticks: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Candles per (isin, epoch-aligned bucket) from the ticks' own open/high/low/close."""
    points = current_ticks(ticks, ("isin", "datetime", "seq", "open", "high", "low", "close", "fetched_at"))
    return points.groupBy("isin", bucket_start("datetime", width_seconds).alias("bucket_start")).agg(
        _first("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last("close").alias("close"),
    )


def minute_bars_with_volume(ticks: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Candles plus summed volume per (isin, bucket)."""
    points = current_ticks(
        ticks, ("isin", "datetime", "seq", "open", "high", "low", "close", "volume", "fetched_at")
    )
    return points.groupBy("isin", bucket_start("datetime", width_seconds).alias("bucket_start")).agg(
        _first("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last("close").alias("close"),
        F.sum("volume").alias("volume"),
    )


def minute_volume(ticks: DataFrame, width_seconds: int = 60, trailing_hours: int = 24) -> DataFrame:
    """Volume per (isin, bucket), cut to each instrument's trailing ``trailing_hours``."""
    trailing = F.make_interval(hours=F.lit(trailing_hours))
    starts = ticks.groupBy("isin").agg((bucket_start(F.max("datetime"), width_seconds) - trailing).alias("start"))
    points = current_ticks(since_own_start(ticks, starts), ("isin", "datetime", "seq", "volume", "fetched_at"))
    vol = points.groupBy("isin", bucket_start("datetime", width_seconds).alias("bucket_start")).agg(
        F.sum("volume").alias("volume")
    )
    last = F.max("bucket_start").over(Window.partitionBy("isin"))
    return vol.withColumn("_last", last).where(F.col("bucket_start") >= F.col("_last") - trailing).drop("_last")


DAILY_BARS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, datetime, seq ORDER BY fetched_at DESC) AS rn
    FROM ticks) WHERE rn = 1
), d AS (
  SELECT *, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS day FROM cur
)
SELECT isin, day AS date,
       arg_min(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM d GROUP BY isin, day
"""
