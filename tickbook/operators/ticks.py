"""Tick-table operators: current rows per chart point, sessions and member filters.

Ticks land once per poll, and every poll repeats the day so far, so a chart point
(isin, datetime, seq) appears many times. Its newest fetch is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.timecols import MARKET_TZ, local_day

POINT_KEY = ("isin", "datetime", "seq")
TICK_COLUMNS = (
    "isin", "datetime", "price", "open", "high", "low", "close", "volume", "date", "seq", "fetched_at",
)


def current_ticks(ticks: DataFrame, columns: tuple[str, ...] = TICK_COLUMNS) -> DataFrame:
    """One row per chart point: the values of its row with the greatest ``fetched_at``.

    A hash aggregate on the point key; the partial aggregate collapses redeliveries
    before the shuffle. Rows tied on ``fetched_at`` are copies, so any of them is the row.
    """
    values = [c for c in columns if c not in POINT_KEY and c != "fetched_at"]
    aggs = [F.max_by(c, "fetched_at").alias(c) for c in values]
    aggs.append(F.max("fetched_at").alias("fetched_at"))
    out = ticks.groupBy(*POINT_KEY).agg(*aggs)
    return out.select(*[c for c in columns if c in out.columns])


def with_own_day(ticks: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Replace the stored fetch-run ``date`` with the point's own market day."""
    return ticks.withColumn("date", local_day("datetime", tz))


def last_trading_date(ticks: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """One row: the greatest market day of any tick (null for an empty table)."""
    return ticks.agg(F.max(local_day("datetime", tz)).alias("last_date"))


def latest_session_ticks(ticks: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Every stored tick of the last market day in the table, dated by its own day."""
    last = ticks.select(F.max(local_day("datetime", tz))).scalar()
    # No day is longer than 25 hours; the bound lets the reader skip earlier row groups.
    since = ticks.select(F.max("datetime") - F.expr("INTERVAL 25 HOURS")).scalar()
    return with_own_day(ticks.where(F.col("datetime") >= since), tz).where(F.col("date") == last)


def within_days(rows: DataFrame, date_from=None, date_to=None, tz: str = MARKET_TZ) -> DataFrame:
    """Rows whose ``datetime`` lies on a market day in [date_from, date_to].

    Bounds are also applied to ``datetime`` as a slightly wider instant range, so the
    Parquet reader can skip row groups by statistics.
    """
    day = local_day("datetime", tz)
    if date_from is not None:
        first = F.lit(str(date_from)).cast("timestamp") - F.expr("INTERVAL 1 DAY")
        rows = rows.where((F.col("datetime") >= first) & (day >= F.lit(date_from).cast("date")))
    if date_to is not None:
        end = F.lit(str(date_to)).cast("timestamp") + F.expr("INTERVAL 2 DAYS")
        rows = rows.where((F.col("datetime") < end) & (day <= F.lit(date_to).cast("date")))
    return rows


def scan_ticks(ticks: DataFrame, date_from=None, date_to=None, isin: str | None = None,
               tz: str = MARKET_TZ) -> DataFrame:
    """Raw ticks (all deliveries) whose own market day lies in [date_from, date_to]."""
    out = ticks if isin is None else ticks.where(F.col("isin") == isin)
    return with_own_day(within_days(out, date_from, date_to, tz), tz).select(
        "isin", "datetime", "seq", "price", "open", "high", "low", "close", "volume", "date", "fetched_at"
    )


def member_ticks(ticks: DataFrame, members: DataFrame) -> DataFrame:
    """Ticks of instruments listed in ``members`` (a column ``company_isin``), all deliveries kept."""
    keys = members.select(F.col("company_isin").alias("isin")).distinct()
    return ticks.join(keys, "isin", "left_semi")


def since_own_start(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows at or after their instrument's own start; ``starts`` has one (isin, start) each.

    An instrument that has been suspended for long then adds its own old rows only. The
    earliest start bounds the scan, so that the reader can skip row groups before it.
    """
    starts = starts.select(F.col("isin").alias("_isin"), F.col("start").alias("_start"))
    recent = rows.where(F.col("datetime") >= starts.select(F.min("_start")).scalar())
    own = F.col("isin").eqNullSafe(F.col("_isin")) & (F.col("datetime") >= F.col("_start"))
    return recent.join(starts, own).select(*rows.columns)
