"""Day-over-day changes of gold, currency rates and stock closes.

Percent change is (x - prev) / prev * 100 against the series' previous date present
(no gap filling); a null or zero previous value gives a null change. The lag runs over
the whole history before any date filter, so the first day of a range keeps its change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.checks import parse_iso_day
from tickbook.functions.numbers import is_rise, pct_change
from tickbook.functions.ranking import rank_rows
from tickbook.functions.timecols import local_day
from tickbook.operators.bars import daily_history
from tickbook.operators.ticks import since_own_start


def gold_days(gold_prices: DataFrame) -> DataFrame:
    """Gold prices with the stored text date read as a day; bad dates dropped, repeats collapsed."""
    parsed = gold_prices.select(parse_iso_day(F.col("date")).alias("date"), "price")
    return parsed.where(F.col("date").isNotNull()).groupBy("date").agg(F.max("price").alias("price"))


def gold_changes(gold_prices: DataFrame, limit: int | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Gold price changes, unrounded, ranked newest first; ``limit`` applies after the lag.

    ``keys`` names series columns when several commodities share one table.
    """
    g = gold_days(gold_prices)
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    prev = F.lag("price").over(w)
    out = (g.withColumn("prev_price", prev)
           .withColumn("is_rise", is_rise(F.col("price"), F.col("prev_price")))
           .withColumn("change", pct_change(F.col("price"), F.col("prev_price"))))
    wr = (Window.partitionBy(*keys) if keys else Window).orderBy(F.desc("date"))
    out = out.withColumn("rank", F.row_number().over(wr))
    if limit:
        out = out.where(F.col("rank") <= limit)
    return out.select("date", "price", "prev_price", "is_rise", "change", "rank")


def fx_mid_days(fx_rates: DataFrame, rate_type: str = "A") -> DataFrame:
    """Mid rates of one type, one row per (code, effective_date), with the day's currency name."""
    rows = fx_rates.where((F.col("rate_type") == rate_type) & F.col("mid").isNotNull())
    return rows.groupBy("code", "effective_date").agg(
        F.max("mid").alias("mid"), F.max("currency").alias("currency")
    )


def fx_changes(fx_rates: DataFrame, rate_type: str = "A") -> DataFrame:
    """Per currency: previous mid, rise flag and change rounded to 4 places."""
    d = fx_mid_days(fx_rates, rate_type)
    w = Window.partitionBy("code").orderBy("effective_date")
    out = (d.withColumn("prev_mid", F.lag("mid").over(w))
           .withColumn("is_rise", is_rise(F.col("mid"), F.col("prev_mid")))
           .withColumn("change", F.round(pct_change(F.col("mid"), F.col("prev_mid")), 4)))
    return out


def ranked_fx_changes(fx_rates: DataFrame, rate_type: str = "A") -> DataFrame:
    """fx_changes ranked newest first, then by code (a distributed global rank)."""
    out = rank_rows(fx_changes(fx_rates, rate_type), [F.col("effective_date").desc(), F.col("code").asc()])
    return out.select(
        "effective_date", "code", "currency", "mid", "prev_mid", "is_rise", "change", "rank"
    )


def latest_fx_quotes(fx_rates: DataFrame, rate_type: str = "A", codes: list[str] | None = None) -> DataFrame:
    """Each currency's own newest rate (as ``price``) with its change and rise flag."""
    src = fx_rates if codes is None else fx_rates.where(F.col("code").isin(list(codes)))
    ch = fx_changes(src, rate_type)
    newest = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("effective_date")))
    return (ch.withColumn("_n", newest).where(F.col("_n") == 1)
            .select("code", "currency", "effective_date", F.col("mid").alias("price"), "change", "is_rise"))


def close_changes(closes: DataFrame) -> DataFrame:
    """Adds prev_close and change (4 places) per isin over (isin, date, close) rows."""
    w = Window.partitionBy("isin").orderBy("date")
    return (closes.withColumn("prev_close", F.lag("close").over(w))
            .withColumn("change", F.round(pct_change(F.col("close"), F.col("prev_close")), 4)))


def stock_changes_history(ticks: DataFrame, seed_bars: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Close change for every instrument and day of its full history; range applied after the lag."""
    closes = daily_history(ticks, seed_bars).select("isin", "date", "close")
    out = close_changes(closes)
    if date_from is not None:
        out = out.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.where(F.col("date") <= F.lit(date_to).cast("date"))
    return out.select("isin", "date", "close", "prev_close", "change")


def latest_stock_change(ticks: DataFrame, seed_bars: DataFrame) -> DataFrame:
    """Each instrument's own latest close with the previous close and change.

    Bars are built only from each instrument's own last two days.
    """
    seen = [rows.groupBy("isin", local_day("datetime").alias("date")).agg(F.min("datetime").alias("first"))
            for rows in (ticks, seed_bars)]
    days = seen[0].unionByName(seen[1]).groupBy("isin", "date").agg(F.min("first").alias("first"))
    newest = F.row_number().over(Window.partitionBy("isin").orderBy(F.desc("date")))
    starts = days.withColumn("_n", newest).where(F.col("_n") <= 2).groupBy("isin").agg(F.min("first").alias("start"))
    recent = [since_own_start(rows, starts) for rows in (ticks, seed_bars)]
    closes = daily_history(*recent).select("isin", "date", "close")
    w = Window.partitionBy("isin").orderBy(F.desc("date"))
    return (closes.withColumn("prev_close", F.lead("close").over(w))
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1)
            .withColumn("change", F.round(pct_change(F.col("close"), F.col("prev_close")), 4))
            .select("isin", "date", "close", "prev_close", "change"))


GOLD_CHANGES_SQL = """
WITH g AS (
  SELECT DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, price
  FROM gold_prices WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), g2 AS (SELECT date, max(price) AS price FROM g WHERE date IS NOT NULL GROUP BY date),
l AS (SELECT *, lag(price) OVER (ORDER BY date) AS prev_price FROM g2)
SELECT date, price, prev_price,
       coalesce(price - prev_price > 0, false) AS is_rise,
       (price - prev_price) / nullif(prev_price, 0) * 100 AS change,
       CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank
FROM l
"""

FX_CHANGES_SQL = """
WITH d AS (
  SELECT code, effective_date, max(mid) AS mid, max(currency) AS currency
  FROM fx_rates WHERE rate_type = 'A' AND mid IS NOT NULL GROUP BY code, effective_date
), l AS (SELECT *, lag(mid) OVER (PARTITION BY code ORDER BY effective_date) AS prev_mid FROM d)
SELECT effective_date, code, currency, mid, prev_mid,
       coalesce(mid - prev_mid > 0, false) AS is_rise,
       round((mid - prev_mid) / nullif(prev_mid, 0) * 100, 4) AS change,
       CAST(row_number() OVER (ORDER BY effective_date DESC, code) AS INTEGER) AS rank
FROM l
"""
