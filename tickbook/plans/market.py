"""Price jobs: bars, histories, changes and movers over the stored tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbook.functions.periods import period_start
from tickbook.operators import bars, changes, companies, performance, rankings, ticks
from tickbook.session import fresh_dir
from tickbook.sources import sinks
from tickbook.sources.tables import Tables


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars per instrument from intraday ticks, each tick counted once."""
    return bars.daily_bars(Tables(spark, root).ticks)


def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One current row per chart point, the newest fetch winning."""
    t = Tables(spark, root).ticks
    return ticks.current_ticks(t)


def minute_bars(spark: SparkSession, root: str, width_seconds: int = 60) -> DataFrame:
    """Epoch-aligned candles per instrument from the ticks' own open/high/low/close."""
    return bars.minute_bars(Tables(spark, root).ticks, width_seconds)


def minute_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute volume over each instrument's trailing 24 hours of data."""
    return bars.minute_volume(Tables(spark, root).ticks)


def last_trading_date(spark: SparkSession, root: str) -> DataFrame:
    """The last market day present in the tick table."""
    return ticks.last_trading_date(Tables(spark, root).ticks)


def latest_session_ticks(spark: SparkSession, root: str) -> DataFrame:
    """All stored ticks of the last market day."""
    return ticks.latest_session_ticks(Tables(spark, root).ticks)


def scan_ticks(spark: SparkSession, root: str, date_from="2026-11-02", date_to="2026-11-06",
               isin: str | None = None) -> DataFrame:
    """Raw ticks within an inclusive range of their own market days."""
    return ticks.scan_ticks(Tables(spark, root).ticks, date_from, date_to, isin)


def current_member_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of the instruments in the newest company snapshot."""
    t = Tables(spark, root)
    return ticks.member_ticks(t.ticks, companies.current_members(t.companies))


def daily_history(spark: SparkSession, root: str, date_from=None, date_to=None,
                  isin: str | None = None) -> DataFrame:
    """Daily history: tick bars, completed by archive bars where ticks have none."""
    t = Tables(spark, root)
    return bars.daily_history(t.ticks, t.seed_bars, date_from, date_to, isin)


def scan_seed_bars(spark: SparkSession, root: str, date_from=None, date_to=None,
                   isin: str | None = None) -> DataFrame:
    """Archive bars, the newest snapshot winning per instrument and day."""
    return bars.scan_seed_bars(Tables(spark, root).seed_bars, date_from, date_to, isin)


def overlay_live_bars(spark: SparkSession, root: str, cutoff: str = "2026-12-17 23:00:00",
                      as_of: str = "2026-12-18") -> DataFrame:
    """Stored daily bars with the live session's bars recomputed from fresh ticks.

    ``cutoff`` is an instant in UTC (the default is midnight of 2026-12-18 in Warsaw).
    """
    t = Tables(spark, root)
    return bars.live_session_overlay(t.ticks, t.seed_bars, cutoff, as_of)


def gold_changes(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Day-over-day gold changes, newest first."""
    return changes.gold_changes(Tables(spark, root).gold_prices, limit)


def fx_changes(spark: SparkSession, root: str, rate_type: str = "A") -> DataFrame:
    """Day-over-day mid-rate changes per currency, rounded to four places."""
    return changes.ranked_fx_changes(Tables(spark, root).fx_rates, rate_type)


def latest_fx_quotes(spark: SparkSession, root: str, rate_type: str = "A") -> DataFrame:
    """Newest rate and change of every currency of a rate type."""
    return changes.latest_fx_quotes(Tables(spark, root).fx_rates, rate_type)


def latest_stock_change(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's own latest close, previous close and change."""
    t = Tables(spark, root)
    return changes.latest_stock_change(t.ticks, t.seed_bars)


def stock_changes_history(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Close changes for every instrument and day of its history."""
    t = Tables(spark, root)
    return changes.stock_changes_history(t.ticks, t.seed_bars, date_from, date_to)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, how many of the companies listed then rose, fell or stood still."""
    return performance.market_breadth(stock_changes_history(spark, root), Tables(spark, root).companies)


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Change of every stock, currency and gold over each chart period."""
    t = Tables(spark, root)
    return performance.period_returns({
        "stock": bars.daily_history(t.ticks, t.seed_bars).select(F.col("isin").alias("series"), "date", F.col("close").alias("value")),
        "currency": changes.fx_mid_days(t.fx_rates).select(
            F.col("code").alias("series"), F.col("effective_date").alias("date"), F.col("mid").alias("value")),
        "gold": changes.gold_days(t.gold_prices).select(F.lit("GOLD").alias("series"), "date", F.col("price").alias("value")),
    })


def gainers_losers(spark: SparkSession, root: str) -> DataFrame:
    """Every current company's latest move, labelled gainer or loser and ranked."""
    t = Tables(spark, root)
    return rankings.gainers_losers(t.ticks, t.seed_bars, t.companies)


def top_movers(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The strongest gainers and losers of the latest session."""
    return rankings.top_movers(gainers_losers(spark, root), n)


def market_grid(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """Gainers then losers, first twenty, marked up, down or flat."""
    return rankings.market_grid(gainers_losers(spark, root), size)


def enrich_with_company(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with the current company profile attached."""
    t = Tables(spark, root)
    return companies.enrich_with_company(bars.daily_bars(t.ticks), t.companies)


def latest_company_snapshot(spark: SparkSession, root: str, isin: str | None = None) -> DataFrame:
    """Profiles of the newest snapshot."""
    return companies.latest_company_snapshot(Tables(spark, root).companies, isin)


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    """Current companies labelled 'name (ticker)', ranked by ticker."""
    return companies.company_directory(Tables(spark, root).companies)


def validate_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Profile rows with the rules each breaks, written as ``store/valid`` and
    ``store/quarantine`` (rows with their reasons) and read back from both."""
    store = store or fresh_dir(spark, "validated-companies")
    checked = companies.validate_companies(Tables(spark, root).companies)
    sinks.write_split(checked, "valid", f"{store}/valid", f"{store}/quarantine")
    return spark.read.parquet(f"{store}/valid").unionByName(spark.read.parquet(f"{store}/quarantine"))


def company_series(spark: SparkSession, root: str, ticker: str = "GMX", period: str = "3M") -> DataFrame:
    """A ticker's current profile with its daily series over a trailing period.

    One day has no daily series; ``company_intraday_chart`` shows its ticks.
    """
    if period == "1D":
        raise ValueError("a period of one day has no daily series: use company_intraday_chart")
    t = Tables(spark, root)
    prof = (companies.company_by_ticker(t.companies, ticker).select(
        F.col("company_isin").alias("isin"), "ticker", "name"))
    # The profile restricts both scans to the company before any aggregation.
    keys = prof.select("isin")
    hist = bars.daily_history(t.ticks.join(keys, "isin", "left_semi"),
                              t.seed_bars.join(keys, "isin", "left_semi"))
    start = period_start(F.col("_last"), period)
    if start is not None:
        hist = (hist.withColumn("_last", F.max("date").over(Window.partitionBy("isin")))
                .where(F.col("date") >= start).drop("_last"))
    return hist.join(prof, "isin").select(
        "isin", "ticker", "name", "date", "open", "high", "low", "close", "volume")


def company_intraday_chart(spark: SparkSession, root: str, ticker: str = "GMX") -> DataFrame:
    """One-minute candles and volume of one company for the last market day."""
    t = Tables(spark, root)
    prof = (
        companies.company_by_ticker(t.companies, ticker).select(F.col("company_isin").alias("isin")))
    session = ticks.latest_session_ticks(t.ticks)
    mine = session.join(prof, "isin", "left_semi")
    return bars.minute_bars_with_volume(mine)


# Reference SQL (DuckDB, tables registered as views under their names) restating what the
# jobs above return with their default parameters; tests compare the jobs with it.

_CUR_TICKS = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, datetime, seq ORDER BY fetched_at DESC) AS rn
    FROM ticks) WHERE rn = 1)"""

_TICK_BARS = _CUR_TICKS + """,
tick_bars AS (
  SELECT isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date,
         arg_min(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         arg_max(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS close,
         CAST(sum(volume) AS BIGINT) AS volume
  FROM cur GROUP BY ALL),
seed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date,
           row_number() OVER (PARTITION BY isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE)
                              ORDER BY snapshot_ts DESC, datetime DESC) AS rn
    FROM seed_bars) WHERE rn = 1),
hist AS (
  SELECT isin, date, open, high, low, close, volume, 'ticks' AS origin FROM tick_bars
  UNION ALL
  SELECT s.isin, s.date, s.open, s.high, s.low, s.close, s.volume, 'seed' FROM seed s
  WHERE NOT EXISTS (SELECT 1 FROM tick_bars t WHERE t.isin = s.isin AND t.date = s.date)),
latest_co AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_isin ORDER BY snapshot_ts DESC) AS rn
    FROM companies WHERE date = (SELECT max(date) FROM companies)) WHERE rn = 1)"""

DEDUP_TICKS_SQL = "WITH " + _CUR_TICKS + " SELECT * FROM cur"

DAILY_HISTORY_SQL = "WITH " + _TICK_BARS + " SELECT * FROM hist"

LATEST_STOCK_CHANGE_SQL = "WITH " + _TICK_BARS + """,
l AS (SELECT isin, date, close, lag(close) OVER (PARTITION BY isin ORDER BY date) AS prev_close,
             row_number() OVER (PARTITION BY isin ORDER BY date DESC) AS rn FROM hist)
SELECT isin, date, close, prev_close, round((close - prev_close) / nullif(prev_close, 0) * 100, 4) AS change
FROM l WHERE rn = 1"""

STOCK_CHANGES_HISTORY_SQL = "WITH " + _TICK_BARS + """
SELECT isin, date, close, lag(close) OVER (PARTITION BY isin ORDER BY date) AS prev_close,
       round((close - lag(close) OVER (PARTITION BY isin ORDER BY date))
             / nullif(lag(close) OVER (PARTITION BY isin ORDER BY date), 0) * 100, 4) AS change
FROM hist"""

MARKET_BREADTH_SQL = "WITH ch AS (" + STOCK_CHANGES_HISTORY_SQL + """),
days AS (SELECT DISTINCT date, (SELECT max(c.date) FROM companies c WHERE c.date <= ch.date) AS snapshot FROM ch),
m AS (SELECT DISTINCT days.date, company_isin AS isin FROM days JOIN companies c ON c.date = days.snapshot
      WHERE company_isin IS NOT NULL)
SELECT m.date, count(*) AS n_members, count(*) FILTER (WHERE change > 0) AS n_up,
       count(*) FILTER (WHERE change < 0) AS n_down, count(*) FILTER (WHERE change = 0) AS n_flat,
       count(*) FILTER (WHERE change IS NULL) AS n_unpriced, CAST(sum(CAST(change AS DECIMAL(18, 4))) AS DOUBLE) / nullif(count(change), 0) AS avg_change
FROM m LEFT JOIN ch ON ch.isin = m.isin AND ch.date = m.date GROUP BY m.date"""

PERIOD_RETURNS_SQL = "WITH h AS (" + DAILY_HISTORY_SQL + """),
s AS (
  SELECT 'stock' AS asset, isin AS series, date, close AS value FROM h
  UNION ALL SELECT 'currency', code, effective_date, max(mid) FROM fx_rates WHERE rate_type = 'A' GROUP BY ALL
  UNION ALL SELECT 'gold', 'GOLD', CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d, max(price) FROM gold_prices
            WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY ALL),
v AS (SELECT *, max(date) OVER (PARTITION BY asset, series) AS end_date FROM s WHERE value IS NOT NULL AND date IS NOT NULL),
p(period, back) AS (VALUES ('1W', INTERVAL 7 DAY), ('1M', INTERVAL 1 MONTH), ('3M', INTERVAL 3 MONTH),
                           ('1Y', INTERVAL 12 MONTH), ('5Y', INTERVAL 60 MONTH), ('MAX', INTERVAL 1000 YEAR)),
r AS (SELECT asset, series, period, min(date) AS start_date, end_date, arg_min(value, date) AS start_value,
             arg_max(value, date) AS end_value
      FROM v, p WHERE date >= CAST(end_date - back AS DATE) GROUP BY asset, series, period, end_date)
SELECT *, round((end_value - start_value) / nullif(start_value, 0) * 100, 4) AS change FROM r"""

GAINERS_LOSERS_SQL = "WITH " + _TICK_BARS + """,
l AS (SELECT isin, date, close, lag(close) OVER (PARTITION BY isin ORDER BY date) AS prev_close,
             row_number() OVER (PARTITION BY isin ORDER BY date DESC) AS rn FROM hist),
m AS (SELECT l.isin, c.name, l.date, l.close, l.prev_close,
             round((l.close - l.prev_close) / nullif(l.prev_close, 0) * 100, 4) AS change
      FROM l JOIN latest_co c ON c.company_isin = l.isin WHERE rn = 1),
t AS (SELECT *, CASE WHEN change > 0 THEN 'gainer' ELSE 'loser' END AS type FROM m)
SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY abs(change) DESC NULLS LAST, isin) AS INTEGER) AS rank
FROM t"""

MINUTE_BARS_SQL = "WITH " + _CUR_TICKS + """
SELECT isin, time_bucket(INTERVAL 1 MINUTE, datetime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       arg_min(open, (datetime, seq)) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, (datetime, seq)) FILTER (WHERE close IS NOT NULL) AS close
FROM cur GROUP BY ALL"""

MINUTE_VOLUME_SQL = "WITH " + _CUR_TICKS + """,
v AS (SELECT isin, time_bucket(INTERVAL 1 MINUTE, datetime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
             CAST(sum(volume) AS BIGINT) AS volume FROM cur GROUP BY ALL)
SELECT isin, bucket_start, volume FROM v
WHERE bucket_start >= (SELECT max(bucket_start) FROM v v2 WHERE v2.isin = v.isin) - INTERVAL 24 HOURS"""

LAST_TRADING_DATE_SQL = """
SELECT max(CAST(timezone('Europe/Warsaw', datetime) AS DATE)) AS last_date FROM ticks"""

LATEST_SESSION_TICKS_SQL = """
SELECT * REPLACE (CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date) FROM ticks
WHERE CAST(timezone('Europe/Warsaw', datetime) AS DATE) =
      (SELECT max(CAST(timezone('Europe/Warsaw', datetime) AS DATE)) FROM ticks)"""

SCAN_TICKS_SQL = """
SELECT * REPLACE (CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date) FROM ticks
WHERE CAST(timezone('Europe/Warsaw', datetime) AS DATE) BETWEEN DATE '2026-11-02' AND DATE '2026-11-06'"""

CURRENT_MEMBER_TICKS_SQL = """
SELECT * FROM ticks WHERE isin IN (
  SELECT company_isin FROM companies WHERE date = (SELECT max(date) FROM companies))"""

SCAN_SEED_BARS_SQL = """
SELECT isin, date, datetime, open, high, low, close, volume, snapshot_date FROM (
  SELECT *, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date,
         row_number() OVER (PARTITION BY isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE)
                            ORDER BY snapshot_ts DESC, datetime DESC) AS rn
  FROM seed_bars) WHERE rn = 1"""

ENRICH_WITH_COMPANY_SQL = "WITH " + _TICK_BARS + """
SELECT b.isin, b.date, b.open, b.high, b.low, b.close, b.volume, c.name, c.ticker, c.full_name, c.sector,
       c.listed_since, c.headquarters_address, c.voivodeship, c.website, c.description,
       c.date AS snapshot_date, c.snapshot_ts
FROM tick_bars b JOIN latest_co c ON c.company_isin = b.isin"""

COMPANY_DIRECTORY_SQL = "WITH " + _TICK_BARS + """
SELECT company_isin, ticker, name, name || ' (' || ticker || ')' AS label,
       CAST(row_number() OVER (ORDER BY ticker, company_isin) AS INTEGER) AS rank
FROM latest_co"""

VALIDATE_RECORDS_SQL = """
SELECT company_isin, listed_since, date, snapshot_ts,
       list_filter([CASE WHEN company_isin IS NOT NULL
                          AND NOT regexp_full_match(company_isin, '[A-Z]{2}[A-Z0-9]{10}') THEN 'isin' END,
                    CASE WHEN listed_since IS NOT NULL
                          AND (NOT regexp_full_match(listed_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               OR try_strptime(listed_since, '%Y-%m-%d') IS NULL) THEN 'date' END],
                   lambda x: x IS NOT NULL) AS errors
FROM companies"""

COMPANY_SERIES_SQL = "WITH " + _TICK_BARS + """,
co AS (SELECT company_isin AS isin, ticker, name FROM latest_co WHERE ticker = 'GMX'),
s AS (SELECT h.* FROM hist h JOIN co USING (isin)),
lim AS (SELECT isin, max(date) AS last FROM s GROUP BY isin)
SELECT s.isin, co.ticker, co.name, s.date, s.open, s.high, s.low, s.close, s.volume
FROM s JOIN co USING (isin) JOIN lim USING (isin)
WHERE s.date >= CAST(lim.last - INTERVAL 3 MONTH AS DATE)"""

COMPANY_INTRADAY_CHART_SQL = "WITH " + _TICK_BARS + """,
day AS (SELECT max(CAST(timezone('Europe/Warsaw', datetime) AS DATE)) AS d FROM ticks),
p AS (SELECT * FROM cur WHERE isin IN (SELECT company_isin FROM latest_co WHERE ticker = 'GMX')
        AND CAST(timezone('Europe/Warsaw', datetime) AS DATE) = (SELECT d FROM day))
SELECT isin, time_bucket(INTERVAL 1 MINUTE, datetime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       arg_min(open, (datetime, seq)) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, (datetime, seq)) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM p GROUP BY ALL"""

OVERLAY_LIVE_BARS_SQL = """
WITH cur_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, datetime, seq ORDER BY fetched_at DESC) AS rn
    FROM ticks) WHERE rn = 1),
cur_old AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, datetime, seq ORDER BY fetched_at DESC) AS rn
    FROM ticks WHERE fetched_at < TIMESTAMPTZ '2026-12-17 23:00:00+00') WHERE rn = 1),
bars_all AS (
  SELECT isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date,
         arg_min(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS close,
         CAST(sum(volume) AS BIGINT) AS volume FROM cur_all GROUP BY ALL),
bars_old AS (
  SELECT isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date,
         arg_min(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS close,
         CAST(sum(volume) AS BIGINT) AS volume FROM cur_old GROUP BY ALL),
seed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date, open, high, low, close, volume,
           row_number() OVER (PARTITION BY isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE)
                              ORDER BY snapshot_ts DESC, datetime DESC) AS rn
    FROM seed_bars) WHERE rn = 1),
stored AS (
  SELECT * FROM bars_old
  UNION ALL SELECT * FROM seed s WHERE NOT EXISTS (SELECT 1 FROM bars_old b WHERE b.isin = s.isin AND b.date = s.date)),
fresh AS (SELECT * FROM bars_all WHERE date = DATE '2026-12-18')
SELECT * FROM fresh
UNION ALL SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.isin = s.isin AND f.date = s.date)"""

REFRESH_DAILY_BARS_SQL = "WITH " + _TICK_BARS + """
SELECT isin, date, open, high, low, close, volume FROM tick_bars b
WHERE EXISTS (SELECT 1 FROM ticks t WHERE t.isin = b.isin
              AND CAST(timezone('Europe/Warsaw', t.datetime) AS DATE) = b.date
              AND t.fetched_at >= TIMESTAMPTZ '2026-12-17 23:00:00+00')"""

TOP_MOVERS_SQL = "SELECT *, rank = 1 AS leader FROM (" + GAINERS_LOSERS_SQL + ") WHERE rank <= 3"

MARKET_GRID_SQL = """
SELECT isin, name, date, close, change, type,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS direction, grid_rank
FROM (SELECT *, CAST(row_number() OVER (ORDER BY type = 'loser', rank) AS INTEGER) AS grid_rank
      FROM (""" + GAINERS_LOSERS_SQL + """))
WHERE grid_rank <= 20"""
