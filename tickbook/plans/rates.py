"""Currency and gold jobs: scans, watch lists, charts, catalogs and quote cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.checks import parse_iso_day
from tickbook.operators import changes, ranges, unions
from tickbook.sources.tables import Tables

WATCHED = ("USD", "EUR", "CHF")


def scan_fx_rates(spark: SparkSession, root: str, rate_type: str = "A", date_from="2026-01-01",
                  date_to=None, code: str | None = None) -> DataFrame:
    """One rate type's stored rows within an effective-date range, optionally one code."""
    fx = Tables(spark, root).fx_rates.where(F.col("rate_type") == rate_type)
    return ranges.filter_range(fx, "effective_date", date_from, date_to, code=code)


def scan_gold_prices(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Gold prices with text dates read as days, within an optional range."""
    g = Tables(spark, root).gold_prices.select(parse_iso_day(F.col("date")).alias("date"), "price")
    return ranges.filter_range(g.where(F.col("date").isNotNull()), "date", date_from, date_to)


def fx_watchlist(spark: SparkSession, root: str, rate_type: str = "A", codes=WATCHED) -> DataFrame:
    """Stored rates of one type for a list of codes."""
    fx = Tables(spark, root).fx_rates
    return fx.where((F.col("rate_type") == rate_type) & F.col("code").isin(list(codes)))


def trailing_range(spark: SparkSession, root: str, period: str = "1M", rate_type: str = "A") -> DataFrame:
    """Rates of a type within a trailing period of each currency's own last day."""
    fx = Tables(spark, root).fx_rates.where(F.col("rate_type") == rate_type)
    return ranges.trailing_range(fx, period, "effective_date", ["code"])


def fx_chart_series(spark: SparkSession, root: str, codes=WATCHED, rate_type: str = "A",
                    period: str = "3M") -> DataFrame:
    """Watched currencies' mid rates over a trailing period, for charts."""
    return unions.fx_chart_series(Tables(spark, root).fx_rates, list(codes), rate_type, period)


def gold_chart_series(spark: SparkSession, root: str, period: str = "1Y") -> DataFrame:
    """Gold prices over a trailing period ending on the last stored day."""
    g = changes.gold_days(Tables(spark, root).gold_prices)
    return ranges.trailing_range(g, period, "date", []).select("date", "price")


def currency_catalog(spark: SparkSession, root: str, rate_type: str = "A") -> DataFrame:
    """Distinct codes of a rate type with their newest display name, and their count."""
    fx = Tables(spark, root).fx_rates.where(F.col("rate_type") == rate_type)
    names = fx.groupBy("code").agg(F.max_by("currency", F.struct("effective_date", "currency")).alias("currency"))
    total = fx.select(F.count_distinct("code")).scalar()
    return names.withColumn("n_codes", total)


def quote_board(spark: SparkSession, root: str, codes=WATCHED) -> DataFrame:
    """Quote cards: watched currencies' latest rate and change, plus gold."""
    t = Tables(spark, root)
    return unions.quote_board(t.fx_rates, t.gold_prices, list(codes))


def history_spans(fx_rates: DataFrame) -> DataFrame:
    """(series, start, end) per rate type: the stored span of each series."""
    return fx_rates.groupBy(F.col("rate_type").alias("series")).agg(
        F.min("effective_date").alias("start"), F.max("effective_date").alias("end"))


def split_date_ranges(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Request periods that re-fetch each rate type's stored span in ``months`` steps."""
    spans = history_spans(Tables(spark, root).fx_rates)
    return ranges.split_date_ranges(spans, months)


# Reference SQL (DuckDB) for the jobs above at their default parameters.

SCAN_FX_RATES_SQL = """
SELECT * FROM fx_rates WHERE rate_type = 'A' AND effective_date >= DATE '2026-01-01'"""

SCAN_GOLD_PRICES_SQL = """
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, price FROM gold_prices
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL"""

FX_WATCHLIST_SQL = """
SELECT * FROM fx_rates WHERE rate_type = 'A' AND code IN ('USD', 'EUR', 'CHF')"""

TRAILING_RANGE_SQL = """
SELECT f.* FROM fx_rates f
JOIN (SELECT code, max(effective_date) AS last FROM fx_rates WHERE rate_type = 'A' GROUP BY code) l USING (code)
WHERE f.rate_type = 'A' AND f.effective_date BETWEEN CAST(l.last - INTERVAL 1 MONTH AS DATE) AND l.last"""

FX_CHART_SERIES_SQL = """
WITH d AS (SELECT code, effective_date, max(mid) AS mid FROM fx_rates
           WHERE rate_type = 'A' AND mid IS NOT NULL AND code IN ('USD', 'EUR', 'CHF') GROUP BY ALL),
l AS (SELECT code, max(effective_date) AS last FROM d GROUP BY code)
SELECT code, effective_date, mid FROM d JOIN l USING (code)
WHERE effective_date BETWEEN CAST(last - INTERVAL 3 MONTH AS DATE) AND last"""

GOLD_CHART_SERIES_SQL = """
WITH g AS (SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, max(price) AS price FROM gold_prices
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
           GROUP BY 1)
SELECT * FROM g WHERE date >= CAST((SELECT max(date) FROM g) - INTERVAL 12 MONTH AS DATE)"""

CURRENCY_CATALOG_SQL = """
SELECT code, arg_max(currency, (effective_date, currency)) AS currency,
       (SELECT count(DISTINCT code) FROM fx_rates WHERE rate_type = 'A') AS n_codes
FROM fx_rates WHERE rate_type = 'A' GROUP BY code"""

LATEST_FX_QUOTES_SQL = """
WITH d AS (SELECT code, effective_date, max(mid) AS mid, max(currency) AS currency FROM fx_rates
           WHERE rate_type = 'A' AND mid IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(mid) OVER (PARTITION BY code ORDER BY effective_date) AS prev,
             row_number() OVER (PARTITION BY code ORDER BY effective_date DESC) AS rn FROM d)
SELECT code, currency, effective_date, mid AS price,
       round((mid - prev) / nullif(prev, 0) * 100, 4) AS change, coalesce(mid - prev > 0, false) AS is_rise
FROM l WHERE rn = 1"""

QUOTE_BOARD_SQL = """
WITH d AS (SELECT code, effective_date, max(mid) AS mid FROM fx_rates
           WHERE rate_type = 'A' AND mid IS NOT NULL AND code IN ('USD', 'EUR', 'CHF') GROUP BY ALL),
l AS (SELECT *, lag(mid) OVER (PARTITION BY code ORDER BY effective_date) AS prev,
             row_number() OVER (PARTITION BY code ORDER BY effective_date DESC) AS rn FROM d),
g AS (SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, max(price) AS price FROM gold_prices
      WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      GROUP BY 1),
gl AS (SELECT *, lag(price) OVER (ORDER BY date) AS prev, row_number() OVER (ORDER BY date DESC) AS rn FROM g)
SELECT code, effective_date, mid AS price, round((mid - prev) / nullif(prev, 0) * 100, 4) AS change,
       coalesce(mid - prev > 0, false) AS is_rise FROM l WHERE rn = 1
UNION ALL
SELECT 'GOLD', date, price, (price - prev) / nullif(prev, 0) * 100, coalesce(price - prev > 0, false)
FROM gl WHERE rn = 1"""

SPLIT_DATE_RANGES_SQL = """
WITH s AS (SELECT rate_type AS series, min(effective_date) AS start, max(effective_date) AS "end"
           FROM fx_rates GROUP BY rate_type),
k AS (SELECT series, start, "end", CAST(k AS INTEGER) AS period_no,
             CAST(start + k * 3 * INTERVAL 1 MONTH AS DATE) AS period_start,
             CAST(start + (k + 1) * 3 * INTERVAL 1 MONTH AS DATE) AS next_start
      FROM s, range(0, 400) t(k))
SELECT series, period_no, period_start, least(CAST(next_start - INTERVAL 1 DAY AS DATE), "end") AS period_end
FROM k WHERE period_start <= "end"
"""
