"""News jobs: stored stories, tags, relevance, pages and day groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import news as ops
from tickbook.operators import performance, ranges
from tickbook.operators.tagging import tag_companies as _tag
from tickbook.sources.tables import Tables, scan_table as _scan_table

AS_OF = "2026-12-18"


def dedup_news(spark: SparkSession, root: str) -> DataFrame:
    """One stored story per link, from its newest day."""
    return ops.dedup_news(Tables(spark, root).news)


def tag_companies(spark: SparkSession, root: str) -> DataFrame:
    """Every stored story with the companies its summary mentions."""
    t = Tables(spark, root)
    return _tag(t.news, t.aliases)


def news_for_company(spark: SparkSession, root: str, isin: str = "PLZHOT000013") -> DataFrame:
    """Stories tagged with one company."""
    t = Tables(spark, root)
    return ops.news_for_company(t.news, t.aliases, isin)


def relevant_news(spark: SparkSession, root: str, filter_by_keywords: bool = True) -> DataFrame:
    """Stories that mention a company or a finance keyword, newest first."""
    t = Tables(spark, root)
    return ops.relevant_news(t.news, t.aliases, filter_by_keywords)


def news_today(spark: SparkSession, root: str, as_of: str = AS_OF, source: str | None = None,
               isin: str | None = None) -> DataFrame:
    """The current day's stories, one per link, optionally of one site or about one company."""
    t = Tables(spark, root)
    return ops.news_today(t.news, as_of, source, t.aliases, isin)


def company_news_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stories per company and day, for an activity chart."""
    t = Tables(spark, root)
    return ops.company_news_counts(t.news, t.aliases)


def tagged_stories(t: Tables) -> DataFrame:
    """(link, isin, published_at) for every stored story and each company it mentions."""
    return _tag(ops.dedup_news(t.news), t.aliases).select("link", F.explode(F.array_distinct("company_isins")).alias("isin"), "published_at")


def news_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How each mentioned company's share price moved after a story."""
    t = Tables(spark, root)
    return performance.news_price_reaction(tagged_stories(t), t.ticks)


def scan_news(spark: SparkSession, root: str, date_from="2026-12-01", date_to=None, source=None,
              isin=None, only_isin: bool = False) -> DataFrame:
    """Stories by source, date range and company, one per link, newest first."""
    t = Tables(spark, root)
    return ops.scan_news(t.news, t.aliases, date_from, date_to, source, isin, only_isin)


def news_by_day(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Stories grouped by day, two days per page, today labelled."""
    return ops.news_by_day(Tables(spark, root).news, as_of)


def news_page(spark: SparkSession, root: str, isin: str | None = None, offset: int = 0) -> DataFrame:
    """A page of the newest stories, with a display date and whether more remain."""
    t = Tables(spark, root)
    return ops.news_page(t.news, t.aliases, isin, offset)


def news_timeline(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Relevant stories up to a day, history and today merged by link."""
    t = Tables(spark, root)
    return ops.news_timeline(t.news, t.aliases, as_of)


def trading_week(spark: SparkSession, root: str, only_current: bool = False, as_of: str = AS_OF) -> DataFrame:
    """Stories labelled with the Monday and Friday of their week."""
    return ops.trading_week(Tables(spark, root).news, "date", only_current, as_of)


def filter_range(spark: SparkSession, root: str, date_from="2026-10-01", date_to="2026-10-31",
                 source: str | None = "rynekdzis") -> DataFrame:
    """Stories within a date range from one source (a None condition is skipped)."""
    return ranges.filter_range(Tables(spark, root).news, "date", date_from, date_to, source=source)


def scan_table(spark: SparkSession, root: str, predicate="source = 'finanse24'", columns=None) -> DataFrame:
    """Stored news rows meeting a predicate (None: all rows), with the file each came from."""
    return _scan_table(Tables(spark, root).news, predicate, columns)


# Reference SQL (DuckDB) for the jobs above at their default parameters. Company tags
# need look-behind matching, which DuckDB's regex engine lacks, so tag-based jobs are
# checked against a Python scan in the tests instead.

_STORIES = """stories AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY date DESC, source, title, fetched_at DESC) AS rn
    FROM news) WHERE rn = 1)"""

DEDUP_NEWS_SQL = "WITH " + _STORIES + " SELECT * FROM stories"

NEWS_TODAY_SQL = """
WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY date DESC, source, title, fetched_at DESC) AS rn
    FROM news WHERE date >= DATE '2026-12-18') WHERE rn = 1)
SELECT *, CAST(row_number() OVER (ORDER BY date DESC, published_at DESC NULLS LAST, link) AS INTEGER) AS rank
FROM s"""

NEWS_BY_DAY_SQL = "WITH " + _STORIES + """,
d AS (
  SELECT date,
         list({'title': title, 'link': link, 'summary': summary, 'published_at': published_at}
              ORDER BY published_at DESC NULLS LAST, link) AS stories,
         CAST(count(*) AS INTEGER) AS n_stories
  FROM stories GROUP BY date)
SELECT date, stories, n_stories,
       CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS day_rank,
       CAST((row_number() OVER (ORDER BY date DESC) + 1) // 2 AS INTEGER) AS page,
       CASE WHEN date = DATE '2026-12-18' THEN 'Today' END AS label
FROM d"""

NEWS_PAGE_SQL = "WITH " + _STORIES + """,
r AS (SELECT link, title, date, strftime(date, '%Y-%m-%d') AS display_date,
             CAST(row_number() OVER (ORDER BY date DESC, published_at DESC NULLS LAST, link) AS INTEGER) AS rank,
             count(*) OVER () AS n_total
      FROM stories)
SELECT *, n_total > 5 AS has_more FROM r WHERE rank <= 5"""

TRADING_WEEK_SQL = """
SELECT *, CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY + INTERVAL 4 DAY AS DATE) AS week_end
FROM news"""

FILTER_RANGE_SQL = """
SELECT * FROM news WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' AND source = 'rynekdzis'"""

NEWS_DIGEST_SQL = "WITH " + _STORIES + """
SELECT date, CAST(count(*) AS INTEGER) AS n_stories,
       string_agg('- ' || title || '  ' || chr(10) || 'podsumowanie: ' || coalesce(summary, '') || '  ',
                  chr(10) ORDER BY published_at NULLS LAST, link) AS text
FROM stories GROUP BY date"""
