"""News operators: one story per link, relevance, company filters, pages and day groups.

The same link is fetched many times. A story is the link's row with the latest date,
then the smallest source, then the smallest title, then the latest fetch: chosen by a
grouped min over a composite key, so duplicates collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.ranking import rank_rows
from tickbook.functions.textcols import keyword_pattern
from tickbook.operators.tagging import tag_companies

NEWS_COLUMNS = ("title", "link", "date", "summary", "source", "published_at", "fetched_at")


def _story_key() -> Column:
    """Smallest key = preferred row: latest date, smallest source and title, latest fetch."""
    return F.struct(
        (-F.unix_date("date")).alias("d"),
        F.col("source").alias("s"),
        F.col("title").alias("t"),
        (-F.unix_micros("fetched_at")).alias("f"),
    )


def dedup_news(news: DataFrame) -> DataFrame:
    """One row per exact link, with every value from its preferred stored row."""
    cols = [c for c in news.columns if c != "link"]
    picked = news.groupBy("link").agg(F.min_by(F.struct(*cols), _story_key()).alias("_r"))
    return picked.select("link", "_r.*").select(*news.columns)


def newest_first() -> list[Column]:
    """Display order of stories: date, then publication time (unknown last), then link."""
    return [F.col("date").desc(), F.col("published_at").desc_nulls_last(), F.col("link").asc()]


def only_source(rows: DataFrame, source: str | None, stored: DataFrame) -> DataFrame:
    """Rows of ``source``; a source that is null or unknown in all ``stored`` news keeps every row."""
    if source is None:
        return rows
    hit = F.col("source") == source
    known = stored.where(hit).select(F.lit(1)).limit(1).exists()
    return rows.where(hit | ~known)


def news_today(news: DataFrame, as_of, source: str | None = None, aliases: DataFrame | None = None,
               isin: str | None = None) -> DataFrame:
    """Stories dated on or after ``as_of``, one per link, ranked newest first.

    With ``isin`` only stories whose summary mentions that company (by ``aliases``) are kept.
    """
    rows = only_source(news.where(F.col("date") >= F.lit(as_of).cast("date")), source, news)
    if isin is not None:
        rows = news_for_company(rows, aliases, isin).select(*news.columns)
    return rank_rows(dedup_news(rows), newest_first())


def keyword_hit(col: str, pattern: str) -> Column:
    return F.coalesce(F.col(col).rlike(pattern), F.lit(False))


def relevant(tagged: DataFrame, filter_by_keywords: bool = True) -> DataFrame:
    """Stories with a company tag or, optionally, a finance keyword starting a word."""
    cond = F.size("company_isins") > 0
    if filter_by_keywords:
        p = keyword_pattern()
        cond = cond | keyword_hit("title", p) | keyword_hit("summary", p)
    return tagged.where(cond)


def relevant_news(news: DataFrame, aliases: DataFrame, filter_by_keywords: bool = True) -> DataFrame:
    """Relevant stored rows (repeats kept) with tags, ranked newest first."""
    rows = relevant(tag_companies(news, aliases), filter_by_keywords)
    order = newest_first() + [F.col("fetched_at").desc()]
    return rank_rows(rows, order)


def news_for_company(news: DataFrame, aliases: DataFrame, isin: str) -> DataFrame:
    """Stored rows whose tags contain ``isin``."""
    return tag_companies(news, aliases).where(F.array_contains("company_isins", isin))


def scan_news(news: DataFrame, aliases: DataFrame, date_from=None, date_to=None,
              source: str | None = None, isin: str | None = None, only_isin: bool = False) -> DataFrame:
    """Filtered, tagged stories, one per link, ranked newest first. Filters run before dedup."""
    rows = news
    if date_from is not None:
        rows = rows.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        rows = rows.where(F.col("date") <= F.lit(date_to).cast("date"))
    rows = only_source(rows, source, news)
    rows = tag_companies(rows, aliases)
    if isin is not None:
        rows = rows.where(F.array_contains("company_isins", isin))
    if only_isin:
        rows = rows.where(F.size("company_isins") > 0)
    return rank_rows(dedup_news(rows), newest_first())


def news_by_day(news: DataFrame, as_of, per_page: int = 2) -> DataFrame:
    """One row per day with its stories (newest first), day rank, page and a 'Today' label.

    Days are ranked by themselves, so that only their dates meet in one task.
    """
    stories = dedup_news(news)
    key = F.struct(
        F.col("published_at").isNull().alias("n"),
        (-F.unix_micros("published_at")).alias("p"),
        F.col("link").alias("l"),
    )
    item = F.struct(key.alias("k"), F.struct("title", "link", "summary", "published_at").alias("v"))
    days = stories.groupBy("date").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    newest = dedup_news(news.select("link", "date", "source", "title", "fetched_at")).select("date").distinct()
    ranks = newest.withColumn("day_rank", F.row_number().over(Window.orderBy(F.desc("date"))))
    return days.join(ranks, "date").select(
        "date", F.transform("_items", lambda x: x["v"]).alias("stories"), F.size("_items").alias("n_stories"), "day_rank",
        ((F.col("day_rank") + per_page - 1) / per_page).cast("int").alias("page"),
        F.when(F.col("date") == F.lit(as_of).cast("date"), F.lit("Today")).alias("label"),
    )


def news_page(news: DataFrame, aliases: DataFrame, isin: str | None = None, offset: int = 0,
              page_size: int = 5) -> DataFrame:
    """The first ``offset + page_size`` stories (overall or for one company), newest first."""
    stories = dedup_news(news)
    if isin is not None:
        stories = tag_companies(stories, aliases).where(F.array_contains("company_isins", isin))
    stories = stories.select("link", "title", "date", "published_at")
    total = stories.select(F.count(F.lit(1))).scalar()
    keep = offset + page_size
    shown = stories.orderBy(*newest_first()).limit(keep)
    ranked = shown.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    return (ranked.withColumn("n_total", total)
            .select("link", "title", "date", F.date_format("date", "yyyy-MM-dd").alias("display_date"),
                    "rank", "n_total", (F.col("n_total") > keep).alias("has_more")))


def company_news_counts(news: DataFrame, aliases: DataFrame) -> DataFrame:
    """Stories per company and day; a story counts once for each company its summary mentions."""
    tagged = tag_companies(dedup_news(news), aliases)
    return tagged.select(F.explode(F.array_distinct("company_isins")).alias("isin"), "date").groupBy("isin", "date").agg(
        F.count(F.lit(1)).cast("int").alias("n_stories"))


def news_timeline(news: DataFrame, aliases: DataFrame, as_of) -> DataFrame:
    """Relevant stories up to ``as_of``, one per link, marked 'today' or 'history'."""
    day = F.lit(as_of).cast("date")
    rows = relevant(tag_companies(news.where(F.col("date") <= day), aliases))
    stories = dedup_news(rows)
    part = F.when(F.col("date") == day, F.lit("today")).otherwise(F.lit("history"))
    out = stories.withColumn("part", part).select(
        "title", "link", "date", "summary", "source", "published_at", "company_isins", "part")
    return rank_rows(out, newest_first())


def trading_week(df: DataFrame, date_col: str = "date", only_current: bool = False, as_of=None) -> DataFrame:
    """Adds week_start (Monday on or before the date) and week_end (that Friday)."""
    out = df.withColumn("week_start", monday_of(F.col(date_col)))
    out = out.withColumn("week_end", F.date_add("week_start", 4))
    if only_current:
        out = out.where(F.col("week_start") == monday_of(F.lit(as_of).cast("date")))
    return out


def monday_of(day: Column) -> Column:
    """The Monday on or before ``day`` (weekends belong to the week just ended)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
