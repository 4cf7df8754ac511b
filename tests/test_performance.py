"""Price reactions to stories, on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F
from tickbook.plans import market, newsroom, pages
from tickbook.sources.tables import Tables


def _at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_every_tagged_story_has_a_reaction(spark, sf001):
    tagged = newsroom.tagged_stories(Tables(spark, sf001))
    found = newsroom.news_price_reaction(spark, sf001)
    assert sorted(map(str, found.select("link", "isin").collect())) == sorted(map(str, tagged.select("link", "isin").collect()))


def test_pages_without_a_usable_date_are_quarantined(spark, sf001, tmp_path):
    times = pages.normalize_publish_times(spark, sf001, store=str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/quarantine")
    wrong = times.where("error is not null").select("link", "fetched_at", F.concat("error", F.lit(" date"))).distinct()
    assert sorted(map(tuple, bad.select("key", "fetched_at", "reason").distinct().collect())) == sorted(map(tuple, wrong.collect()))


def test_one_day_has_no_daily_series(spark, sf001):
    try:
        market.company_series(spark, sf001, period="1D")
    except ValueError as error:
        assert "company_intraday_chart" in str(error)
    else:
        raise AssertionError("a period of one day must be refused")
