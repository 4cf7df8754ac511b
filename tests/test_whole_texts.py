"""Payload text that used to be at risk: all of it must arrive. Payloads are made up for the test."""

import datetime as dt

import pytest
from tickbook.operators import news as ops
from tickbook.plans import loads
from tickbook.plans.briefs import offline_summarizer
from tickbook.sources import counted, pages

AT = dt.datetime(2026, 11, 9, 12, 0)
PAYLOAD = "source string, kind string, key string, fetched_at timestamp, body string"


def payloads(spark, *rows):
    return spark.createDataFrame([("site", *r) for r in rows], PAYLOAD)


FEED = '<?xml version="1.0"?><rss version="2.0"><channel><title>t</title><item><title>a</title><link>l</link></item></channel></rss>'


def test_article_paragraphs_after_inner_blocks_belong_to_the_body(spark):
    html = ('<div class="o-article-content"><p>one</p><div class="ad"><div>x</div></div><p>two</p></div>'
            '<div class="footer"><p>three</p></div>')
    row = pages.extract_articles(payloads(spark, ("article", "l", AT, html))).first()
    assert row.content == "one\ntwo"


def test_nested_articles_quotes_and_comments_lose_no_text(spark):
    html = """<h1 class='big ids-article-header--medium'>A <b>bold</b> title</h1><time>2026-11-09 10:00</time>
        <article data-x="a > b" class='article-container wide'><p class='ids-paragraph--lead'>one</p><!-- </article> -->
        <article class="related"><p class="ids-paragraph--default">two <span>and</span> half</p></article>
        <p class=ids-paragraph--default>three<p class="ids-paragraph--default">four</article><p class="ids-paragraph--default">five</p>"""
    row = pages.extract_articles(payloads(spark, ("article", "l", AT, html))).first()
    assert (row.layout, row.title, row.date_text) == ("article-container", "A bold title", "2026-11-09 10:00")
    assert row.content == "one\ntwo and half\nthree\nfour"
    other = "<div class='o-article-header'><span class='x -blue'>T</span></div><div class='o-article-content'><div><p>a</p></div><p>b</div><p>c</p>"
    row = pages.extract_articles(payloads(spark, ("article", "l", AT, other))).first()
    assert (row.title, row.date_text, row.content) == ("T", None, "a\nb")


def test_a_huge_number_of_minutes_is_unparsable(spark):
    rows = payloads(spark, ("article", "l", AT, "<time>99999999999 minut temu</time>"))
    assert pages.publish_times(rows).first().error == "unparsable"


def test_every_unusable_chart_is_quarantined_once(spark, workdir):
    good = '[{"data":[{"t":1794222000,"p":5,"v":12.0},{"p":6}]}]'
    landed = payloads(spark, ("chart_intraday", "PLTEST0000A1", AT, "[]"),
                      ("chart_intraday", "PLTEST0000A1", AT + dt.timedelta(hours=1), good))
    for _ in range(2):
        ticks = loads.ingest_ticks(spark, landed, workdir)
        assert [r.volume for r in ticks.collect()] == [12]
    assert sorted(r.reason for r in spark.read.parquet(f"{workdir}/quarantine").collect()) == ["empty array", "point without time at 1"]


def test_a_known_source_without_stories_that_day_gives_none(spark):
    news = spark.createDataFrame(
        [("t", "l1", AT.date(), "s", "north", AT, AT), ("t", "l2", AT.date() - dt.timedelta(days=9), "s", "south", AT, AT)],
        "title string, link string, date date, summary string, source string, published_at timestamp, fetched_at timestamp")
    assert ops.news_today(news, "2026-11-09", "south").count() == 0
    assert ops.news_today(news, "2026-11-09", "nowhere").count() == 1


def test_the_offline_summary_keeps_every_line():
    import pandas as pd

    assert offline_summarizer()(pd.Series(["a\nb\nc\n\nd"])).tolist() == ["a b c\nd"]
