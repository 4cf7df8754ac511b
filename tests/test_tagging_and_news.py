"""Company tagging, keyword relevance and story selection."""

import datetime as dt
import os
import time

import brute
from tickbook.operators.news import dedup_news
from tickbook.plans import newsroom

ALIASES = [("Orlen", "PLPKN0000018", 0), ("ORL", "PLXXX0000001", 1), ("Żabka", "LU2237380790", 2),
           ("Dino", "PLDINO000015", 3), ("Orange Polska", "PLTPSA000012", 4), ("Orange", "PLTPSA000012", 5),
           ("S.A.", "PLSA00000001", 6), ("C++", "PLCPP0000001", 7)]

NEWS_SCHEMA = ("title string, link string, date date, summary string, source string, "
               "published_at timestamp, fetched_at timestamp")


def _news(spark, summaries):
    rows = [("t", f"l{i}", dt.date(2026, 1, 1), s, "src", None, dt.datetime(2026, 1, 1)) for i, s in enumerate(summaries)]
    return spark.createDataFrame(rows, NEWS_SCHEMA)


def test_tagging_matches_scan_on_stored_news(spark, sf001):
    al = [(r.phrase, r.isin, r.priority) for r in spark.read.parquet(os.path.join(sf001, "aliases.parquet")).collect()]
    for r in newsroom.tag_companies(spark, sf001).collect():
        assert list(r.company_isins) == brute.tag_text(r.summary, al), r.summary


def test_dedup_prefers_latest_date_then_source_title_fetch(spark):
    t = dt.datetime
    rows = [("b", "x", dt.date(2026, 1, 2), "s1", "z", None, t(2026, 1, 2, 8)),
            ("a", "x", dt.date(2026, 1, 2), "s2", "z", None, t(2026, 1, 2, 9)),
            ("a", "x", dt.date(2026, 1, 2), "s3", "z", None, t(2026, 1, 2, 10)),
            ("a", "x", dt.date(2026, 1, 1), "s4", "a", None, t(2026, 1, 3)),
            ("q", "x?utm_source=rss", dt.date(2026, 1, 1), "s5", "a", None, t(2026, 1, 3))]
    got = {r.link: r.summary for r in dedup_news(spark.createDataFrame(rows, NEWS_SCHEMA)).collect()}
    assert got == {"x": "s3", "x?utm_source=rss": "s5"}


def _stored(root):
    import pyarrow.parquet as pq

    news = pq.read_table(os.path.join(root, "news.parquet")).to_pylist()
    for r in news:
        for k in ("published_at", "fetched_at"):
            if r[k] is not None and r[k].tzinfo is not None:
                r[k] = r[k].astimezone(dt.timezone.utc).replace(tzinfo=None)
    al = [(a["phrase"], a["isin"], a["priority"]) for a in pq.read_table(os.path.join(root, "aliases.parquet")).to_pylist()]
    for r in news:
        r["company_isins"] = brute.tag_text(r["summary"], al)
    return news


def _stories(rows):
    best = {}
    for r in rows:
        key = (-r["date"].toordinal(), r["source"], r["title"].encode(), -r["fetched_at"].timestamp())
        if r["link"] not in best or key < best[r["link"]][0]:
            best[r["link"]] = (key, r)
    return [v[1] for v in best.values()]


def _newest_first(r):
    p = r["published_at"]
    return (-r["date"].toordinal(), p is None, -(p.timestamp() if p else 0), r["link"].encode())

_PIECES = ["Orlen", "orlenu", "ORL", "Żabka", "żabki", "Dino", "Dinozaur", "Orange", "Orange Polska",
           "S.A.", "C++", " ", ",", "-", "_", "9", "ą", "ę", "x", " ", "\n"]


def test_unknown_source_means_all_sources(spark, sf001):
    everything = newsroom.news_today(spark, sf001, as_of="2026-12-01")
    unknown = newsroom.news_today(spark, sf001, as_of="2026-12-01", source="no-such-site")
    one = newsroom.news_today(spark, sf001, as_of="2026-12-01", source="finanse24")
    assert sorted(everything.collect()) == sorted(unknown.collect())
    assert 0 < one.count() < everything.count()
    assert {r.source for r in one.collect()} == {"finanse24"}


def test_scan_news_company_filters(spark, sf001):
    tagged = newsroom.scan_news(spark, sf001, date_from=None, isin="PLZHOT000013").collect()
    assert tagged and all("PLZHOT000013" in r.company_isins for r in tagged)
    only = newsroom.scan_news(spark, sf001, date_from=None, only_isin=True).collect()
    assert only and all(len(r.company_isins) > 0 for r in only)
    assert sorted(r.rank for r in only) == list(range(1, len(only) + 1))
