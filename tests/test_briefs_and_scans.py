"""Table scans, daily briefs and their stored summaries keep every row and line."""

import os

import pandas as pd
from pyspark.sql import functions as F

import compare
from tickbook.plans import briefs, newsroom
from tickbook.sources.tables import Tables


def test_a_scan_keeps_every_matching_row_and_names_its_file(spark, sf001):
    path = os.path.join(sf001, "news.parquet")
    news = pd.read_parquet(path)
    found = newsroom.scan_table(spark, sf001)
    _, rows = compare.spark_rows(found.select(*news.columns))
    assert rows == compare.rows_of(news[news["source"] == "finanse24"], list(news.columns), {"date"})
    assert all(r.source_file.startswith(path) for r in found.select("source_file").distinct().collect())


def test_a_scan_without_a_match_is_empty(spark, sf001):
    assert newsroom.scan_table(spark, sf001, "source = 'nowhere'", ["link"]).columns == ["link", "source_file"]
    assert newsroom.scan_table(spark, sf001, "source = 'nowhere'", ["link"]).isEmpty()
    assert newsroom.scan_table(spark, sf001, None).count() == Tables(spark, sf001).news.count()


def test_summaries_hold_the_whole_brief_of_their_day(spark, sf001, workdir):
    texts = {f"{r.date} 17:30": r.brief.split() for r in briefs.build_daily_brief(spark, sf001).collect()}
    written = briefs.write_daily_summary(spark, sf001, store=workdir)
    local = F.date_format(F.from_utc_timestamp("date", "Europe/Warsaw"), "yyyy-MM-dd HH:mm")
    rows = written.select(local.alias("at"), "summary", "year", "month").collect()
    assert len(rows) == len(texts)
    assert {r.at: r.summary.split() for r in rows} == texts
    assert all(r.at.startswith(f"{r.year}-{r.month:02d}-") for r in rows)


def test_a_summarizer_gets_long_briefs_in_small_portions(spark):
    days = spark.range(12).select(
        F.date_add(F.lit("2026-01-30").cast("date"), F.col("id").cast("int")).alias("date"),
        F.when(F.col("id") != 5, F.repeat(F.lit("ł"), F.when(F.col("id") == 7, 900).otherwise(100))).alias("brief"))

    def portion(texts):
        return texts.map(lambda t: None if t is None else f"{len(t)} of {texts.dropna().str.len().sum()}")

    rows = briefs.summarize_briefs(days.coalesce(1), portion, max_bytes=600).orderBy("date").collect()
    assert [r.summary for r in rows] == (
        ["100 of 300"] * 3 + ["100 of 300"] * 2 + [None, "100 of 300", "900 of 900"] + ["100 of 300"] * 3 + ["100 of 100"])
    assert [(r.year, r.month) for r in rows] == [(2026, 1)] * 2 + [(2026, 2)] * 10
