"""Reruns, restarts and in-place writes of the load and stream jobs."""

import os

import pytest
from pyspark.sql import functions as F
from tickbook.operators import ranges
from tickbook.operators.bars import minute_bars_with_volume
from tickbook.plans import loads
from tickbook.sources import sinks
from tickbook.sources.tables import Tables


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loads_are_idempotent(spark, sf001, workdir):
    t = Tables(spark, sf001)
    assert loads.append_fx_rates(t.payloads, workdir).count() > 0
    assert loads.append_fx_rates(t.payloads, workdir).count() == 0
    assert loads.append_gold_prices(t.payloads, workdir).count() > 0
    assert loads.append_gold_prices(t.payloads, workdir).count() == 0
    assert loads.append_news(t.payloads, t.aliases, workdir).count() > 0
    assert loads.append_news(t.payloads, t.aliases, workdir).count() == 0
    first = _sorted(loads.load_price_history(spark, sf001, store=workdir))
    assert first == _sorted(loads.load_price_history(spark, sf001, store=workdir))
    first = _sorted(loads.load_company_profiles(spark, sf001, store=workdir))
    assert first == _sorted(loads.load_company_profiles(spark, sf001, store=workdir))
    first = _sorted(loads.backfill_fx_rates(spark, sf001, "A", store=workdir))
    assert first == _sorted(loads.backfill_fx_rates(spark, sf001, "A", store=workdir))
    stored = spark.read.parquet(os.path.join(workdir, "fx_rates"))
    assert stored.groupBy("rate_type", "effective_date", "code").count().where("count > 1").count() == 0


def test_backfill_replaces_only_its_rate_type(spark, sf001, workdir):
    loads.backfill_fx_rates(spark, sf001, "C", store=workdir)
    c_rows = _sorted(spark.read.parquet(os.path.join(workdir, "fx_rates")).where("rate_type = 'C'"))
    loads.backfill_fx_rates(spark, sf001, "A", store=workdir)
    after = spark.read.parquet(os.path.join(workdir, "fx_rates"))
    assert _sorted(after.where("rate_type = 'C'")) == c_rows
    assert after.where("rate_type = 'A'").count() > 0


def test_export_into_the_folder_it_reads(spark, sf001, workdir):
    news = Tables(spark, sf001).news
    target = os.path.join(workdir, "export")
    assert _sorted(sinks.export_table(news, target, "parquet")) == _sorted(news)
    again = sinks.export_table(spark.read.parquet(target), target, "parquet")
    assert _sorted(again) == _sorted(news)
    assert _sorted(sinks.export_table(news, os.path.join(workdir, "json"), "json")) == _sorted(news)


def test_retag_rewrites_in_place_without_losing_rows(spark, sf001, workdir):
    t = Tables(spark, sf001)
    path = os.path.join(workdir, "news")
    t.news.write.partitionBy("date").parquet(path)
    once = _sorted(loads.retag_news(spark, path, t.aliases))
    twice = _sorted(loads.retag_news(spark, path, t.aliases))
    assert once == twice and len(once) == t.news.count()


def _landing(spark, sf001, workdir, kinds):
    """Splits the landed payloads into two files: the newer half lands first."""
    p = Tables(spark, sf001).payloads.where(F.col("kind").isin(*kinds))
    cut = p.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    landing = os.path.join(workdir, "landing")
    p.where(F.col("fetched_at") >= cut).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    return landing, p.where(F.col("fetched_at") < cut)


def _bytes_under(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_unknown_filters_and_periods_are_errors(spark, sf001):
    news = Tables(spark, sf001).news
    with pytest.raises(ValueError):
        ranges.filter_range(news, "date", None, None, sauce="x")
    with pytest.raises(ValueError):
        ranges.trailing_range(news, "2W", "date", [])
    assert ranges.filter_range(news, "date", None, None, source=None).count() == news.count()
