"""Physical plans: filters reach the scan, dimensions are broadcast, no Python in hot paths."""

import contextlib
import io

from tickbook.plans import market, newsroom, rates
from tickbook.sources import sinks


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_tick_range_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(market.scan_ticks(spark, sf001))
    assert "DataFilters: [isnotnull(datetime" in plan or "PushedFilters: [IsNotNull(datetime)" in plan
    assert "GreaterThanOrEqual(datetime" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(market.daily_bars(spark, sf001))
    assert "ReadSchema: struct<isin:string,datetime:timestamp,price:double,volume:bigint,seq:bigint,fetched_at:timestamp>" in plan


def test_companies_are_broadcast(spark, sf001):
    for df in (market.current_member_ticks(spark, sf001), market.gainers_losers(spark, sf001),
               market.enrich_with_company(spark, sf001)):
        assert "BroadcastHashJoin" in _plan(df)


def test_rate_type_filter_is_pushed(spark, sf001):
    assert "EqualTo(rate_type,A)" in _plan(rates.scan_fx_rates(spark, sf001))


def test_no_python_in_operator_plans(spark, sf001):
    for df in (market.daily_history(spark, sf001), newsroom.dedup_news(spark, sf001),
               market.latest_stock_change(spark, sf001), market.minute_bars(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan


def test_appends_read_only_the_partitions_they_touch(spark, workdir):
    days = spark.sql("SELECT 'l' AS link, explode(sequence(DATE'2026-03-02', DATE'2026-03-06')) AS date")
    key, store = ["date", "link"], f"{workdir}/days"
    assert sinks.append_new_keys(days, store, key, ["date"], "link string, date date").count() == 5
    assert sinks.append_new_keys(days, store, key, ["date"], "link string, date date").count() == 0
    plan = _plan(sinks.new_keys_only(days.where("date = '2026-03-06'"), spark.read.parquet(store), key, ["date"]))
    assert "PartitionFilters: [isnotnull(date" in plan and "= 2026-03-06)" in plan


def test_dedup_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(market.dedup_ticks(spark, sf001))
    assert "partial_max_by" in plan
