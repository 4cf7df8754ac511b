"""Jobs over recent ticks read the recent ticks of each instrument, and only those."""

import datetime as dt

import pytest

from tickbook.operators.bars import minute_volume
from tickbook.operators.changes import latest_stock_change
from tickbook.operators.ticks import since_own_start

TICKS = "isin string, datetime timestamp, seq long, price double, volume long, fetched_at timestamp"


@pytest.fixture
def ticks(spark):
    """One share traded for 60 days, and one suspended after the first two."""
    start = dt.datetime(2026, 9, 1, 9)
    times = [(i, start + dt.timedelta(days=d, hours=h)) for i, n in (("LIVE", 60), ("SUSPENDED", 2)) for d in range(n) for h in range(3)]
    return spark.createDataFrame([(i, t, 0, float(t.day + t.hour), 1, t) for i, t in times], TICKS)


def test_a_suspended_share_adds_only_its_own_rows(spark, ticks):
    starts = spark.createDataFrame([("LIVE", dt.datetime(2026, 10, 29)), ("SUSPENDED", dt.datetime(2026, 9, 1))], "isin string, start timestamp")
    kept = since_own_start(ticks, starts)
    assert kept.columns == ticks.columns
    assert {r.isin: r["count"] for r in kept.groupBy("isin").count().collect()} == {"LIVE": 6, "SUSPENDED": 6}


def test_latest_change_and_volume_with_a_suspended_share(spark, ticks):
    seed = spark.createDataFrame([], "isin string, datetime timestamp, open double, high double, low double, close double, volume long, snapshot_date date, snapshot_ts timestamp")
    changes = {r.isin: (r.date, r.close, r.prev_close) for r in latest_stock_change(ticks, seed).collect()}
    assert changes == {"LIVE": (dt.date(2026, 10, 30), 41.0, 40.0), "SUSPENDED": (dt.date(2026, 9, 2), 13.0, 12.0)}
    volume = minute_volume(ticks).groupBy("isin").count().collect()
    assert {r.isin: r["count"] for r in volume} == {"LIVE": 4, "SUSPENDED": 4}
