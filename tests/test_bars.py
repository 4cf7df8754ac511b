"""Bars from ticks: redeliveries, ordering ties, null prices, market days and laws."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tickbook.operators.bars import daily_bars, minute_bars
from tickbook.operators.ticks import current_ticks

T = dt.datetime
SCHEMA = ("isin string, datetime timestamp, price double, open double, high double, low double, "
          "close double, volume long, date date, seq long, fetched_at timestamp")


def tick(dtm, seq, price, fetched, vol=1, isin="PLAAA0000001", o=None, c=None):
    return (isin, dtm, price, o if o is not None else price, price, price, c if c is not None else price,
            vol, dtm.date(), seq, fetched)


def test_newest_fetch_wins_and_counts_once(spark):
    rows = [tick(T(2026, 3, 2, 9), 0, 10.0, T(2026, 3, 2, 9, 15), vol=5),
            tick(T(2026, 3, 2, 9), 0, 11.0, T(2026, 3, 3, 8), vol=5),   # corrected next day
            tick(T(2026, 3, 2, 9), 0, 11.0, T(2026, 3, 3, 8), vol=5),   # exact double write
            tick(T(2026, 3, 2, 10), 1, 12.0, T(2026, 3, 2, 10, 15), vol=7)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert current_ticks(df).count() == 2
    b = daily_bars(df).first()
    assert (b.open, b.high, b.low, b.close, b.volume) == (11.0, 12.0, 11.0, 12.0, 12)


def test_equal_times_order_by_seq_and_skip_null_prices(spark):
    f = T(2026, 3, 2, 18)
    rows = [tick(T(2026, 3, 2, 9), 1, 20.0, f), tick(T(2026, 3, 2, 9), 0, None, f),
            tick(T(2026, 3, 2, 9), 2, 21.0, f), tick(T(2026, 3, 2, 11), 3, None, f, vol=None)]
    b = daily_bars(spark.createDataFrame(rows, SCHEMA)).first()
    assert (b.open, b.close, b.low, b.high, b.volume) == (20.0, 21.0, 20.0, 21.0, 3)


def test_all_null_prices_give_null_bar(spark):
    rows = [tick(T(2026, 3, 2, 9), 0, None, T(2026, 3, 2, 10), vol=None)]
    b = daily_bars(spark.createDataFrame(rows, SCHEMA)).first()
    assert (b.open, b.close, b.low, b.high, b.volume) == (None, None, None, None, None)


def test_market_day_is_warsaw_day(spark):
    # 23:30 UTC in winter is 00:30 the next day in Warsaw; summer offset is two hours.
    rows = [tick(T(2026, 1, 5, 23, 30), 0, 1.0, T(2026, 1, 6)),
            tick(T(2026, 7, 6, 22, 30), 0, 2.0, T(2026, 7, 7)),
            tick(T(2026, 7, 6, 21, 59), 1, 3.0, T(2026, 7, 7))]
    got = sorted((r.date, r.close) for r in daily_bars(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(dt.date(2026, 1, 6), 1.0), (dt.date(2026, 7, 6), 3.0), (dt.date(2026, 7, 7), 2.0)]


def test_minute_bars_use_own_ohlc_and_epoch_buckets(spark):
    f = T(2026, 3, 2, 18)
    rows = [tick(T(2026, 3, 2, 9, 0, 0), 0, 5.0, f, o=1.0, c=2.0),
            tick(T(2026, 3, 2, 9, 0, 59), 1, 6.0, f, o=3.0, c=4.0),
            tick(T(2026, 3, 2, 9, 1, 0), 2, 7.0, f, o=8.0, c=9.0)]
    got = sorted((r.bucket_start, r.open, r.close) for r in minute_bars(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(T(2026, 3, 2, 9, 0), 1.0, 4.0), (T(2026, 3, 2, 9, 1), 8.0, 9.0)]


prices = st.one_of(st.none(), st.floats(min_value=1, max_value=1000, allow_nan=False))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 3), prices, st.integers(0, 3)),
                min_size=1, max_size=30, unique_by=lambda x: (x[0], x[1], x[3])))
def test_bar_laws_and_delivery_independence(spark, pts):
    rows = [tick(T(2026, 3, 2, 8) + dt.timedelta(seconds=s), q, p, T(2026, 3, 2, 20) + dt.timedelta(hours=k))
            for s, q, p, k in pts]
    once = spark.createDataFrame(rows, SCHEMA)
    twice = spark.createDataFrame(rows + rows[::-1], SCHEMA).repartition(3)
    a = sorted(daily_bars(once).collect())
    assert a == sorted(daily_bars(twice).collect())
    for b in a:
        if b.open is not None:
            assert b.low <= min(b.open, b.close) and max(b.open, b.close) <= b.high
