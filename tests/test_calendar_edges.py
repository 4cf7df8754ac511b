"""Calendar edge cases: month ends, weekends and the repeated autumn hour."""

import datetime as dt

from pyspark.sql import functions as F

from tickbook.operators.bars import daily_bars, minute_bars
from tickbook.operators.news import trading_week
from tickbook.operators.ranges import split_date_ranges, trailing_range

D = dt.date
T = dt.datetime


def test_trailing_month_clamps_to_month_end(spark):
    days = [D(2026, 2, 27), D(2026, 2, 28), D(2026, 3, 1), D(2026, 3, 31)]
    df = spark.createDataFrame([("X", d) for d in days], "code string, effective_date date")
    kept = sorted(r.effective_date for r in trailing_range(df, "1M", "effective_date", ["code"]).collect())
    assert kept == [D(2026, 2, 28), D(2026, 3, 1), D(2026, 3, 31)]
    one_day = sorted(r.effective_date for r in trailing_range(df, "1D", "effective_date", ["code"]).collect())
    assert one_day == [D(2026, 3, 31)]
    assert trailing_range(df, "MAX", "effective_date", ["code"]).count() == 4


def test_each_series_uses_its_own_last_day(spark):
    rows = [("A", D(2026, 1, 1)), ("A", D(2026, 3, 1)), ("B", D(2026, 1, 1)), ("B", D(2026, 1, 5))]
    df = spark.createDataFrame(rows, "code string, effective_date date")
    got = sorted(map(tuple, trailing_range(df, "1W", "effective_date", ["code"]).collect()))
    assert got == [("A", D(2026, 3, 1)), ("B", D(2026, 1, 1)), ("B", D(2026, 1, 5))]


def test_split_periods_from_the_31st_cover_the_span(spark):
    spans = spark.createDataFrame([("A", D(2012, 1, 31), D(2012, 12, 15)), ("B", D(2020, 5, 5), D(2020, 5, 5))],
                                  "series string, start date, end date")
    got = sorted(map(tuple, split_date_ranges(spans).collect()))
    assert got == [
        ("A", 0, D(2012, 1, 31), D(2012, 4, 29)),
        ("A", 1, D(2012, 4, 30), D(2012, 7, 30)),
        ("A", 2, D(2012, 7, 31), D(2012, 10, 30)),
        ("A", 3, D(2012, 10, 31), D(2012, 12, 15)),
        ("B", 0, D(2020, 5, 5), D(2020, 5, 5)),
    ]


def test_weekend_belongs_to_the_week_just_ended(spark):
    days = [D(2026, 12, 14), D(2026, 12, 18), D(2026, 12, 19), D(2026, 12, 20), D(2026, 12, 21)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    got = {r.date: (r.week_start, r.week_end) for r in trading_week(df).collect()}
    assert got[D(2026, 12, 20)] == (D(2026, 12, 14), D(2026, 12, 18))
    assert got[D(2026, 12, 21)] == (D(2026, 12, 21), D(2026, 12, 25))
    current = trading_week(df, only_current=True, as_of=D(2026, 12, 19))
    assert sorted(r.date for r in current.collect()) == days[:4]


SCHEMA = ("isin string, datetime timestamp, price double, open double, high double, low double, "
          "close double, volume long, date date, seq long, fetched_at timestamp")


def test_repeated_autumn_hour_orders_by_instant(spark):
    # 00:30 and 01:30 UTC on 2025-10-26 are both 02:30 in Warsaw; the later instant closes the day.
    f = T(2025, 10, 26, 12)
    rows = [("PLAAA0000001", T(2025, 10, 26, 1, 30), 2.0, 2.0, 2.0, 2.0, 2.0, 1, D(2025, 10, 26), 0, f),
            ("PLAAA0000001", T(2025, 10, 26, 0, 30), 1.0, 1.0, 1.0, 1.0, 1.0, 1, D(2025, 10, 26), 1, f)]
    df = spark.createDataFrame(rows, SCHEMA)
    b = daily_bars(df).first()
    assert (b.date, b.open, b.close) == (D(2025, 10, 26), 1.0, 2.0)
    starts = sorted(r.bucket_start for r in minute_bars(df).collect())
    assert starts == [T(2025, 10, 26, 0, 30), T(2025, 10, 26, 1, 30)]
    hourly = minute_bars(df, width_seconds=3600).where(F.col("open").isNotNull()).count()
    assert hourly == 2
