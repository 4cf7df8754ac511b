"""Changes of closes, gold and currencies, and record checks, on rows made up for the test."""

import datetime as dt

import pytest

from tickbook.operators.changes import close_changes, fx_changes, gold_changes

MON, TUE, THU = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 5)


def test_close_changes_use_each_instruments_own_previous_day(spark):
    closes = spark.createDataFrame(
        [("PLTEST0000A1", MON, 12.5), ("PLTEST0000A1", THU, 13.0), ("PLTEST0000B2", TUE, 64.0),
         ("PLTEST0000B2", THU, 48.0), ("PLTEST0000C3", MON, 0.0), ("PLTEST0000C3", TUE, 7.0)],
        "isin string, date date, close double")
    got = {(r.isin, r.date): (r.prev_close, r.change) for r in close_changes(closes).collect()}
    assert got == {
        ("PLTEST0000A1", MON): (None, None), ("PLTEST0000A1", THU): (12.5, 4.0),
        ("PLTEST0000B2", TUE): (None, None), ("PLTEST0000B2", THU): (64.0, -25.0),
        ("PLTEST0000C3", MON): (None, None), ("PLTEST0000C3", TUE): (0.0, None)}


@pytest.fixture
def gold(spark):
    return spark.createDataFrame(
        [("2026-03-05", 256.0), ("2026-03-02", 320.0), ("2026-03-03", 320.0), ("2026-03-03", 320.0), ("soon", 1.0)],
        "date string, price double")


def test_gold_days_are_ranked_and_repeats_count_once(gold):
    rows = gold_changes(gold).orderBy("rank").collect()
    assert [(r.date, r.prev_price, r.change, r.is_rise) for r in rows] == [
        (THU, 320.0, -20.0, False), (TUE, 320.0, 0.0, False), (MON, None, None, False)]


def test_a_limit_keeps_the_previous_price_of_the_last_row(gold):
    assert [(r.rank, r.prev_price) for r in gold_changes(gold, limit=2).orderBy("rank").collect()] == [(1, 320.0), (2, 320.0)]


def test_currency_changes_round_to_four_places(spark):
    fx = spark.createDataFrame(
        [("A", MON, "NOK", "korona", 0.36), ("A", THU, "NOK", "korona", 0.37), ("A", TUE, "SEK", "korona", 0.4),
         ("A", THU, "SEK", "korona", 0.39), ("B", TUE, "NOK", "korona", 9.0)],
        "rate_type string, effective_date date, code string, currency string, mid double")
    got = {(r.code, r.effective_date): r.change for r in fx_changes(fx).collect()}
    assert got == {("NOK", MON): None, ("NOK", THU): 2.7778, ("SEK", TUE): None, ("SEK", THU): -2.5}
