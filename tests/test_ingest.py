"""Parsing landed payloads. All payload bodies below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tickbook.plans import loads
from tickbook.sources import charts, pages, payloads, rates

T = dt.datetime
PAYLOAD = "source string, kind string, key string, fetched_at timestamp, body string"


def _p(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD)


def test_intraday_chart_points_and_quarantine(spark):
    good = '[{"data":[{"t":1772445600,"p":10,"o":10.5,"v":3},{"t":1772445660,"h":11.0}]},{"data":[{"t":1}]}]'
    rows = [("x", "chart_intraday", "PLAAA0000001", T(2026, 3, 2, 10), '[{"data":[{"t":1772445600,"p":9}]}]'),
            ("x", "chart_intraday", "PLAAA0000001", T(2026, 3, 2, 11), good),
            ("x", "chart_intraday", "PLBBB0000001", T(2026, 3, 2, 11), '[{"data":[{"t":17724'),
            ("x", "chart_intraday", "PLCCC0000001", T(2026, 3, 2, 11), "[]"),
            ("x", "chart_intraday", "PLDDD0000001", T(2026, 3, 2, 11), '[{"foo":1}]'),
            ("x", "chart_intraday", "bad", T(2026, 3, 2, 11), good)]
    counted = payloads.newest_per_day(_p(spark, rows))
    pts, bad = charts.intraday_points(counted)
    got = sorted((r.isin, r.seq, r.price, r.open, r.high, r.volume) for r in pts.collect())
    assert got == [("PLAAA0000001", 0, 10.0, 10.5, None, 3), ("PLAAA0000001", 1, None, None, 11.0, None)]
    reasons = {r.key: r.reason for r in bad.collect()}
    assert reasons == {"PLBBB0000001": "invalid json", "PLCCC0000001": "empty array",
                       "PLDDD0000001": "missing data", "bad": "invalid isin"}


def test_history_points_last_occurrence_wins(spark):
    body = ('[{"data":[{"t":1772406000,"c":1.0}]},'
            '{"data":[{"t":1772409600,"c":2.0},{"t":1772492400,"c":3.0}]}]')
    rows = [("x", "chart_history", "PLAAA0000001", T(2026, 3, 14, 5), body)]
    counted = payloads.newest_per_day(_p(spark, rows), day_col="snapshot_date")
    bars, bad = charts.history_points(counted)
    got = sorted((r.date, r.close) for r in bars.collect())
    assert got == [(dt.date(2026, 3, 2), 2.0), (dt.date(2026, 3, 3), 3.0)]
    assert bad.count() == 0


def test_rate_tables_superset_schema_and_error_pages(spark):
    a = ('[{"table":"A","no":"1/A","effectiveDate":"2026-03-02","rates":'
         '[{"currency":"euro","country":"x","code":"EUR","mid":4.3}]}]')
    c = ('[{"table":"C","no":"1/C","effectiveDate":"2026-03-02","tradingDate":"2026-02-27","rates":'
         '[{"currency":"euro","code":"EUR","bid":4.2,"ask":4.4}]}]')
    rows = [("nbp", "rates_A", "d", T(2026, 3, 2, 12), a), ("nbp", "rates_C", "d", T(2026, 3, 2, 12), c),
            ("nbp", "rates_A", "e", T(2026, 3, 2, 12), "<html>404</html>")]
    got, bad = rates.rate_rows(_p(spark, rows))
    got = sorted((r.rate_type, r.code, r.mid, r.bid, r.ask, r.trading_date) for r in got.collect())
    assert got == [("A", "EUR", 4.3, None, None, None), ("C", "EUR", None, 4.2, 4.4, dt.date(2026, 2, 27))]
    assert bad.count() == 1


def test_gold_records_by_position(spark):
    rows = [("nbp", "gold", "d", T(2026, 3, 2, 12), '[{"data":"2026-03-02","cena":512.5}]'),
            ("nbp", "gold", "d", T(2026, 3, 2, 13), '[{"data":"2026-03-02","cena":513}]'),
            ("nbp", "gold", "e", T(2026, 3, 2, 13), '[{"data":"2012-12-31","cena":1}]')]
    got, bad = loads.gold_batch(_p(spark, rows))
    assert [(r.date, r.price) for r in got.collect()] == [(dt.date(2026, 3, 2), 513.0)]


def test_member_pages(spark):
    html = ("<table><tr><th>Lp</th><th>ISIN</th></tr><tr><td>1</td><td> <a href='x'>plaaa0000001</a> </td></tr>"
            "<tr><td>2</td><td>PLAAA0000001</td></tr><tr><td>3</td><td>1234</td></tr><tr><td>only</td></tr></table>")
    rows = [("x", "index_members", "IDX/0", T(2026, 3, 15, 10), html)]
    got = sorted((r.isin, r.valid) for r in pages.member_rows(_p(spark, rows)).collect())
    assert got == [("1234", False), ("PLAAA0000001", True)]


def test_polish_publish_times(spark):
    f = T(2026, 3, 2, 12, 0)  # 13:00 in Warsaw
    texts = ["7 listopada 2026 14:30", "12 minut temu", "Dzisiaj, 09:15", "wczoraj, 18:00",
             "2026-12-01 10:00", "przed chwilą", None, "31 lutego 2026 10:00"]
    body = lambda t: "<html><p>x</p></html>" if t is None else f"<html><time>{t}</time></html>"
    rows = [("x", "article", f"l{i}", f, body(t)) for i, t in enumerate(texts)]
    got = {r.link: (r.published_at, r.error) for r in pages.publish_times(_p(spark, rows)).collect()}
    assert got["l0"] == (T(2026, 11, 7, 13, 30), None)
    assert got["l1"] == (T(2026, 3, 2, 11, 48), None)
    assert got["l2"] == (T(2026, 3, 2, 8, 15), None)
    assert got["l3"] == (T(2026, 3, 1, 17, 0), None)
    assert got["l4"] == (T(2026, 12, 1, 9, 0), None)
    assert got["l5"] == (None, "unparsable")
    assert got["l6"] == (None, "missing")
    assert got["l7"] == (None, "unparsable")


def test_profile_fields(spark):
    info = ("<table><tr><th>Nazwa:</th><td> Firma &amp; Syn </td></tr><tr><th>Skrót:</th><td>FRM</td></tr>"
            "<tr><th>Inne:</th><td>x</td></tr><tr><th>Strona www:</th><td></td></tr></table>")
    sector = "<table><tr><th>Sektor</th><td>banki</td></tr></table>"
    desc = '<div class="bg_lightGrey">O spółce</div><div>Opis <b>firmy</b>.\nDruga linia.</div>'
    df = spark.createDataFrame([(info, sector, desc)], "i string, s string, d string")
    r = df.select(*pages.profile_fields(F.col("i"), F.col("s"), F.col("d"))).first()
    assert (r.name, r.ticker, r.website, r.listed_since, r.sector) == ("Firma & Syn", "FRM", None, None, "banki")
    assert r.description == "Opis firmy.\nDruga linia."
