"""Daily brief jobs: digests, the assembled brief, summary storage and reading."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.timecols import MARKET_TZ, local_day, local_time_to_instant
from tickbook.operators import briefs
from tickbook.plans.newsroom import NEWS_DIGEST_SQL
from tickbook.session import fresh_dir
from tickbook.sources.tables import Tables


def fx_moves_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per day: watched currencies that moved at least half a percent, then gold."""
    t = Tables(spark, root)
    return briefs.fx_moves_digest(t.fx_rates, t.gold_prices)


def movers_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day: each current company's close and change, best first."""
    t = Tables(spark, root)
    return briefs.movers_digest(t.ticks, t.seed_bars, t.companies)


def news_digest(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    """Per day: title and summary of each story."""
    return briefs.news_digest(Tables(spark, root).news, cap)


def build_daily_brief(spark: SparkSession, root: str, news_cap: int | None = None) -> DataFrame:
    """One market brief per day from currency moves, gold, movers and news."""
    t = Tables(spark, root)
    return briefs.daily_brief(
        briefs.fx_moves_digest(t.fx_rates, t.gold_prices),
        briefs.movers_digest(t.ticks, t.seed_bars, t.companies),
        briefs.news_digest(t.news, news_cap),
    )


def offline_summarizer() -> Callable[[pd.Series], pd.Series]:
    """A summarizer that needs no service: each section of a brief on one line, all lines kept.

    It stands in for a hosted language model; any function from a Series of briefs to a
    Series of summaries can be passed instead. It runs on the executors batch by batch,
    so it is built as a closure that ships with the task.
    """
    def summarize(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            return "\n".join(part.replace("\n", " ") for part in text.split("\n\n"))
        return texts.map(one)
    return summarize


SUMMARY_SCHEMA = "date timestamp, summary string, year int, month int"
# Bytes of text handed to a summarizer at once; a longer brief is handed over alone.
SUMMARIZE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices with at most ``max_bytes`` of text in ``column``, or one row."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()):
        if i > start and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    yield batch.slice(start)


def summarize_briefs(brief: DataFrame, summarize: Callable[[pd.Series], pd.Series],
                     at_hour: int = 17, at_minute: int = 30, tz: str = MARKET_TZ,
                     max_bytes: int = SUMMARIZE_BYTES) -> DataFrame:
    """(date, summary, year, month) per brief; ``date`` is the run instant of that day.

    A day's brief grows with its stories and companies, so the summarizer gets few long briefs
    or many short ones at a time. Only these are held as Python strings.
    """
    stamped = brief.select(
        local_time_to_instant(F.col("date"), F.lit(at_hour), F.lit(at_minute), tz).alias("date"),
        "brief")

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "brief", max_bytes):
                texts = pd.Series(part["brief"].to_pylist(), name="brief", dtype=object)
                summaries = pd.Series(summarize(texts), index=texts.index, dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [part["date"], pa.array(summaries, pa.string(), from_pandas=True)], ["date", "summary"])

    out = stamped.mapInArrow(run, "date timestamp, summary string")
    day = local_day("date", tz)
    return out.select("date", "summary", F.year(day).alias("year"), F.month(day).alias("month"))


def append_summaries(summaries: DataFrame, path: str) -> None:
    """Appends summaries under year and month partitions (the store keeps every run).

    Summaries are one short row per day, so rows are clustered by month first: one file
    per month partition instead of one per task and month.
    """
    summaries.repartition("year", "month").write.mode("append").partitionBy("year", "month").parquet(path)


def write_daily_summary(spark: SparkSession, root: str, store: str | None = None,
                        summarize: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Summarizes each day's brief and appends the texts to ``store/summaries``."""
    store = store or fresh_dir(spark, "summaries")
    summarize = summarize or offline_summarizer()
    out = summarize_briefs(build_daily_brief(spark, root), summarize).checkpoint(eager=True)
    append_summaries(out, f"{store}/summaries")
    return spark.read.parquet(f"{store}/summaries").select("date", "summary", "year", "month")


def latest_summary(spark: SparkSession, root: str, date_from=None, date_to=None,
                   tz: str = MARKET_TZ) -> DataFrame:
    """The newest stored summary whose market day is in the optional range."""
    rows = Tables(spark, root).briefs
    day = local_day("date", tz)
    if date_from is not None:
        rows = rows.where(day >= F.lit(date_from).cast("date"))
    if date_to is not None:
        rows = rows.where(day <= F.lit(date_to).cast("date"))
    return rows.orderBy(F.desc("date")).limit(1).select("date", "summary")


# Reference SQL (DuckDB) for the digests at their default parameters.

FX_MOVES_DIGEST_SQL = """
WITH d AS (SELECT code, effective_date, max(mid) AS mid, max(currency) AS currency FROM fx_rates
           WHERE rate_type = 'A' AND mid IS NOT NULL
             AND code IN ('USD', 'EUR', 'GBP', 'CHF', 'RUB', 'CNY', 'JPY') GROUP BY ALL),
c AS (SELECT *, round((mid - lag(mid) OVER w) / nullif(lag(mid) OVER w, 0) * 100, 4) AS change
      FROM d WINDOW w AS (PARTITION BY code ORDER BY effective_date)),
fx AS (SELECT effective_date AS date,
              list_position(['USD', 'EUR', 'GBP', 'CHF', 'RUB', 'CNY', 'JPY'], code) AS k,
              currency || '- cena: ' || printf('%.4f', round(mid, 4)) || ' PLN, wzrost/spadek(%): '
                || printf('%.4f', change) || '%' AS line
       FROM c WHERE abs(change) >= 0.5),
g AS (SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, max(price) AS price FROM gold_prices
      WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      GROUP BY 1),
gc AS (SELECT *, (price - lag(price) OVER (ORDER BY date)) / nullif(lag(price) OVER (ORDER BY date), 0) * 100 AS change
       FROM g),
gl AS (SELECT date, 8 AS k, 'Zloto: cena: ' || printf('%.2f', round(price, 2)) || ' PLN, wzrost/spadek(%): '
                || printf('%.2f', round(change, 2)) || '%' AS line FROM gc WHERE change IS NOT NULL),
a AS (SELECT * FROM fx UNION ALL SELECT * FROM gl)
SELECT date, CAST(count(*) AS INTEGER) AS n_lines, string_agg(line, chr(10) ORDER BY k) AS text
FROM a GROUP BY date"""

LATEST_SUMMARY_SQL = """
SELECT date, summary FROM briefs ORDER BY date DESC LIMIT 1"""

MOVERS_DIGEST_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, datetime, seq ORDER BY fetched_at DESC) AS rn
    FROM ticks) WHERE rn = 1),
tick_bars AS (
  SELECT isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date,
         arg_max(price, (datetime, seq)) FILTER (WHERE price IS NOT NULL) AS close FROM cur GROUP BY ALL),
seed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE) AS date, close,
           row_number() OVER (PARTITION BY isin, CAST(timezone('Europe/Warsaw', datetime) AS DATE)
                              ORDER BY snapshot_ts DESC, datetime DESC) AS rn
    FROM seed_bars) WHERE rn = 1),
hist AS (
  SELECT * FROM tick_bars
  UNION ALL SELECT isin, date, close FROM seed s
  WHERE NOT EXISTS (SELECT 1 FROM tick_bars t WHERE t.isin = s.isin AND t.date = s.date)),
ch AS (SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS change
       FROM hist WINDOW w AS (PARTITION BY isin ORDER BY date)),
co AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_isin ORDER BY snapshot_ts DESC) AS rn
    FROM companies WHERE date = (SELECT max(date) FROM companies)) WHERE rn = 1),
l AS (SELECT ch.date, ch.change, co.name, ch.isin,
             co.name || ' cena: ' || printf('%.2f', round(close, 2)) || ', zmiana: '
               || CASE WHEN change < 0 THEN '-' ELSE '' END || printf('%.2f', round(abs(change), 2)) || '%' AS line
      FROM ch JOIN co ON co.company_isin = ch.isin
      WHERE close IS NOT NULL AND change IS NOT NULL)
SELECT date, CAST(count(*) AS INTEGER) AS n_lines, string_agg(line, chr(10) ORDER BY change DESC, name, isin) AS text
FROM l GROUP BY date"""

BUILD_DAILY_BRIEF_SQL = f"""
WITH m AS ({MOVERS_DIGEST_SQL}), f AS ({FX_MOVES_DIGEST_SQL}), n AS ({NEWS_DIGEST_SQL})
SELECT date, coalesce(m.n_lines, 0) AS n_movers, coalesce(f.n_lines, 0) AS n_fx_lines, coalesce(n.n_stories, 0) AS n_stories,
       concat_ws(chr(10) || chr(10), 'Podsumowanie rynku z dnia ' || strftime(date, '%Y-%m-%d'),
                 'Notowania spółek:' || chr(10) || coalesce(m.text, 'Brak notowań.'),
                 'Waluty i złoto:' || chr(10) || coalesce(f.text, 'Brak istotnych zmian kursów walut.'),
                 'Wiadomości:' || chr(10) || coalesce(n.text, 'Brak wiadomości.')) AS brief
FROM m FULL JOIN f USING (date) FULL JOIN n USING (date)"""
