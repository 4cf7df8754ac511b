"""Daily brief: per-day text lines for currency moves, gold, stock movers and news.

Every digest is one row per day for the whole history (not just today): lines are
built per row, then ordered and joined per date with ``sort_array(collect_list(...))``.
A day's lines are bounded by its watched currencies, listed companies or stories (an
optional cap bounds the stories).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numbers import fixed, pct_change
from tickbook.operators.bars import daily_history
from tickbook.operators.changes import fx_changes, gold_changes
from tickbook.operators.companies import latest_company_snapshot
from tickbook.operators.news import dedup_news

# Currencies watched by the brief, in the order their lines appear.
BRIEF_CURRENCIES = ("USD", "EUR", "GBP", "CHF", "RUB", "CNY", "JPY")
# A currency line is written when the absolute percent change reaches this threshold.
FX_MOVE_THRESHOLD = 0.5


def ordered_lines(lines: DataFrame, date_col: str = "date", count_name: str = "n_lines") -> DataFrame:
    """(date, order key, line) rows -> one row per date with the lines joined by newline."""
    grouped = lines.groupBy(date_col).agg(F.sort_array(F.collect_list(F.struct("k", "line"))).alias("_l"))
    return grouped.select(
        date_col,
        F.size("_l").alias(count_name),
        F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("text"),
    )


def fx_moves_digest(fx_rates: DataFrame, gold_prices: DataFrame,
                    codes: tuple[str, ...] = BRIEF_CURRENCIES, threshold: float = FX_MOVE_THRESHOLD) -> DataFrame:
    """Per day: a line per watched currency that moved at least ``threshold`` percent, in
    watch-list order, then a gold line when gold has a change that day."""
    ch = fx_changes(fx_rates.where(F.col("code").isin(list(codes))), "A")
    pos = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("code"))
    fx_lines = ch.where(F.abs(F.col("change")) >= threshold).select(
        F.col("effective_date").alias("date"),
        F.struct(pos.alias("p"), F.lit("").alias("c")).alias("k"),
        F.concat(F.col("currency"), F.lit("- cena: "), fixed(F.col("mid"), 4),
                 F.lit(" PLN, wzrost/spadek(%): "), fixed(F.col("change"), 4), F.lit("%")).alias("line"),
    )
    g = gold_changes(gold_prices).where(F.col("change").isNotNull())
    gold_lines = g.select(
        "date",
        F.struct(F.lit(len(codes) + 1).cast("int").alias("p"), F.lit("").alias("c")).alias("k"),
        F.concat(F.lit("Zloto: cena: "), fixed(F.col("price"), 2),
                 F.lit(" PLN, wzrost/spadek(%): "), fixed(F.col("change"), 2), F.lit("%")).alias("line"),
    )
    return ordered_lines(fx_lines.unionByName(gold_lines))


def movers_digest(ticks: DataFrame, seed_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per trading day: '<name> cena: <close>, zmiana: <change>%' for each current company
    with a close and a change that day, best change first, then by name."""
    closes = daily_history(ticks, seed_bars).select("isin", "date", "close")
    w = Window.partitionBy("isin").orderBy("date")
    ch = closes.withColumn("change", pct_change(F.col("close"), F.lag("close").over(w)))
    names = (
        latest_company_snapshot(companies).select(F.col("company_isin").alias("isin"), "name"))
    rows = ch.join(names, "isin").where(F.col("close").isNotNull() & F.col("change").isNotNull())
    lines = rows.select(
        "date",
        F.struct((-F.col("change")).alias("c"), F.col("name").alias("n"), F.col("isin").alias("i")).alias("k"),
        F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" cena: "), fixed(F.col("close"), 2),
                 F.lit(", zmiana: "), fixed(F.col("change"), 2), F.lit("%")).alias("line"),
    )
    return ordered_lines(lines)


def news_digest(news: DataFrame, cap: int | None = None) -> DataFrame:
    """Per day: '- <title>  ' and 'podsumowanie: <summary>  ' for each story, oldest first."""
    stories = dedup_news(news)
    if cap is not None:
        w = Window.partitionBy("date").orderBy(F.col("published_at").asc_nulls_last(), "link")
        stories = stories.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= cap)
    key = F.struct(F.col("published_at").isNull().alias("n"), F.col("published_at").alias("p"),
                   F.col("link").alias("l"))
    block = F.concat(F.lit("- "), F.col("title"), F.lit("  \npodsumowanie: "),
                     F.coalesce(F.col("summary"), F.lit("")), F.lit("  "))
    return ordered_lines(stories.select("date", key.alias("k"), block.alias("line")), count_name="n_stories")


NO_FX_TEXT = "Brak istotnych zmian kursów walut."


def daily_brief(fx_digest: DataFrame, movers: DataFrame, news: DataFrame,
                no_fx_text: str = NO_FX_TEXT) -> DataFrame:
    """One brief per day from the three digests (full outer join on date).

    Sections: stock movers, currencies and gold (with fallback text when the day has no
    currency or gold lines) and the day's news.
    """
    f = fx_digest.select("date", F.col("n_lines").alias("n_fx_lines"), F.col("text").alias("fx_text"))
    m = movers.select("date", F.col("n_lines").alias("n_movers"), F.col("text").alias("movers_text"))
    n = news.select("date", "n_stories", F.col("text").alias("news_text"))
    j = m.join(f, "date", "full_outer").join(n, "date", "full_outer")

    def section(title: str, body: Column, fallback: str) -> Column:
        return F.concat(F.lit(title + ":\n"), F.coalesce(body, F.lit(fallback)))

    brief = F.concat_ws(
        "\n\n",
        F.concat(F.lit("Podsumowanie rynku z dnia "), F.date_format("date", "yyyy-MM-dd")),
        section("Notowania spółek", F.col("movers_text"), "Brak notowań."),
        section("Waluty i złoto", F.col("fx_text"), no_fx_text),
        section("Wiadomości", F.col("news_text"), "Brak wiadomości."),
    )
    return j.select(
        "date",
        F.coalesce("n_movers", F.lit(0)).alias("n_movers"),
        F.coalesce("n_fx_lines", F.lit(0)).alias("n_fx_lines"),
        F.coalesce("n_stories", F.lit(0)).alias("n_stories"),
        brief.alias("brief"),
    )
