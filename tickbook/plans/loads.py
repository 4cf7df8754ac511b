"""Ingest jobs: landed payloads -> stored tables, each safe to rerun.

A store is a folder holding Hive-partitioned tables (``ticks/date=...``,
``seed_bars/snapshot_date=...``, ``companies/date=...``, ``fx_rates/rate_type=...``,
``gold_prices``, ``news/date=...``, ``daily_bars/date=...``) and a ``quarantine`` table
of unusable payloads with reasons. Jobs that take ``root`` read the landed payloads from
it; ``store`` defaults to a new folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbook.functions.timecols import MARKET_TZ, local_day
from tickbook.operators.bars import daily_history, touched_daily_bars
from tickbook.operators.gaps import missing_days
from tickbook.operators.tagging import tag_companies
from tickbook.session import fresh_dir
from tickbook.sources import charts, counted, feeds, pages, payloads, rates, sinks
from tickbook.sources.tables import Tables, read_optional

TICK_COLUMNS = ("isin", "datetime", "seq", "price", "open", "high", "low", "close", "volume", "fetched_at", "date")
TICKS_SCHEMA = ("isin string, datetime timestamp, seq bigint, price double, open double, high double, "
                "low double, close double, volume bigint, fetched_at timestamp, date date")
SEED_SCHEMA = ("isin string, datetime timestamp, date date, open double, high double, low double, "
               "close double, volume bigint, snapshot_ts timestamp, snapshot_date date")
COMPANY_SCHEMA = ("company_isin string, listed_since string, name string, ticker string, full_name string, "
                  "headquarters_address string, voivodeship string, website string, description string, "
                  "sector string, snapshot_ts timestamp, date date")
FX_SCHEMA = rates.FX_STORE_SCHEMA
GOLD_SCHEMA = rates.GOLD_STORE_SCHEMA
NEWS_SCHEMA = ("title string, link string, summary string, company_isins array<string>, source string, "
               "published_at timestamp, fetched_at timestamp, date date")
BARS_SCHEMA = "isin string, open double, high double, low double, close double, volume bigint, date date"


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store if store is not None else fresh_dir(spark, name)


def ingest_ticks(spark: SparkSession, landed: DataFrame, store: str, tz: str = MARKET_TZ) -> DataFrame:
    """Parses intraday chart payloads and replaces the touched market days of ``store/ticks``.

    Per (isin, payload day) the newest payload counts, whether it is in the batch or came
    with an earlier run, and all points of the one it replaces go, also where the new one has
    none or can't be used. So any split of payloads into runs stores the same rows. Returns
    the rows stored for the days that the landed payloads touched.
    """
    landed = payloads.of_kind(landed, "chart_intraday")
    path, index = f"{store}/ticks", f"{store}/tick_payloads"
    counted_now = counted.newly_counted(landed, index, tz)
    rows, _ = charts.intraday_points(counted_now, tz)
    rows = rows.select(*TICK_COLUMNS).checkpoint(eager=True)
    touched = counted.touched_days(counted_now, rows).checkpoint(eager=True)
    payload_day = local_day("fetched_at", tz)
    replaced = counted_now.select(F.col("key").alias("isin"), "payload_day")
    stored = sinks.in_partitions(read_optional(spark, path, TICKS_SCHEMA), touched, "date")
    kept = stored.withColumn("payload_day", payload_day).join(replaced, ["isin", "payload_day"], "left_anti")
    sinks.replace_partitions(rows.unionByName(kept.select(*rows.columns)), path, ["date"], balance=True, touched=touched)
    sinks.append_quarantine(charts.unusable_charts(landed, first_only=True).unionByName(charts.undated_points(landed)), f"{store}/quarantine")
    counted.remember(counted_now, rows, index, tz)
    return sinks.in_partitions(read_optional(spark, path, TICKS_SCHEMA), counted.days_of(landed, index, tz), "date")


def load_intraday_ticks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed ticks from landed intraday charts, stored by market day (see ``ingest_ticks``)."""
    store = _store(spark, store, "tick-store")
    out = ingest_ticks(spark, Tables(spark, root).payloads, store)
    return out.select("isin", "datetime", "seq", "price", "open", "high", "low", "close",
                      "volume", "date", "fetched_at")


def ingest_price_history(spark: SparkSession, landed: DataFrame, store: str, tz: str = MARKET_TZ) -> DataFrame:
    """Archive charts -> a dated snapshot of daily bars in ``store/seed_bars``.

    The snapshot day is the market day of the payload's fetch; the newest payload of a
    (isin, day) counts. Each snapshot day's partition is replaced, so reruns are no-ops.
    """
    landed = payloads.of_kind(landed, "chart_history")
    rows, _ = charts.history_points(payloads.newest_per_day(landed, tz, "snapshot_date"), tz)
    bad = charts.unusable_charts(landed, first_only=False)
    path = f"{store}/seed_bars"
    sinks.replace_partitions(rows, path, ["snapshot_date"], balance=True)
    sinks.append_quarantine(bad, f"{store}/quarantine")
    days = landed.select(local_day("fetched_at", tz).alias("snapshot_date"))
    return sinks.in_partitions(read_optional(spark, path, SEED_SCHEMA), days, "snapshot_date")


def load_price_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily archive bars appended as a dated snapshot (see ``ingest_price_history``)."""
    store = _store(spark, store, "history-store")
    out = ingest_price_history(spark, Tables(spark, root).payloads, store)
    return out.select("isin", "datetime", "date", "open", "high", "low", "close", "volume",
                      "snapshot_date", "snapshot_ts")


def fill_gaps(bars: DataFrame, landed: DataFrame, store: str, tz: str = MARKET_TZ) -> DataFrame:
    """Fills the days missing in the daily history ``bars`` from landed archive charts.

    Returns a row per missing day: its bar from the newest snapshot that has one, ``filled``,
    or nulls, ``missing``. Filled bars are appended to ``store/seed_bars``, where they complete
    the history from then on; an (isin, date) stored there stays as it is.
    """
    gaps = missing_days(bars).checkpoint(eager=True)
    archive, _ = charts.history_points(payloads.newest_per_day(payloads.of_kind(landed, "chart_history"), tz, "snapshot_date"), tz)
    values = [c for c in archive.columns if c not in ("isin", "date")]
    newest = archive.join(gaps, ["isin", "date"], "left_semi").groupBy("isin", "date").agg(
        F.max_by(F.struct(*values), "snapshot_date").alias("bar"))
    filled = newest.select("isin", "date", "bar.*").checkpoint(eager=True)
    sinks.append_new_keys(filled, f"{store}/seed_bars", ["isin", "date"], ["snapshot_date"], SEED_SCHEMA, cluster=True)
    status = F.when(F.col("snapshot_date").isNotNull(), "filled").otherwise("missing")
    return gaps.join(filled, ["isin", "date"], "left").select(
        "isin", "date", "open", "high", "low", "close", "volume", status.alias("status"))


def repair_price_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Trading days missing inside each instrument's history, filled from archive charts where they can be."""
    t = Tables(spark, root)
    return fill_gaps(daily_history(t.ticks, t.seed_bars), t.payloads, _store(spark, store, "repair-store"))


def company_snapshot(landed: DataFrame, tz: str = MARKET_TZ) -> tuple[DataFrame, DataFrame]:
    """(profiles, quarantine): one profile row per (member ISIN, snapshot day).

    Members come from index member pages; each profile field comes from the ISIN's newest
    page of each kind fetched no later than the end of the snapshot day.
    """
    members = pages.member_rows(payloads.of_kind(landed, "index_members"))
    members = members.withColumn("date", local_day("fetched_at", tz))
    bad = members.where(~F.col("valid")).select(
        F.lit("exchange").alias("source"), F.lit("index_members").alias("kind"),
        F.col("page").alias("key"), "fetched_at", F.lit("invalid isin").alias("reason"),
        F.col("isin").alias("body"))
    snap = (members.where(F.col("valid")).groupBy("isin", "date")
            .agg(F.max("fetched_at").alias("snapshot_ts")))
    # One row per ISIN and market day holds the day's newest page of each kind. Walking an
    # ISIN's days in order then carries each kind's newest page on to the snapshot days.
    kinds = ("profile_info", "profile_sector", "profile_description")
    prof = landed.where(F.col("kind").isin(*kinds)).groupBy(
        F.col("key").alias("isin"), local_day("fetched_at", tz).alias("date")).agg(*[
            F.max(F.when(F.col("kind") == k, F.struct("fetched_at", "body"))).alias(k) for k in kinds])
    so_far = Window.partitionBy("isin").orderBy("date")
    both = snap.join(prof, ["isin", "date"], "full").select("isin", "date", "snapshot_ts", *[
        F.last(k, ignorenulls=True).over(so_far)["body"].alias(k) for k in kinds]).where("snapshot_ts is not null")
    fields = pages.profile_fields(F.col("profile_info"), F.col("profile_sector"), F.col("profile_description"))
    out = both.select(F.col("isin").alias("company_isin"), *fields, "date", "snapshot_ts")
    return out, bad


def load_company_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Member company profiles stored as a snapshot per day in ``store/companies``."""
    store = _store(spark, store, "company-store")
    landed = Tables(spark, root).payloads
    rows, bad = company_snapshot(landed)
    path = f"{store}/companies"
    sinks.replace_partitions(rows, path, ["date"], cluster=True)
    sinks.append_quarantine(bad, f"{store}/quarantine")
    days = payloads.of_kind(landed, "index_members").select(local_day("fetched_at").alias("date"))
    out = sinks.in_partitions(read_optional(spark, path, COMPANY_SCHEMA), days, "date")
    return out.select("company_isin", "listed_since", "name", "ticker", "full_name",
                      "headquarters_address", "voivodeship", "website", "description", "sector",
                      "date", "snapshot_ts")


def fx_batch(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of all landed rate tables, newest payload per (type, day, code)."""
    rows, bad = rates.rate_rows(landed.where(F.col("kind").startswith("rates_")))
    key = ["rate_type", "effective_date", "code"]
    return rates.newest_per_key(rows, key, rates.FX_COLUMNS), bad


def append_fx_rates(landed: DataFrame, store: str) -> DataFrame:
    """Appends newly landed rates to ``store/fx_rates`` (stored keys win); returns them."""
    rows, bad = fx_batch(landed)
    sinks.append_quarantine(bad, f"{store}/quarantine")
    out = sinks.append_new_keys(rows, f"{store}/fx_rates", ["rate_type", "effective_date", "code"],
                                ["rate_type"], FX_SCHEMA, cluster=True)
    return out.select(*rates.FX_COLUMNS)


def backfill_fx_rates(spark: SparkSession, root: str, rate_type: str = "A", store: str | None = None,
                      first_day: str = "2012-01-02") -> DataFrame:
    """Rebuilds one rate type's history from all landed batches; other types stay."""
    store = _store(spark, store, "fx-store")
    landed = payloads.of_kind(Tables(spark, root).payloads, f"rates_{rate_type}")
    rows, bad = rates.rate_rows(landed)
    rows = rows.where(F.col("effective_date") >= F.lit(first_day).cast("date"))
    rows = rows.withColumn("rate_type", F.lit(rate_type))
    rebuilt = rates.newest_per_key(rows, ["rate_type", "effective_date", "code"], rates.FX_COLUMNS)
    path = f"{store}/fx_rates"
    sinks.replace_partitions(rebuilt, path, ["rate_type"], cluster=True)
    sinks.append_quarantine(bad, f"{store}/quarantine")
    out = read_optional(spark, path, FX_SCHEMA).where(F.col("rate_type") == rate_type)
    return out.select(*rates.FX_COLUMNS)


def gold_batch(landed: DataFrame, first_day: str = "2013-01-01") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): dated gold prices, newest payload per date."""
    recs, bad = rates.gold_records(landed.where(F.col("kind") == "gold"))
    ok = recs.where(F.col("date").isNotNull() & F.col("price").isNotNull()
                    & (F.col("date") >= F.lit(first_day).cast("date")))
    newest = ok.groupBy("date").agg(
        F.max_by("price", F.struct("fetched_at", "body")).alias("price"))
    return newest, bad


def append_gold_prices(landed: DataFrame, store: str) -> DataFrame:
    """Appends gold prices for dates not yet stored (stored text dates read as days)."""
    spark = landed.sparkSession
    rows, bad = gold_batch(landed)
    path = f"{store}/gold_prices"
    stored = read_optional(spark, path, GOLD_SCHEMA).select(
        F.col("date").try_cast("date").alias("date"))
    fresh = sinks.new_keys_only(rows, stored, ["date"]).checkpoint(eager=True)
    fresh.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "price").write.mode("append").parquet(path)
    sinks.append_quarantine(bad, f"{store}/quarantine")
    return fresh.select("date", "price")


def news_batch(landed: DataFrame, aliases: DataFrame, tz: str = MARKET_TZ) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): tagged same-day feed items, newest fetch per (date, source, link)."""
    items, bad = feeds.feed_items(landed.where(F.col("kind") == "rss"), tz)
    items = tag_companies(feeds.same_day_items(items, tz), aliases)
    cols = ["title", "summary", "company_isins", "published_at", "fetched_at"]
    newest = items.groupBy("date", "source", "link").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "title")).alias("_r"))
    return newest.select("date", "source", "link", "_r.*"), bad


def append_news(landed: DataFrame, aliases: DataFrame, store: str) -> DataFrame:
    """Upserts feed items into ``store/news`` by (date, source, link); stored rows win."""
    rows, bad = news_batch(landed, aliases)
    sinks.append_quarantine(bad, f"{store}/quarantine")
    out = sinks.append_new_keys(rows, f"{store}/news", ["date", "source", "link"], ["date"], NEWS_SCHEMA,
                                balance=True)
    return out.select("title", "link", "date", "summary", "company_isins", "source", "published_at", "fetched_at")


def refresh_bars(ticks: DataFrame, since, store: str) -> DataFrame:
    """Rebuilds the stored daily bars of (isin, day) pairs touched by fetches since ``since``.

    Stored bars of other pairs on the same days are kept; touched days are rewritten whole.
    """
    spark = ticks.sparkSession
    fresh = touched_daily_bars(ticks, since).checkpoint(eager=True)
    path = f"{store}/daily_bars"
    stored = read_optional(spark, path, BARS_SCHEMA)
    days = fresh.select("date").distinct()
    stored = sinks.in_partitions(stored, days, "date")
    kept = (stored
            .join(fresh.select("isin", "date"), ["isin", "date"], "left_anti"))
    sinks.replace_partitions(fresh.unionByName(kept.select(*fresh.columns)), path, ["date"], cluster=True)
    return fresh


def refresh_daily_bars(spark: SparkSession, root: str, since: str = "2026-12-17 23:00:00",
                       store: str | None = None) -> DataFrame:
    """Daily bars of instrument-days touched by fetches at or after ``since`` (UTC)."""
    store = _store(spark, store, "bars-store")
    return refresh_bars(Tables(spark, root).ticks, since, store).select(
        "isin", "date", "open", "high", "low", "close", "volume")


def retag_news(spark: SparkSession, news_path: str, aliases: DataFrame) -> DataFrame:
    """Recomputes ``company_isins`` of every stored story and rewrites the table by date.

    The input is checkpointed before the rewrite, so no row is lost or added; rerunning
    gives the same table.
    """
    stored = spark.read.parquet(news_path)
    cols = [c for c in stored.columns if c != "company_isins"]
    tagged = tag_companies(stored.select(*cols), aliases)
    sinks.replace_partitions(tagged, news_path, ["date"], balance=True)
    return spark.read.parquet(news_path)


def export_news(spark: SparkSession, root: str, fmt: str = "parquet", target: str | None = None) -> DataFrame:
    """Writes the news table to ``target`` (default: a new folder) and reads it back."""
    target = _store(spark, target, f"export-{fmt}")
    return sinks.export_table(Tables(spark, root).news, target, fmt)
