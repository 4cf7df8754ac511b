"""Central-bank JSON -> currency rate rows and gold prices.

Rate bodies are arrays of tables ``{table, no, effectiveDate, tradingDate?, rates: [...]}``
(A and B carry mid, C carries bid/ask). They are parsed with a superset schema, so
missing fields are null; ``country`` is never read. Gold bodies are arrays of two-field
records (date text, price), read by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.checks import parse_iso_day

RATES_SCHEMA = (
    "array<struct<table: string, no: string, effectiveDate: string, tradingDate: string, "
    "rates: array<struct<currency: string, code: string, mid: double, bid: double, ask: double>>>>"
)
FX_COLUMNS = ("rate_type", "table_no", "effective_date", "trading_date", "code", "currency", "mid", "bid", "ask")
# Stored layouts: rate history partitioned by rate_type; gold history with its text date.
FX_STORE_SCHEMA = ("table_no string, effective_date date, trading_date date, code string, currency string, "
                   "mid double, bid double, ask double, rate_type string")
GOLD_STORE_SCHEMA = "date string, price double"


def _json_problem(parsed: Column) -> Column:
    return F.when(parsed.isNull(), F.lit("invalid json"))


def rate_rows(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): one row per rate of each table, with the payload's fetched_at and body."""
    parsed = payloads.withColumn("_t", F.from_json("body", RATES_SCHEMA))
    bad = parsed.where(F.col("_t").isNull()).select(
        "source", "kind", "key", "fetched_at", F.lit("invalid json").alias("reason"), "body")
    tables = parsed.where(F.col("_t").isNotNull()).select(
        "fetched_at", "body", F.explode("_t").alias("tb"))
    rates = tables.select("fetched_at", "body", "tb", F.explode("tb.rates").alias("r"))
    rows = rates.select(
        F.col("tb.table").alias("rate_type"),
        F.col("tb.no").alias("table_no"),
        parse_iso_day(F.col("tb.effectiveDate")).alias("effective_date"),
        parse_iso_day(F.col("tb.tradingDate")).alias("trading_date"),
        F.col("r.code").alias("code"), F.col("r.currency").alias("currency"),
        F.col("r.mid").alias("mid"), F.col("r.bid").alias("bid"), F.col("r.ask").alias("ask"),
        "fetched_at", "body",
    )
    return rows, bad


def newest_per_key(rows: DataFrame, key: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Per ``key``, the row from the payload with the greatest fetched_at (ties: greater body)."""
    vals = [c for c in columns if c not in key]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*vals), F.struct("fetched_at", "body")).alias("_r"))
    return picked.select(*key, "_r.*").select(*columns)


def gold_records(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): (date text, price) by position from each gold body."""
    parsed = payloads.withColumn("_g", F.from_json("body", "array<map<string, string>>"))
    bad = parsed.where(F.col("_g").isNull()).select(
        "source", "kind", "key", "fetched_at", F.lit("invalid json").alias("reason"), "body")
    recs = parsed.where(F.col("_g").isNotNull()).select(
        "fetched_at", "body", F.explode("_g").alias("m"))
    # Records are read by position: the first field is the date, the second the price.
    vals = F.map_values("m")
    rows = recs.select(
        F.try_element_at(vals, F.lit(1)).alias("date_text"),
        F.try_element_at(vals, F.lit(2)).try_cast("double").alias("price"),
        "fetched_at", "body",
    )
    return rows.withColumn("date", parse_iso_day(F.col("date_text"))), bad
