"""Exchange chart JSON -> ticks, archive bars and index levels.

A chart body is ``[{"data": [{"t": epoch_s, "o", "h", "l", "c", "v", "p"}, ...]}, ...]``.
Fields may be missing (null) and prices may be integral (read as doubles). The body is
parsed with a declared schema by ``from_json``; bodies that do not parse, are empty or
lack ``data`` go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.checks import is_isin
from tickbook.functions.timecols import MARKET_TZ, local_day

CHART_SCHEMA = (
    "array<struct<data: array<struct<t: long, o: double, h: double, l: double, c: double, "
    "v: double, p: double>>>>"
)


def parse_chart(body: Column) -> Column:
    return F.from_json(body, CHART_SCHEMA)


def chart_problem(parsed: Column, first_only: bool) -> Column:
    """Reason a parsed chart body yields nothing, or null when it is usable."""
    if first_only:
        no_data = F.get(parsed, 0)["data"].isNull()
    else:
        no_data = F.forall(parsed, lambda e: e["data"].isNull())
    return (F.when(parsed.isNull(), F.lit("invalid json"))
            .when(F.size(parsed) == 0, F.lit("empty array"))
            .when(no_data, F.lit("missing data")))


def unusable_charts(landed: DataFrame, first_only: bool) -> DataFrame:
    """Every chart payload that yields nothing, superseded ones too, with the reason."""
    reason = chart_problem(parse_chart(F.col("body")), first_only)
    if first_only:
        reason = F.when(~F.coalesce(is_isin(F.col("key")), F.lit(False)), F.lit("invalid isin")).otherwise(reason)
    return landed.select("source", "kind", "key", "fetched_at", reason.alias("reason"), "body").where("reason is not null")


def undated_points(landed: DataFrame) -> DataFrame:
    """Points without a time within usable intraday payloads, one row each, as quarantine rows."""
    usable = landed.withColumn("_c", parse_chart(F.col("body"))).where(
        chart_problem(F.col("_c"), first_only=True).isNull() & is_isin(F.col("key")))
    points = usable.select("source", "kind", "key", "fetched_at", F.posexplode(F.get(F.col("_c"), 0)["data"]).alias("seq", "pt"))
    return points.where(F.col("pt.t").isNull()).select(
        "source", "kind", "key", "fetched_at", F.concat(F.lit("point without time at "), F.col("seq")).alias("reason"),
        F.to_json("pt").alias("body"))


def intraday_points(charts: DataFrame, tz: str = MARKET_TZ, id_col: str = "isin",
                    price_col: str = "price") -> tuple[DataFrame, DataFrame]:
    """(points, quarantine) from counted intraday chart payloads.

    Only the first array element's ``data`` is read; ``seq`` is the 0-based position in
    that list. ``charts`` has key, fetched_at, body (and source, kind).
    """
    parsed = charts.withColumn("_c", parse_chart(F.col("body")))
    problem = chart_problem(F.col("_c"), first_only=True)
    if id_col == "isin":
        problem = F.when(~F.coalesce(is_isin(F.col("key")), F.lit(False)), F.lit("invalid isin")).otherwise(problem)
    staged = parsed.withColumn("_problem", problem)
    bad = staged.where(F.col("_problem").isNotNull()).select(
        "source", "kind", "key", "fetched_at", F.col("_problem").alias("reason"), "body")
    good = staged.where(F.col("_problem").isNull())
    pts = good.select("key", "fetched_at", F.posexplode(F.get(F.col("_c"), 0)["data"]).alias("seq", "pt"))
    # A point without a time cannot be placed on a day; its position still counts in seq.
    pts = pts.where(F.col("pt.t").isNotNull())
    out = pts.select(
        F.col("key").alias(id_col),
        F.timestamp_seconds(F.col("pt.t")).alias("datetime"),
        F.col("seq").cast("long").alias("seq"),
        F.col("pt.p").alias(price_col),
        F.col("pt.o").alias("open"), F.col("pt.h").alias("high"), F.col("pt.l").alias("low"),
        F.col("pt.c").alias("close"), F.col("pt.v").try_cast("long").alias("volume"),
        "fetched_at",
    ).withColumn("date", local_day("datetime", tz))
    return out, bad


def history_points(charts: DataFrame, tz: str = MARKET_TZ) -> tuple[DataFrame, DataFrame]:
    """(bars, quarantine) from counted archive chart payloads: points of every element.

    When a day occurs more than once in one payload, the last occurrence (by element,
    then position) wins.
    """
    parsed = charts.withColumn("_c", parse_chart(F.col("body")))
    staged = parsed.withColumn("_problem", chart_problem(F.col("_c"), first_only=False))
    bad = staged.where(F.col("_problem").isNotNull()).select(
        "source", "kind", "key", "fetched_at", F.col("_problem").alias("reason"), "body")
    good = staged.where(F.col("_problem").isNull())
    elems = good.select("key", "fetched_at", "snapshot_date", F.posexplode("_c").alias("e", "el"))
    pts = elems.select("key", "fetched_at", "snapshot_date", "e",
                       F.posexplode(F.col("el.data")).alias("i", "pt"))
    pts = pts.where(F.col("pt.t").isNotNull()).withColumn(
        "date", local_day(F.timestamp_seconds(F.col("pt.t")), tz))
    last = pts.groupBy("key", "snapshot_date", "date").agg(
        F.max_by(F.struct("fetched_at", "pt"), F.struct("e", "i")).alias("_w"))
    out = last.select(
        F.col("key").alias("isin"),
        F.timestamp_seconds(F.col("_w.pt.t")).alias("datetime"),
        "date",
        F.col("_w.pt.o").alias("open"), F.col("_w.pt.h").alias("high"),
        F.col("_w.pt.l").alias("low"), F.col("_w.pt.c").alias("close"),
        F.col("_w.pt.v").try_cast("long").alias("volume"),
        "snapshot_date",
        F.col("_w.fetched_at").alias("snapshot_ts"),
    )
    return out, bad


def index_levels(charts: DataFrame) -> DataFrame:
    """Index levels (index_id, datetime, seq, index_value) from counted index chart payloads."""
    parsed = charts.withColumn("_c", parse_chart(F.col("body")))
    good = parsed.where(chart_problem(F.col("_c"), first_only=True).isNull())
    pts = good.select("key", F.posexplode(F.get(F.col("_c"), 0)["data"]).alias("seq", "pt"))
    return pts.select(
        F.col("key").alias("index_id"),
        F.timestamp_seconds(F.col("pt.t")).alias("datetime"),
        F.col("seq").cast("long").alias("seq"),
        F.col("pt.p").alias("index_value"),
    )
