"""Which intraday chart payload counts for each instrument and day, and the days it touched.

Every poll repeats the day so far, so the newest payload of an instrument's day replaces the
earlier ones, with all of their points. Some points lie on other market days than the payload
itself. The index, a table partitioned by payload day, gets a row for each payload when it
starts to count: its fetch time, a digest, its body and the market days of its points. Jobs
look up there what a newer payload replaces, and read only those days. Bodies are read only
where two different payloads have the same fetch time, for then the greater body counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.timecols import MARKET_TZ, local_day
from tickbook.sources import payloads, sinks
from tickbook.sources.tables import read_optional

INDEX_SCHEMA = "isin string, fetched_at timestamp, digest string, body string, days array<date>, payload_day date"
KEY = ["isin", "payload_day"]


def newly_counted(landed: DataFrame, index: str, tz: str = MARKET_TZ) -> DataFrame:
    """The landed payloads that now count for their (key, payload day), and didn't before.

    Adds ``payload_day``, ``digest`` and ``before``, the market days that hold points of the
    payloads they replace.
    """
    spark = landed.sparkSession
    newest = payloads.newest_per_day(landed, tz).withColumn("digest", F.sha2("body", 256))
    stored = read_optional(spark, index, INDEX_SCHEMA)
    stored = sinks.in_partitions(stored, landed.select(local_day("fetched_at", tz).alias("payload_day")), "payload_day")
    latest = stored.groupBy(F.col("isin").alias("key"), "payload_day").agg(
        F.max("fetched_at").alias("last"), F.max_by(F.struct("digest"), "fetched_at").alias("any"),
        F.array_distinct(F.flatten(F.collect_set("days"))).alias("before"))
    both = newest.join(latest, ["key", "payload_day"], "left")
    tied = (F.col("fetched_at") == F.col("last")) & (F.col("digest") != F.col("any.digest"))
    ties = both.where(tied).select(F.col("key").alias("isin"), "payload_day", "fetched_at").checkpoint(eager=True)
    counts = F.col("last").isNull() | (F.col("fetched_at") > F.col("last"))
    if not ties.isEmpty():
        rivals = stored.join(ties, [*KEY, "fetched_at"], "left_semi").groupBy(F.col("isin").alias("key"), "payload_day").agg(F.max("body").alias("rival"))
        both = both.join(rivals, ["key", "payload_day"], "left")
        counts = counts | (tied & (F.col("body") > F.col("rival")))
    return both.where(counts).select(*newest.columns, F.coalesce("before", F.array().cast("array<date>")).alias("before"))


def touched_days(counted: DataFrame, points: DataFrame) -> DataFrame:
    """Market days (``date``) that hold points of the counted payloads or of those they replace."""
    return points.select("date").union(counted.select(F.explode("before"))).distinct()


def remember(counted: DataFrame, points: DataFrame, index: str, tz: str = MARKET_TZ) -> None:
    """Adds the counted payloads to the index. Call it last: until then a failed run is repeated whole."""
    days = points.groupBy("isin", local_day("fetched_at", tz).alias("payload_day")).agg(F.collect_set("date").alias("days"))
    rows = counted.withColumnRenamed("key", "isin").join(days, KEY, "left").select(
        "isin", "fetched_at", "digest", "body", F.coalesce("days", F.array().cast("array<date>")).alias("days"), "payload_day")
    rows.hint("rebalance", "payload_day").write.mode("append").partitionBy("payload_day").parquet(index)


def days_of(landed: DataFrame, index: str, tz: str = MARKET_TZ) -> DataFrame:
    """Market days (``date``) that payloads of the landed instruments' days have touched so far."""
    keys = landed.select(F.col("key").alias("isin"), local_day("fetched_at", tz).alias("payload_day")).distinct()
    stored = sinks.in_partitions(read_optional(landed.sparkSession, index, INDEX_SCHEMA), keys, "payload_day")
    return stored.join(keys, KEY, "left_semi").select(F.explode("days").alias("date")).distinct()
