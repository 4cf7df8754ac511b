"""Jobs over landed pages and index charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.session import fresh_dir
from tickbook.sources import charts, pages, payloads, sinks
from tickbook.sources.tables import Tables


def ingest_index_levels(spark: SparkSession, root: str) -> DataFrame:
    """Index levels from landed index charts (newest payload per index and day)."""
    landed = payloads.of_kind(Tables(spark, root).payloads, "index_chart")
    return charts.index_levels(payloads.newest_per_day(landed))


def index_members(spark: SparkSession, root: str) -> DataFrame:
    """Instruments listed on each landed index member page, with an ISIN check."""
    return pages.member_rows(payloads.of_kind(Tables(spark, root).payloads, "index_members"))


def index_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Instruments that joined or left each index member page between consecutive fetches."""
    return pages.membership_changes(index_members(spark, root))


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """Title, date text and body text of landed article pages, by site layout."""
    return pages.extract_articles(payloads.of_kind(Tables(spark, root).payloads, "article"))


def normalize_publish_times(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publication instants of article pages from their Polish date text.

    Pages without a usable date go to ``store/quarantine`` with the reason.
    """
    store = store or fresh_dir(spark, "publish-times")
    page = ("source", "kind", "body")
    times = pages.publish_times(payloads.of_kind(Tables(spark, root).payloads, "article"), keep=page)
    bad = times.where("error is not null").select(
        "source", "kind", F.col("link").alias("key"), "fetched_at", F.concat(F.col("error"), F.lit(" date")).alias("reason"), "body")
    sinks.append_quarantine(bad, f"{store}/quarantine")
    return times.drop(*page)
