"""Market movers: each current company's latest move, labelled and ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.changes import latest_stock_change
from tickbook.operators.companies import latest_company_snapshot


def gainers_losers(ticks: DataFrame, seed_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Latest change per current company; type 'gainer' when change > 0, else 'loser'
    (zero and null included); rank within type by |change| descending, nulls last, then isin."""
    names = latest_company_snapshot(companies).select(F.col("company_isin").alias("isin"), "name")
    moves = latest_stock_change(*(rows.join(names.select("isin"), "isin", "left_semi") for rows in (ticks, seed_bars)))
    j = moves.join(names, "isin", "inner")
    kind = F.when(F.col("change") > 0, F.lit("gainer")).otherwise(F.lit("loser"))
    w = Window.partitionBy("type").orderBy(F.abs(F.col("change")).desc_nulls_last(), "isin")
    return (j.withColumn("type", kind).withColumn("rank", F.row_number().over(w))
            .select("isin", "name", "date", "close", "prev_close", "change", "type", "rank"))


def top_movers(ranked: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` of each type, with the leader flagged."""
    return ranked.where(F.col("rank") <= n).withColumn("leader", F.col("rank") == 1)


def market_grid(ranked: DataFrame, size: int = 20) -> DataFrame:
    """Gainers by rank, then losers by rank, first ``size``, marked up/down/flat."""
    order = Window.orderBy(F.when(F.col("type") == "gainer", 0).otherwise(1), "rank")
    direction = (F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat"))
    return (ranked.where(F.col("rank") <= size)
            .withColumn("grid_rank", F.row_number().over(order))
            .where(F.col("grid_rank") <= size)
            .select("isin", "name", "date", "close", "change", "type", direction.alias("direction"), "grid_rank"))
