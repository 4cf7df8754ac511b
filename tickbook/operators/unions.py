"""Unions of drifting batches and of quote series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook.operators.changes import fx_mid_days, gold_changes, latest_fx_quotes
from tickbook.operators.ranges import trailing_range

FX_RATES_DDL = ("rate_type string, table_no string, effective_date date, trading_date date, code string, "
                "currency string, mid double, bid double, ask double")


def union_evolving(batches: list[DataFrame], schema: str | StructType = FX_RATES_DDL) -> DataFrame:
    """Stacks batches by column name into ``schema``: missing columns become null and
    narrower types are cast (widened) to the declared ones. Repeated rows are kept."""
    spark = batches[0].sparkSession
    target = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema

    def conform(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields])

    return reduce(lambda a, b: a.unionByName(b), [conform(b) for b in batches])


def quote_board(fx_rates: DataFrame, gold_prices: DataFrame, codes: list[str]) -> DataFrame:
    """Latest quote cards: watched currencies (type A) and gold as code 'GOLD'."""
    fx = latest_fx_quotes(fx_rates, "A", codes).select("code", "effective_date", "price", "change", "is_rise")
    g = gold_changes(gold_prices).where(F.col("rank") == 1).select(
        F.lit("GOLD").alias("code"), F.col("date").alias("effective_date"), F.col("price"),
        "change", "is_rise")
    return fx.unionByName(g)


def fx_chart_series(fx_rates: DataFrame, codes: list[str], rate_type: str, period: str) -> DataFrame:
    """(code, effective_date, mid) of watched codes within ``period`` of each code's last day."""
    days = fx_mid_days(fx_rates.where(F.col("code").isin(list(codes))), rate_type)
    return trailing_range(days, period, "effective_date", ["code"]).select("code", "effective_date", "mid")

