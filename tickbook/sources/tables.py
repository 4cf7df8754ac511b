"""Stored tables: where they live and how they are read.

A table is a Parquet dataset under a root folder, either ``<root>/<name>.parquet`` or
``<root>/<name>`` (a Hive-partitioned folder). Scans select columns and filter early,
so Spark pushes both into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = ("ticks", "seed_bars", "companies", "aliases", "news", "payloads", "fx_rates", "gold_prices", "briefs")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_optional(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing is stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class Tables:
    """The stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_table(df: DataFrame, predicate=None, columns: list[str] | None = None,
               with_source_file: bool = True) -> DataFrame:
    """Rows meeting ``predicate`` (a Column or SQL text), projected to ``columns``,
    plus ``source_file``, the data file each row came from."""
    out = df
    if with_source_file:
        # Local files are reported as plain paths; other file systems keep their URI.
        path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?(?=/)", "")
        out = out.withColumn("source_file", path)
    if predicate is not None:
        out = out.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    if columns is not None:
        keep = list(columns) + (["source_file"] if with_source_file and "source_file" not in columns else [])
        out = out.select(*keep)
    return out
