"""Row rules shared by the operators: which rows train, and the cluster's partition count."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def id_remainder(key: Column, modulus: int) -> Column:
    """crc32 of an id's decimal text, modulo ``modulus``: a split that never moves a row."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
