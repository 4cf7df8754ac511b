"""Global 1-based row numbers without moving all rows into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Adds ``name`` = position of each row in ``order``, a number of type ``kind``.

    Rows are range-partitioned on the order and sorted inside each partition; each row
    records its partition and its index there, and that result is checkpointed once, so
    counting and numbering see the same partitions. The rank is the partition's offset (a
    prefix sum over one row per partition) plus the index. Every step is distributed.
    Rows equal in ``order`` (exact copies) get consecutive ranks; a row id taken before
    the shuffle is the last sort key, so even a large group of copies spreads out.
    """
    shared_dir(df.sparkSession)
    keys = [*order, F.col("_row_id")]
    with_id = df.withColumn("_row_id", F.monotonically_increasing_id())
    sorted_ = with_id.repartitionByRange(*keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    tagged = sorted_.select(
        "*", pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)).alias("_local"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind)).drop(
        "_pid", "_local", "_offset", "_row_id")
