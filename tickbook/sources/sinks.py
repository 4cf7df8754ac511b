"""Writes: safe replacement, partition replacement and keyed, idempotent appends.

Plain Parquet has no transactions, so every write is made repeatable: keyed appends
skip keys already stored, partition writes replace whole partitions, and any write whose
input reads the target is first cut from its lineage with ``checkpoint()`` (stored in
the cluster's checkpoint folder), so overwriting cannot delete data still to be read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.sources.tables import read_optional


def _materialized(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _balanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Clusters rows by the output partition columns before a partitioned write.

    The rebalance hint lets adaptive execution merge small pieces and split a skewed
    partition value (a hot day) into several files of the advisory size.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes every row of ``df`` to ``path`` as Parquet or JSON, replacing what was there,
    and returns the rows read back. Safe when ``df`` reads from ``path`` itself."""
    if fmt not in ("parquet", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    schema = df.schema
    _materialized(df).write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(schema).format(fmt).load(path)


def in_partitions(stored: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Rows of ``stored`` whose partition value occurs in ``touched``.

    The values (days) become literals, so only their folders are listed and read.
    """
    values = {r[0] for r in touched.select(column).distinct().collect()}
    hit = F.col(column).isin(values - {None})
    return stored.where(hit | F.col(column).isNull() if None in values else hit)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], balance: bool = False,
                       cluster: bool = False, touched: DataFrame | None = None) -> None:
    """Replaces exactly the partitions present in ``df`` (dynamic overwrite); others stay.

    ``touched`` lists partition values that ``df`` was computed for. Stored partitions of
    these that have no rows left are emptied.

    ``balance`` rebalances rows by partition value first; use it for tables that grow with
    the data (ticks, news), where unbalanced writes would leave tasks x days small files.
    ``cluster`` hashes rows to one task per partition value; use it for small derived
    tables (a few rows per partition), which then get one file per partition.
    """
    staged = _materialized(df)
    out = staged
    if balance:
        out = _balanced(staged, partition_cols)
    elif cluster and partition_cols:
        out = staged.repartition(*partition_cols)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    if touched is not None:
        gone = touched.select(*partition_cols).distinct().join(staged.select(*partition_cols).distinct(), partition_cols, "left_anti")
        stored = in_partitions(read_optional(df.sparkSession, path, df.select(*partition_cols).schema), gone, partition_cols[0])
        empty = staged.drop(*partition_cols).where(F.lit(False))
        for values in gone.join(stored.distinct(), partition_cols, "left_semi").collect():
            folder = "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))
            empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def _null_safe_key(left: DataFrame, right: DataFrame, key: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def new_keys_only(batch: DataFrame, stored: DataFrame, key: list[str],
                  partition_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key (nulls compared as values) is not stored yet.

    When the key includes the table's partition columns, only the partitions that the batch
    touches are read.
    """
    for column in partition_cols or []:
        if column in key:
            stored = in_partitions(stored, batch, column)
    s = stored.select(*key).distinct()
    return batch.join(s, _null_safe_key(batch, s, key), "left_anti")


def append_new_keys(batch: DataFrame, path: str, key: list[str], partition_cols: list[str],
                    schema: str, balance: bool = False, cluster: bool = False) -> DataFrame:
    """Appends the batch rows whose key is not stored at ``path`` and returns them.

    Running it again with the same batch appends nothing: the stored row wins.
    """
    batch = _materialized(batch)
    stored = read_optional(batch.sparkSession, path, schema)
    fresh = _materialized(new_keys_only(batch, stored, key, partition_cols))
    out = fresh
    if balance:
        out = _balanced(fresh, partition_cols)
    elif cluster and partition_cols:
        out = fresh.repartition(*partition_cols)
    out.write.mode("append").partitionBy(*partition_cols).parquet(path)
    return fresh


def keep_first(batch: DataFrame, path: str, key: list[str], order: list[str], partition_col: str, schema: str) -> None:
    """Merges the batch into the table at ``path``: of each key, the row that is first in ``order`` stays.

    Rows with new keys are appended. Where a batch row comes before the stored one, the whole
    partition is rewritten, so a batch that comes in order rewrites nothing.
    """
    batch = _materialized(batch)
    stored = in_partitions(read_optional(batch.sparkSession, path, schema), batch, partition_col)
    theirs = stored.groupBy(*key).agg(F.min(F.struct(*order)).alias("_stored"))
    both = batch.join(theirs, _null_safe_key(batch, theirs, key), "left").select(*[batch[c] for c in batch.columns], "_stored")
    both = _materialized(both.where(F.col("_stored").isNull() | (F.struct(*order) < F.col("_stored"))))
    earlier = both.where("_stored is not null").select(*batch.columns)
    if not earlier.isEmpty():
        whole = in_partitions(stored, earlier, partition_col)
        kept = whole.join(earlier.select(*key), _null_safe_key(whole, earlier, key), "left_anti")
        replace_partitions(kept.unionByName(earlier), path, [partition_col], balance=True)
    fresh = both.where("_stored is null").select(*batch.columns)
    _balanced(fresh, [partition_col]).write.mode("append").partitionBy(partition_col).parquet(path)


def write_split(df: DataFrame, valid_col: str, valid_path: str, quarantine_path: str) -> None:
    """Writes rows with ``valid_col`` true to one folder and the others to another."""
    staged = _materialized(df)
    staged.where(F.col(valid_col)).write.mode("overwrite").parquet(valid_path)
    staged.where(~F.col(valid_col)).write.mode("overwrite").parquet(quarantine_path)


def append_quarantine(bad: DataFrame, path: str) -> None:
    """Appends unusable payloads with their reason, except those that are stored already."""
    append_new_keys(bad.distinct(), path, ["source", "kind", "key", "fetched_at", "reason", "body"], [],
                    "source string, kind string, key string, fetched_at timestamp, reason string, body string")
