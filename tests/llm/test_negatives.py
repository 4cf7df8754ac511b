"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import os

import numpy as np
import plain
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickbook.llm import negatives


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("bucket", [negatives.BUCKET, 40])
def test_all_rows_of_a_table(spark, sf001, monkeypatch, bucket):
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    monkeypatch.setattr(negatives, "ANCHORS", bucket)
    monkeypatch.setattr(negatives, "SEEDS", bucket // 10)
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).withColumn("label", F.col("label") % 3)
    rows = [(r["vec_id"], r["embedding"], r["label"] % 3) for r in pq.read_table(os.path.join(sf001, "embeddings.parquet")).to_pylist()]
    expected = plain.hard_negatives(rows, {i for i, _, _ in rows if i % 5 == 0})
    assert expected and found(negatives.mine_negatives(table, F.col("vec_id") % 5 == 0)) == expected


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SEEDS", 2)
    r = np.random.default_rng(5)
    vectors = [(r.standard_normal(3) * 10.0 ** r.integers(-3, 3)).tolist() for _ in range(60)]
    vectors += [[0.0, 0.0, 0.0]] * 3 + [vectors[0]] * 12 + [None, [], [], [1.0], [2.0], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0]]
    vectors += [[1e30, 1e30, 1.0], [1e30, 1e29, 0.0], [1e9, 1e9, 1e9], [1e9, 1e9, 9e8]]
    rows = [(i, v, [None, "a", "b", "b"][i % 4]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*row, 0, 1) for row in rows], "vec_id long, embedding array<double>, label string, size int, Block int").repartition(3)
    small = {i for i, v in enumerate(vectors) if v is None or all(x is None or not math.isfinite(x) or abs(x) < 1e6 for x in v)}
    expected = plain.hard_negatives([row for row in rows if row[0] in small], set(range(99)))
    assert found(negatives.mine_negatives(table.where(F.col("vec_id").isin(small)), F.col("vec_id") >= 0)) == expected
    assert found(negatives.mine_negatives(table, F.lit(True)))
    assert found(negatives.mine_negatives(table.where("false"), F.lit(True))) == set()
    assert found(negatives.mine_negatives(table, F.lit(None).cast("boolean"))) == set()
