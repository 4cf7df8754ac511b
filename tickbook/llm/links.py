"""Connected components of links, computed by Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    The table outlives executors and cuts the lineage.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); component is the smallest id reachable.

    In each round every id points at its smallest neighbour or itself, pointers are followed
    a step further, and links move to where their ends point. Links within one component
    vanish, so the rounds needed grow with the logarithm of a component's diameter.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps = []
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = ends.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("id"), F.least("a", "near").alias("to"))
        far = near.select(F.col("id").alias("to"), F.col("to").alias("further"))
        step = stored(near.join(far, "to", "left").select("id", F.coalesce("further", "to").alias("to")), "steps")
        steps.append(step)
        moved = (edges.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                 .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b"))
        edges = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        found = found.join(step.select(F.col("id").alias("component"), "to"), "component", "left").select(
            "id", F.coalesce("to", "component").alias("component"))
    return found


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items linked by pairs (a, b), the smallest item that each is connected with."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root
