"""Similar vectors within a label, by a pigeonhole join over blocks of rotated coordinates.

Unit vectors of cosine c lie at a squared distance of 2 - 2c. Cut into blocks of dimensions,
at least one block holds no more than its proportional share of that distance. So each block
is joined by itself: vectors fall into slabs as wide as the share's root along the block's
first coordinate, and only equal and adjacent slabs are compared. Candidates are verified
with their exact cosine, and a pair counts only in the first block that finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook.llm.links import components, roots, stored

BLOCK = 8
UNIT = 1 << 20
"""Rotated coordinates are whole numbers of this unit, so that sums over them are exact and a
pair has the same block distances wherever it is compared."""
SLICE = 8192
TILE = 1024


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation in whole units."""
    q, _ = np.linalg.qr(np.random.Generator(np.random.PCG64(size)).standard_normal((size, size)))
    return np.rint(q * UNIT)


def rotated(units: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated, in whole units."""
    return np.floor(np.rint(units * UNIT) @ rotation(units.shape[1]) / UNIT)


def shares(size: int, similarity: float) -> list[tuple[int, int, float]]:
    """First and end dimension of each block, and its share of the squared distance."""
    cuts = [*range(0, max(1, size - BLOCK // 2), BLOCK), size]
    most = (2 - 2 * similarity + 1e-4) * UNIT ** 2
    return [(a, b, most * (b - a) / size) for a, b in zip(cuts, cuts[1:])]


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def matches(a: np.ndarray, b: np.ndarray, block: int, similarity: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of similar unit vectors that ``block`` is the first to find.

    With ``same``, a and b are the same rows and each pair is found once.
    """
    cuts = shares(a.shape[1], similarity)
    x, y, (start, end, most) = rotated(a), rotated(b), cuts[block]
    firsts, seconds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in range(0, len(a), TILE):
        p = x[i:i + TILE, start:end]
        for j in range(i if same else 0, len(b), TILE):
            q = y[j:j + TILE, start:end]
            apart = (p * p).sum(axis=1)[:, None] + (q * q).sum(axis=1) - 2 * (p @ q.T)
            u, v = np.nonzero(apart <= most)
            u, v = u + i, v + j
            if same:
                u, v = u[u < v], v[u < v]
            for k in range(0, len(u), 1 << 16):
                s, t = u[k:k + (1 << 16)], v[k:k + (1 << 16)]
                for first, stop, limit in cuts[:block]:
                    later = ((x[s, first:stop] - y[t, first:stop]) ** 2).sum(axis=1) > limit
                    s, t = s[later], t[later]
                near = np.einsum("ij,ij->i", a[s], b[t]) >= similarity
                firsts.append(s[near])
                seconds.append(t[near])
    return np.concatenate(firsts), np.concatenate(seconds)


def link_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = 0.93,
) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``similarity``.

    Returns (key, n_links, component_id, kept), one row per row of ``df``: how many other
    vectors are linked directly, the smallest key reachable by links, and whether that is the
    row itself. Rows whose label or vector is null, and vectors that are empty, zero or hold
    nulls or numbers that aren't finite, are linked with nothing; vectors of different lengths
    neither. ``key`` must be unique.
    """
    kind = "array<float>" if dict(df.dtypes)[vector] == "array<float>" else "array<double>"
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast(kind).alias("vector"))
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    good = rows.where(F.coalesce(usable, F.lit(False))).withColumn("digest", F.sha2(F.to_json(F.struct("vector")).cast("binary"), 256))
    classes = stored(good.groupBy("label", "digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    kinds = good.join(classes.withColumnRenamed("first", "id").drop("label", "digest"), "id").withColumn("size", F.size("vector"))
    counts = kinds.groupBy("label", "size").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    dealt = _deal(kinds.join(counts, ["label", "size"]).drop("digest"), similarity)
    keys = ["label", "size", "block", "slab", "i", "j"]

    def compare(table: pa.Table) -> pa.Table:
        size, block, i, j = (table.column(c)[0].as_py() for c in ("size", "block", "i", "j"))
        ids, copies, own, guest = (table.column(c).to_numpy() for c in ("id", "copies", "slice", "guest"))
        units = _matrix(table.column("vector"), size)
        home, other, guests = np.flatnonzero((own == i) & ~guest), np.flatnonzero((own == j) & ~guest), np.flatnonzero(guest)
        a, b = [], []
        for left, right, same in ((home, other, i == j), (home, guests, False)):
            if len(left) and len(right) and (right is guests or i <= j):
                s, t = matches(units[left], units[right], block, similarity, same)
                a.append(left[s])
                b.append(right[t])
        a, b = np.concatenate([np.empty(0, np.int64), *a]), np.concatenate([np.empty(0, np.int64), *b])
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[roots(len(ids), a, b)][linked]},
                        schema=pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]))

    found = stored(dealt.groupBy(*keys).applyInArrow(compare, "id long, links long, root long"), "vector-links")
    direct = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    whole = classes.join(direct.withColumnRenamed("id", "first"), "first", "left").join(reached.withColumnRenamed("id", "first"), "first", "left")
    own = good.select("id", "label", "digest").join(whole, ["label", "digest"]).select(
        "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return rows.select("id").join(own, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def _deal(kinds: DataFrame, similarity: float) -> DataFrame:
    """Each vector once for every task that compares it.

    Task (slab, i, j) compares slice i of a slab with its slice j and with slice j of the slab
    before, whose vectors are its guests.
    """
    schema = StructType([*kinds.schema, *StructType.fromDDL("block int, slab long")])

    def slabs(batches):
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index("size")).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                turned = rotated(_matrix(part.column(part.schema.get_field_index("vector")), size))
                for block, (first, _, most) in enumerate(shares(size, similarity)):
                    slab = np.floor(turned[:, first] / np.ceil(np.sqrt(most))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(slab), block, np.int32)), pa.array(slab)], names=schema.names)

    cells = kinds.mapInArrow(slabs, schema).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    every = F.sequence(F.lit(0), F.col("slices") - 1)
    here = F.transform(every, lambda t: F.struct(F.lit(False).alias("guest"), F.col("slab").alias("slab"), F.col("slice").alias("i"), t.alias("j")))
    there = F.transform(every, lambda t: F.struct(F.lit(False).alias("guest"), F.col("slab").alias("slab"), t.alias("i"), F.col("slice").alias("j")))
    after = F.transform(every, lambda t: F.struct(F.lit(True).alias("guest"), (F.col("slab") + 1).alias("slab"), t.alias("i"), F.col("slice").alias("j")))
    return cells.withColumn("to", F.explode(F.array_distinct(F.concat(here, there, after)))).drop("slab").select("*", "to.*").drop("to")
