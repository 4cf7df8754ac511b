"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every search is for inner products above a threshold. Vectors lie in buckets of similar
length, and a bucket keeps a sorted list of values for each coordinate of its vectors'
directions. The threshold, divided by both lengths, is a least cosine; from it follows the
range that a matching vector's value can have in each coordinate. The ranges of an anchor's
largest coordinates are cut out of the sorted lists and intersected, and only what is left is
scored. Scores are sums of whole numbers, so they are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.links import stored

BUCKET = 8192
"""About as many vectors share a bucket; longer stretches of one length are dealt out."""
ANCHORS = 16384
"""About as many anchors are searched for in one task. All vectors are copied for every so many."""
LENGTHS = 1.1
"""Greatest quotient of two lengths in a bucket."""
FOCUS = 4
SEEDS = 64
LARGEST = 1e150
KEYS = ["size", "label", "level", "slice", "block"]
_LONG = np.iinfo(np.int64)


def whole_vectors(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; those that don't fit 64 bits become the nearest that does."""
    most = np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor)
    if most < 2 ** 53:
        return (vectors @ anchor).astype(np.int64)
    other = [int(x) for x in anchor]
    return np.array([min(_LONG.max, max(_LONG.min, sum(int(x) * y for x, y in zip(row, other)))) for row in vectors], np.int64)


class Bucket:
    """Vectors of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        self.units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.values = np.take_along_axis(self.units, self.order, axis=0).T.copy()

    def focus(self, anchor: np.ndarray) -> np.ndarray:
        """The anchor's largest coordinates, the largest first."""
        return np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]

    def candidates(self, anchor: np.ndarray, least: int) -> np.ndarray:
        """Rows that can score ``least`` or more; all of them if that isn't above 0."""
        length = np.linalg.norm(anchor)
        if least <= 0:
            return np.arange(len(self.ids))
        if length * self.longest == 0 or (cosine := least / length / self.longest - 1e-12) > 1:
            return np.empty(0, np.int64)
        focus = self.focus(anchor)
        # Directions at most this angle apart differ by no more than it in any coordinate's angle.
        middle, apart = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(np.pi, middle + apart)) - 1e-12, np.cos(np.maximum(0, middle - apart)) + 1e-12
        cuts = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, side="right")) for f, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: cuts[i][1] - cuts[i][0])
        rows = self.order[cuts[best][0]:cuts[best][1], focus[best]]
        for i, f in enumerate(focus):
            if i != best:
                value = self.units[rows, f]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows

    def scored(self, anchor: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the rows that score ``least`` or more, best first, ties by id."""
        rows = self.candidates(anchor, least)
        found = scores(self.vectors[rows], anchor)
        rows, found = rows[found >= least], found[found >= least]
        order = np.lexsort((self.ids[rows], ~found))
        return self.ids[rows][order], found[order]

    def best(self, anchor: np.ndarray, own: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``wanted`` best rows other than ``own``.

        The rows with the most favourable values in one list give the threshold to search with.
        """
        least = _LONG.min
        if len(self.ids) > SEEDS + wanted and len(anchor):
            f = self.focus(anchor)[0]
            ends = self.order[-SEEDS - wanted:, f] if anchor[f] > 0 else self.order[:SEEDS + wanted, f]
            ends = ends[self.ids[ends] != own]
            least = np.sort(scores(self.vectors[ends], anchor))[-wanted]
        ids, found = self.scored(anchor, least)
        other = ids != own
        return ids[other][:wanted], found[other][:wanted]


def usable(vector: Column, scale: float) -> Column:
    """Whether a vector can be compared: not null, and neither are its numbers, which are finite."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)), F.lit(False))


def _in_buckets(df: DataFrame, scale: float) -> DataFrame:
    """Rows (id, label, anchor, vector) with whole-number vectors, their size, length and bucket."""
    def measure(batches):
        for batch in batches:
            vectors = batch.column(3)
            offsets = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy())])
            whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale)
            lengths = np.sqrt(np.add.reduceat(np.append(whole, 0.0) ** 2, offsets[:-1]) * (np.diff(offsets) > 0)) if len(batch) else np.empty(0)
            levels = np.where(lengths > 0, np.floor(np.log(np.maximum(lengths, 1)) / np.log(LENGTHS)), -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(whole)), pa.array(np.diff(offsets), pa.int32()),
                 pa.array(lengths), pa.array(levels.astype(np.int32))], names=[*batch.schema.names, "size", "length", "level"])

    rows = stored(df.mapInArrow(measure, f"id long, label {dict(df.dtypes)['label']}, anchor boolean, vector array<double>, size int, length double, level int"), "whole-vectors")
    slices = rows.groupBy("size", "label", "level").agg(F.ceil(F.count("*") / BUCKET).cast("int").alias("slices"))
    return rows.join(slices, ["size", "label", "level"]).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))


def _first(df: DataFrame, group: list[str], score: str, key: str, wanted: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_negatives(
    df: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    A vector's numbers are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. An anchor's positives are the ``positives`` best other rows of
    its label. A positive's negatives are the ``negatives`` best rows of other labels that score
    at most as high as it and at least 80 % as high. Ties go to the smaller key. Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on the rows of ``df``; null counts as false. Rows with a null
    label, a null vector, or a null or non-finite number in it take no part, and only vectors of
    equal size are compared. ``key`` must be unique; other columns are ignored.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                     F.col(vector).cast("array<double>").alias("vector"))
    rows = stored(_in_buckets(rows.where(F.col("label").isNotNull() & usable(F.col("vector"), scale)), scale), "vectors")
    blocks = max(1, -(-rows.where("anchor").count() // ANCHORS))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    searched = rows.select("id", "vector", "size", "label", "level", "slice", every.alias("block"))
    buckets = rows.groupBy("size", "label", "level", "slice").agg(F.max("length").alias("longest")).withColumn("block", every)
    asked = rows.where("anchor").select("id", "vector", "size", "length", "label", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def search(where: DataFrame, function, schema: str) -> DataFrame:
        """``function`` of each bucket and the anchors that ``where`` sends to it."""
        names = [f.split()[0] for f in schema.split(", ")]

        def run(bucket_: pa.Table, anchors_: pa.Table) -> pa.Table:
            found = [[np.empty(0, np.int64)] * len(names)]
            if len(bucket_) and len(anchors_):
                size = bucket_.column("size")[0].as_py()
                bucket = Bucket(bucket_.column("id").to_numpy(), whole_vectors(bucket_.column("vector"), size))
                found += function(bucket, anchors_, whole_vectors(anchors_.column("vector"), size))
            return pa.table({n: np.concatenate(c) for n, c in zip(names, zip(*found))})

        # Both sides stem from one table; new columns tell them apart.
        inside = searched.select(*[F.col(c).alias(c) for c in searched.columns])
        return inside.groupBy(*KEYS).cogroup(where.groupBy(*KEYS)).applyInArrow(run, schema)

    def best_of_label(bucket: Bucket, table: pa.Table, vectors: np.ndarray) -> list:
        out = []
        for own, anchor in zip(table.column("id").to_pylist(), vectors):
            ids, found = bucket.best(anchor, own, positives)
            out.append([np.full(len(ids), own), ids, found])
        return out

    near = search(asked.join(buckets, ["size", "label", "block"]), best_of_label, "anchor_id long, positive_id long, positive_score long")
    near = stored(_first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")

    def hardest(bucket: Bucket, table: pa.Table, vectors: np.ndarray) -> list:
        out = []
        for own, anchor, pairs, least in zip(table.column("id").to_pylist(), vectors, table.column("positives").to_pylist(), table.column("least").to_pylist()):
            ids, found = bucket.scored(anchor, least)
            for pair in pairs:
                high = pair["positive_score"]
                start = np.searchsorted(~found, ~high)
                stop = min(start + negatives, np.searchsorted(~found, ~(high - high // 5), side="right"))
                n = max(0, stop - start)
                out.append([np.full(n, own), np.full(n, pair["positive_id"]), np.full(n, high), ids[start:start + n], found[start:start + n]])
        return out

    # 80 % of a score, rounded up; a positive below 0 has no negatives.
    goals = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"), F.min(F.expr("positive_score - positive_score div 5")).alias("least"))
    others = buckets.withColumnRenamed("label", "other")
    reach = (F.col("other") != F.col("label")) & (F.col("least") <= F.col("length") * F.col("longest") * (1 + 1e-9))
    sent = asked.join(goals, "id").join(others, ["size", "block"]).where(reach).drop("label").withColumnRenamed("other", "label")
    hard = search(sent, hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
