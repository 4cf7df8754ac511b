"""Near-duplicate documents: HyperMinHash bands find candidates, full shingle sets decide."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm import minhash
from tickbook.llm.links import components, stored
from tickbook.llm.rows import partitions
from tickbook.llm.textmap import map_texts

SLICE = 512
"""Documents compared with each other at once. The candidates of a larger family are cut into
slices, and every pair of slices is compared in a task of its own."""


def _signatures():
    def run(texts, _):
        columns = [[], [], []]
        for text in texts:
            shingles = minhash.shingle_set(text)
            bands = minhash.band_keys(minhash.signature(shingles)).view(np.int64) if len(shingles) else None
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
            for column, value in zip(columns, (len(shingles), digest, bands)):
                column.append(value)
        return columns

    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values in both of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def verified(sets: list[np.ndarray], slices: np.ndarray, i: int, j: int, similarity: float) -> np.ndarray:
    """Roots of sets linked by exact similarity, comparing slice i with slice j.

    Pairs whose estimate is too low are skipped, and so are pairs that links already connect.
    """
    percent = round(similarity * 100)
    sizes = np.array([len(s) for s in sets])
    registers = np.array([minhash.signature(s) for s in sets])
    parent = np.arange(len(sets))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = int(parent[x])
        return x

    left, right = np.flatnonzero(slices == i), np.flatnonzero(slices == j)
    firsts, seconds, guesses = [], [], []
    for a in left.tolist():
        others = right[right > a] if i == j else right
        near = minhash.estimate(registers[a], registers[others])
        small, large = np.minimum(sizes[a], sizes[others]), np.maximum(sizes[a], sizes[others])
        keep = (100 * small >= percent * large) & (near >= minhash.least_estimate(small, similarity))
        firsts.append(np.full(int(keep.sum()), a))
        seconds.append(others[keep])
        guesses.append(near[keep])
    if firsts:
        first, second, order = np.concatenate(firsts), np.concatenate(seconds), np.argsort(-np.concatenate(guesses), kind="stable")
        for a, b in zip(first[order].tolist(), second[order].tolist()):
            x, y = root(a), root(b)
            if x != y:
                both = _shared(sets[a], sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    parent[max(x, y)] = min(x, y)
    return np.array([root(x) for x in range(len(sets))], np.int64)


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are similar.

    Returns (key, n_shingles, component_id, kept), one row per document. Documents with a
    Jaccard similarity of at least ``similarity`` are linked; component_id is the smallest
    key reachable by links, and the document with that key is kept. Documents without words
    (null texts too) have an empty set and are linked with nothing. ``key`` must be unique.

    Documents with equal sets go on as one. Sets that share a band of registers form
    families, and within a family all pairs with a fitting estimate are verified on their
    full sets until the family's links are known.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = stored(map_texts(source, _signatures, "n_shingles long, digest binary, bands array<long>", drop_text=True), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = signed.join(classes, "digest").where("id = first").select("id", F.explode("bands").alias("band"))
    centres = firsts.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = stored(components(firsts.join(centres, "band").select(F.col("id").alias("a"), F.col("centre").alias("b"))), "families")
    links = components(_family_links(source, families, similarity))
    whole = classes.join(links.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return signed.drop("bands").join(whole, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def _family_links(source: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the similar documents of each family."""
    def pack():
        return lambda texts, _: [[minhash.shingle_set(t).tobytes() for t in texts]]

    counts = families.groupBy("component").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    members = families.join(counts, "component").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    sets = map_texts(source.join(members.hint("merge"), "id"), pack, "shingles binary", drop_text=True)
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "id", "component", "slice", "shingles", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"))
    share = F.pmod(F.xxhash64("component", "i", "j"), F.lit(8 * partitions(source.sparkSession)))

    def compare(table: pa.Table) -> pa.Table:
        ids, family, own, i, j = (table.column(c).to_numpy() for c in ("id", "component", "slice", "i", "j"))
        packed = table.column("shingles").to_pylist()
        order, firsts, seconds = np.lexsort((ids, j, i, family)), [], []
        keys = np.column_stack([family, i, j])[order]
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        for rows in np.split(order, starts[1:]):
            found = verified([np.frombuffer(packed[r], np.uint64) for r in rows], own[rows], i[rows[0]], j[rows[0]], similarity)
            linked = found != np.arange(len(found))
            firsts.append(ids[rows][linked])
            seconds.append(ids[rows][found[linked]])
        return pa.table({"a": np.concatenate(firsts), "b": np.concatenate(seconds)}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return dealt.withColumn("share", share).groupBy("share").applyInArrow(compare, "a long, b long")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key."""
    found = link_documents(docs, key, text, similarity).where("not kept").select(key)
    return docs.join(found, key, "left_anti")
