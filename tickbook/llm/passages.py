"""Removes passages that repeat across documents, found by the hashes of all word windows.

Documents are dealt to chunks of neighbouring keys. A chunk hashes every window of its texts
and sends each distinct hash once, with the window's position, to the bucket that the hash
belongs to. Buckets see all equal windows together: every one but the first is marked. The
marks return to their chunks, where they merge into maximal stretches of words to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.links import stored
from tickbook.llm.textmap import text_bytes
from tickbook.llm.wordhash import window_hashes, word_bounds, word_hashes

WINDOW = 20
CHUNK_BYTES = 12 << 20
BUCKET_BYTES = 64 << 20


def _packed(positions: np.ndarray) -> bytes:
    """Rising positions as 16-bit steps where they fit, else as 32-bit ones."""
    steps = np.diff(positions, prepend=0)
    return b"s" + steps.astype("<u2").tobytes() if not len(steps) or steps.max() < 1 << 16 else b"l" + steps.astype("<u4").tobytes()


def _positions(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, "<u2" if packed[:1] == b"s" else "<u4", offset=1).astype(np.int64))


def _sorted_texts(table: pa.Table) -> list[tuple[int, bytes]]:
    ids = table.column("id").to_numpy()
    texts = text_bytes(table.column("text"))
    return [(int(ids[i]), texts[i] or b"") for i in np.argsort(ids, kind="stable")]


def repeats(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has come before."""
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return again


def _hash_chunk(table: pa.Table, bits: int, window: int) -> pa.Table:
    """Per bucket: hashes of the chunk's distinct windows, their positions, and positions of repeats.

    The bucket's number is the hash's first bits, so its first byte needn't be sent.
    """
    chunk, parts = table.column("chunk")[0].as_py(), [np.empty(0, np.uint64)]
    for _, text in _sorted_texts(table):
        parts.append(window_hashes(word_hashes(text, *word_bounds(text)), window))
    hashes = np.concatenate(parts)
    again = repeats(hashes)
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(1, 1 << bits))
    rows = []
    for number, own in enumerate(np.split(order, cuts)):
        if len(own):
            new = own[~again[own]]
            rest = hashes[new].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
            rows.append((number, chunk, rest.tobytes(), _packed(new), _packed(own[again[own]])))
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), *[pa.binary()] * 3))],
                    names=["bucket", "chunk", "hashes", "positions", "repeats"])


def _mark(table: pa.Table) -> pa.Table:
    """Per chunk: positions of the bucket's windows that also start earlier."""
    chunks = table.column("chunk").to_numpy()
    order = np.argsort(chunks, kind="stable")
    hashes, positions, again = (table.column(c).to_pylist() for c in ("hashes", "positions", "repeats"))
    counts = [len(hashes[r]) // 7 for r in order]
    wide = np.zeros((sum(counts), 8), np.uint8)
    wide[:, :7] = np.frombuffer(b"".join([hashes[r] for r in order]), np.uint8).reshape(-1, 7)
    later, out, at = repeats(wide.view("<u8").reshape(-1)), [], 0
    for r, n in zip(order, counts):
        marked = np.sort(np.concatenate([_positions(positions[r])[later[at:at + n]], _positions(again[r])]))
        at += n
        if len(marked):
            out.append((int(chunks[r]), _packed(marked)))
    return pa.table([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.binary()))], names=["chunk", "marks"])


def _remove(texts: pa.Table, marks: pa.Table, window: int) -> pa.Table:
    """Each document's words without those that a marked window covers."""
    given = _sorted_texts(texts) if texts.num_rows else []
    marked = np.sort(np.concatenate([np.empty(0, np.int64), *map(_positions, marks.column("marks").to_pylist())]))
    rows, at, first = [], 0, 0
    for key, text in given:
        words = text.split()
        after = first + max(0, len(words) - window + 1)
        stop = int(np.searchsorted(marked, after))
        total = len(words)
        if stop > at:
            edges = np.zeros(total + 1, np.int64)
            starts = marked[at:stop] - first
            edges[starts] += 1
            np.subtract.at(edges, starts + window, 1)
            keep = np.cumsum(edges[:-1]) == 0
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        rows.append((key, total, total - len(words), b" ".join(words)))
        at, first = stop, after
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Documents without passages that occur earlier, in a document of smaller key or before.

    Words are separated by spaces and the characters 9 to 13 and compared as they stand. A
    word is removed if a window of ``window`` consecutive words covers it whose words also
    start at an earlier place; all windows are judged on the given texts. Returns (key,
    n_words, n_removed, kept_text), one row per document; kept words are joined by one space.
    Null texts have no words. ``key`` must be a unique whole number.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(-(-size // CHUNK_BYTES)) or 1
    bits = max(8, (2 * size // BUCKET_BYTES).bit_length())
    cuts = [i / chunks for i in range(1, chunks)]
    bounds = source.agg(F.percentile_approx("id", cuts, 100 * chunks + 10_000)).first()[0] if cuts else []
    edges = np.unique(np.array(bounds or [], np.int64))

    def deal(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(edges, ids, side="right").astype(np.int64)), *batch.columns], names=["chunk", "id", "text"])

    dealt = source.mapInArrow(deal, "chunk long, id long, text string")
    hashed = dealt.groupBy("chunk").applyInArrow(lambda t: _hash_chunk(t, bits, window), "bucket int, chunk long, hashes binary, positions binary, repeats binary")
    marks = stored(hashed.groupBy("bucket").applyInArrow(_mark, "chunk long, marks binary"), "marks")
    kept = dealt.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(
        lambda t, m: _remove(t, m, window), "id long, n_words long, n_removed long, kept binary")
    return kept.select(F.col("id").alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))

