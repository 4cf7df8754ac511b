"""Finds benchmark passages in training texts.

The word windows of the benchmark form a hash set that every task gets. Each document's
windows are looked up by their rolling hashes; every hit is verified word by word. The windows
of a benchmark too large for that stay in a table, which is joined with those of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.links import stored
from tickbook.llm.textmap import flat_map_texts, map_texts
from tickbook.llm.wordhash import ALNUM, window_hashes, word_bounds, word_hashes

WINDOW = 13
SET_BYTES = 16 << 20
"""Benchmark text that is sent to every task; the windows of a larger benchmark are joined."""
BLOCK_BITS, BLOCKS = 20, 128
"""Size of the bit map that tells which windows of documents take part in the join (16 MB)."""


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = word_bounds(text, ALNUM)
    return starts, ends, word_hashes(text, starts, ends, lower=True)


def _stretches(starts: np.ndarray, ends: np.ndarray, windows: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Merged windows (first word, size) as first and end word, first and end byte."""
    covered = np.zeros(len(starts) + 1, np.int64)
    for at, size in windows:
        covered[at] += 1
        covered[at + size] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered)[:-1] > 0, [0]]).astype(np.int8)))
    return [(a, b, int(starts[a]), int(ends[b - 1])) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


class WindowSet:
    """The windows of benchmark items by their hashes."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items, self.windows, self.sizes = [], {}, set()
        for name, text in items:
            raw = text.encode("utf-8", errors="replace").lower()
            starts, ends, hashes = _words(raw)
            words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            if not words:
                continue
            size = min(WINDOW, len(words))
            self.sizes.add(size)
            self.items.append((name, words, size))
            for at, h in enumerate(window_hashes(hashes, size).tolist()):
                self.windows.setdefault(h, []).append((len(self.items) - 1, at))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[np.array(list(self.windows), np.uint64) & np.uint64((1 << 20) - 1)] = True

    def hits(self, text: bytes) -> tuple[int, list[tuple[int, int, int, int]], set[str]]:
        """Number of words, merged hits (first and end word, first and end byte), items."""
        starts, ends, hashes = _words(text)
        covered, names = [], set()
        small = None
        for size in self.sizes:
            found = window_hashes(hashes, size)
            for at in np.flatnonzero(self.filter[found & np.uint64((1 << 20) - 1)]).tolist():
                places = self.windows.get(int(found[at]))
                if not places:
                    continue
                small = small or text.lower()
                words = [small[a:b] for a, b in zip(starts[at:at + size].tolist(), ends[at:at + size].tolist())]
                for item, offset in places:
                    name, own, length = self.items[item]
                    if length == size and own[offset:offset + size] == words:
                        names.add(name)
                        covered.append((at, size))
        if not names:
            return len(starts), [], names
        return len(starts), _stretches(starts, ends, covered), names


def _item_windows(items: DataFrame) -> DataFrame:
    """(hash, size, words, item) of every window of the items."""

    def work(given):
        for texts, piece in given:
            for name, text in zip(piece.column("item").to_pylist(), texts):
                raw = text.lower()
                starts, ends, hashes = _words(raw)
                if size := min(WINDOW, len(starts)):
                    found = window_hashes(hashes, size)
                    words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                    yield [found.view(np.int64), np.full(len(found), size), [b" ".join(words[i:i + size]) for i in range(len(found))], [name] * len(found)]

    return flat_map_texts(items, work, "hash long, size int, words binary, item string")


def _bit_map(windows: DataFrame) -> np.ndarray:
    """Bits set at the last digits of the windows' hashes."""

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[table.column("bit").to_numpy()] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    slots = windows.select(
        F.col("hash").bitwiseAND((1 << BLOCK_BITS) - 1).alias("bit"),
        F.shiftright("hash", BLOCK_BITS).bitwiseAND(BLOCKS - 1).alias("block")).distinct()
    out = np.zeros((BLOCKS, 1 << BLOCK_BITS >> 3), np.uint8)
    for row in slots.groupBy("block").applyInArrow(pack, "block long, bits binary").toLocalIterator():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def _joined_windows(docs: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """``docs`` with _found, the windows (first word, size) that items hold too, and _items, their names."""
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    windows = _item_windows(items)
    sizes = [r.size for r in windows.select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(_bit_map(windows))

    def work(given):
        bits = shared.value
        for texts, piece in given:
            for row, raw in zip(piece.column("_row").to_pylist(), texts):
                small = (raw or b"").lower()
                starts, ends, hashes = _words(small)
                for size in sizes:
                    found = window_hashes(hashes, size)
                    slot = (found & np.uint64(BLOCKS * (1 << BLOCK_BITS) - 1)).astype(np.int64)
                    at = np.flatnonzero(bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                    words = [b" ".join([small[a:b] for a, b in zip(starts[i:i + size].tolist(), ends[i:i + size].tolist())]) for i in at.tolist()]
                    yield [np.full(len(at), row), at, np.full(len(at), size), found[at].view(np.int64), words]

    places = flat_map_texts(docs.select("_row", F.col(text).alias("text")), work, "_row long, at int, size int, hash long, words binary")
    found = places.join(windows.drop("size"), ["hash", "words"]).groupBy("_row").agg(
        F.collect_set(F.struct("at", "size")).alias("_found"), F.collect_set("item").alias("_items"))
    return docs.join(found, "_row", "left")


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", drop_text: bool = False,
) -> DataFrame:
    """``docs`` with the benchmark passages in every whole text.

    Words are runs of ASCII letters (without case), digits and characters beyond ASCII. Adds
    n_words, n_hit (words within an occurrence of any 13 consecutive words of an item, or of
    all words of a shorter one), item_ids (items that occur, sorted) and hits (first and end
    byte of each stretch). Columns of these names are replaced. Null texts have no words;
    items without id, text or words find nothing, and repeated items count once.
    """
    fields = "n_words long, n_hit long, item_ids array<string>, hits array<struct<word: int, end_word: int, start: int, end: int>>"

    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null and text is not null").distinct()
    small = (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) <= SET_BYTES
    if small:
        shared = docs.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in items.collect()])
    else:
        docs = _joined_windows(docs, items, text)

    def joined(texts, piece):
        for t, found, names in zip(texts, piece.column("_found").to_pylist(), piece.column("_items").to_pylist()):
            starts, ends, _ = _words(t or b"")
            yield len(starts), _stretches(starts, ends, [(w["at"], w["size"]) for w in found or ()]), names or ()

    def make():
        windows = WindowSet(shared.value) if small else None

        def run(texts, piece):
            columns = [[], [], [], []]
            for words, hits, names in (windows.hits(t or b"") for t in texts) if small else joined(texts, piece):
                row = words, sum(b - a for a, b, *_ in hits), sorted(names), [dict(zip(("word", "end_word", "start", "end"), h)) for h in hits]
                for column, value in zip(columns, row):
                    column.append(value)
            return columns

        return run

    found = map_texts(docs, make, fields, text, drop_text)
    return found if small else found.drop("_row", "_found", "_items")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether a twentieth of a text's words or more come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
