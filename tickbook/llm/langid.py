"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that followed them.
A byte is coded in its longest context that has seen it; each shorter step costs an escape.
With the counts frozen, a byte's code length depends only on itself and the two before it,
so every tree is laid out as a table and a text's exact code length is a sum of look-ups.
The language with the shortest code wins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.textmap import flat_map_texts, map_texts

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BLOCK = 1 << 18


def _symbols() -> np.ndarray:
    """The symbol of each byte: letters without case, all digits as one, the bytes of longer
    characters each its own, and one for everything else."""
    table = np.zeros(256, np.int64)
    table[[32, *range(9, 14)]] = 1
    table[48:58] = 2
    table[65:91] = table[97:123] = np.arange(3, 29)
    table[0x80:0xC0] = np.arange(29, 93)
    table[0xC2:0xF5] = np.arange(93, 144)
    return table


SYMBOLS = _symbols()
SIZE = int(SYMBOLS.max()) + 1


def trigrams(text: bytes) -> np.ndarray:
    """For each byte, the number of the symbols of the two bytes before it and its own."""
    s = np.ones(len(text) + 2, np.int64)
    s[2:] = SYMBOLS[np.frombuffer(text, np.uint8)]
    return (s[:-2] * SIZE + s[1:-1]) * SIZE + s[2:]


def code_lengths(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits for every symbol after every two symbols, from the counts of seen trigrams.

    In a context seen n times with t different symbols, a seen symbol has its count out of
    n + t, and an escape to the next shorter context t out of n + t. A context never seen
    passes on without a cost; after the shortest all symbols are equally likely.
    """
    third = np.zeros(SIZE ** 3)
    third[grams] = counts
    third = third.reshape(SIZE, SIZE, SIZE)
    chance = np.full(SIZE, 1 / SIZE)
    for table in (third.sum((0, 1)), third.sum(0), third):
        n, t = table.sum(-1, keepdims=True), (table > 0).sum(-1, keepdims=True)
        chance = np.where(table > 0, table, np.where(n > 0, t, 1) * chance) / np.where(n > 0, n + t, 1)
    return -np.log2(chance).astype(np.float32).reshape(-1)


@dataclass
class LanguageModel:
    """Per language the seen trigrams and their counts."""

    languages: list[str]
    grams: list[np.ndarray]
    counts: list[np.ndarray]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def fit(docs: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Counts contexts over all texts of each language; null languages are left out.

    The model takes up to 12 MB per language in every Python process.
    """
    given = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).where("language is not null and text is not null")

    def count(pieces):
        sums: dict[str, np.ndarray] = {}

        def rows(name):
            found = np.flatnonzero(sums[name])
            return [[name] * len(found), found, sums.pop(name)[found]]

        for texts, piece in pieces:
            groups: dict[str, list[bytes]] = {}
            for t, name in zip(texts, piece.column("language").to_pylist()):
                groups.setdefault(name, []).append(t)
            for name, members in groups.items():
                if name not in sums:
                    if len(sums) >= 8:
                        yield rows(next(iter(sums)))
                    sums[name] = np.zeros(SIZE ** 3, np.int64)
                sums[name] += np.bincount(np.concatenate([trigrams(t) for t in members]), minlength=SIZE ** 3)
        for name in list(sums):
            yield rows(name)

    table = flat_map_texts(given, count, "language string, gram int, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    parts = [(name, part.sort_values("gram")) for name, part in table.groupby("language", sort=True)]
    return LanguageModel([n for n, _ in parts], [p.gram.to_numpy() for _, p in parts], [p.n.to_numpy() for _, p in parts])


_tables: dict[str, np.ndarray] = {}


def _table(model: LanguageModel) -> np.ndarray:
    if model.key not in _tables:
        _tables.clear()
        _tables[model.key] = np.column_stack([code_lengths(g, n) for g, n in zip(model.grams, model.counts)])
    return _tables[model.key]


def total_bits(text: bytes, table: np.ndarray) -> np.ndarray:
    """The code length of a whole text in each language."""
    grams, total = trigrams(text), np.zeros(table.shape[1])
    for i in range(0, len(grams), BLOCK):
        total += table.take(grams[i:i + BLOCK], axis=0).sum(axis=0, dtype=np.float64)
    return total


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1, the winner's share) for every whole text.

    Texts that are null or hold no letter get 'und' with score 0, as do all texts if the
    model has no language. Columns of these names are replaced. Of equal languages the first
    by name wins.
    """

    def make():
        table = _table(model) if model.languages else None

        def one(text):
            if table is None or not text or not LETTER.search(text.decode("utf-8", errors="replace")):
                return UNKNOWN, 0.0
            bits = total_bits(text, table)
            best = int(bits.argmin())
            return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

        return lambda texts, _: list(zip(*map(one, texts)))

    return map_texts(docs, make, "lang_pred string, score double", text, drop_text)
