"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of words that mark toxic text,
one of ordinary words of the same total size. Each word of a text is a window, compressed
once with either dictionary; how many bytes the toxic one saves is the window's evidence.
A logistic curve, fitted on labelled texts that the dictionaries haven't seen, turns the
strongest windows of a text into its score.
"""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.textmap import flat_map_texts, map_texts

GRAM = 5
LEAST_GRAM, LEAST_WORD, EXCESS = 6, 3, 15
"""A byte 5-gram marks toxic text if it stands in so many distinct word pairs of toxic
texts, and so many times as often there as in ordinary ones; a word needs two such grams."""
SHARED_WORDS, MARKERS = 1500, 400
CACHED_WORDS = 500_000
STRONG = 9
PUNCTUATION = b".,;:!?\"'()[]{}|*#$%&"

#: Each byte becomes three, so that lengths in whole bytes tell how much of a word matched.
WIDE = np.random.Generator(np.random.PCG64(7)).integers(0, 256, (256, 3), dtype=np.uint8)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(None, PUNCTUATION).split()


def _wide(text: bytes) -> bytes:
    return WIDE[np.frombuffer(text, np.uint8)].tobytes()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=17, search_log=5, min_match=6, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_checksum=False,
        write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(_wide(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries and the weights of the logistic curve."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class WindowScorer:
    """Bytes that the toxic dictionary saves on each word, remembered for frequent words."""

    def __init__(self, model: ToxicityModel):
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self.known: dict[bytes, int] = {}

    def saved(self, word: bytes) -> int:
        window = _wide(b" " + word + b" ")
        return len(self.ordinary.compress(window)) - len(self.toxic.compress(window))

    def features(self, text: bytes | None) -> tuple[float, float, float]:
        """The largest saving, the mean of the three largest, and how many are strong."""
        words, known = _words(text), self.known
        for word in set(words).difference(known):
            known[word] = self.saved(word)
        savings = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        if len(known) > CACHED_WORDS:
            known.clear()
        top = np.sort(np.maximum(np.concatenate([savings, [0, 0, 0]]), 0))[-3:]
        return float(top[-1]), float(top.mean()), float(np.log1p((savings >= STRONG).sum()))


_scorers: dict[str, WindowScorer] = {}


def _scorer(model: ToxicityModel) -> WindowScorer:
    """The scorer of a model, kept for later tasks of the same Python process."""
    if model.key not in _scorers:
        _scorers.clear()
        _scorers[model.key] = WindowScorer(model)
    return _scorers[model.key]


def _grams(word: bytes) -> set[bytes]:
    word = b" " + word + b" "
    return {word[i:i + GRAM] for i in range(len(word) - GRAM + 1)}


def make_dictionaries(counts: list[tuple[bytes, int, int]], pairs: tuple[int, int]) -> tuple[bytes, bytes]:
    """Toxic and ordinary contents from (word, toxic pairs, ordinary pairs) and their totals."""
    toxic, ordinary = Counter(), Counter()
    for word, t, o in counts:
        for gram in _grams(word):
            toxic[gram] += t
            ordinary[gram] += o
    ratio = EXCESS * max(1, pairs[0]) / max(1, pairs[1])
    marks = {g for g, n in toxic.items() if n >= LEAST_GRAM and n > ratio * (ordinary[g] + 1)}
    markers = [(t, w) for w, t, o in counts if t >= LEAST_WORD and t > ratio * o and len(_grams(w) & marks) >= 2]
    markers = [w for _, w in sorted(markers)[-MARKERS:]]
    common = [w for _, w in sorted(((o, w) for w, t, o in counts if w not in set(markers)), reverse=True)[:SHARED_WORDS + MARKERS]]
    shared, own = b"  ".join(common[:SHARED_WORDS][::-1]), b"  " + b"  ".join(markers) + b" "
    filler = (b"  " + b"  ".join(common[SHARED_WORDS:] or [b" "]) + b" ").ljust(len(own))[:len(own)]
    return shared + own, shared + filler


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights (first the constant) of a logistic curve, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 2500) -> ToxicityModel:
    """Learns from ``labels`` (key, toxic 0 or 1) and the texts of ``docs``.

    At most ``sample`` toxic and twice as many ordinary labelled texts are used, chosen by a
    hash of their keys. Rows with other labels are ignored; without any toxic text the model
    scores every text low.
    """
    known = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    order = F.xxhash64(F.lit(11), "key")
    picked = known.where("toxic = 1").orderBy(order, "key").limit(sample).unionByName(
        known.where("toxic = 0").orderBy(order, "key").limit(2 * sample))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
    half = F.pmod(F.xxhash64(F.lit(12), "key"), F.lit(2))

    def word_pairs(given):
        for rows, piece in given:
            found: set[tuple[int, int, bytes]] = set()
            for t, toxic in zip(rows, piece.column("toxic").to_pylist()):
                words = _words(t)
                found.update((toxic, hash_of(a), b) for a, b in zip([b"", *words], words))
            yield [[x[i] for x in found] for i in range(3)]

    pairs = flat_map_texts(texts.where(half == 0).select("toxic", "text"), word_pairs, "toxic int, before long, word binary").distinct()
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    total = counts.agg(F.sum("t"), F.sum("o")).first()
    rows = [(bytes(r.word), r.t, r.o) for r in counts.where("t >= 3 or o >= 3").collect()]
    model = ToxicityModel(*make_dictionaries(sorted(rows), (total[0] or 0, total[1] or 0)))
    if not total[0]:
        return model
    seen = map_texts(texts.where(half == 1).select("toxic", "text"), lambda: _features(model), "a double, b double, c double", drop_text=True).collect()
    if {r.toxic for r in seen} == {0, 1}:
        model.weights = fit_logistic(np.array([[r.a, r.b, r.c] for r in seen]), np.array([float(r.toxic) for r in seen]))
    else:
        model.weights = (-5.0, 0.5, 0.0, 0.0)
    return model


def hash_of(word: bytes) -> int:
    """A 64-bit number of a word that is the same in every process."""
    import xxhash

    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _features(model: ToxicityModel):
    scorer = _scorer(model)

    def run(texts, _):
        return list(zip(*map(scorer.features, texts)))

    return run


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", drop_text: bool = False, column: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that each whole text is toxic, in ``column``.

    A column of that name is replaced. Null and empty texts hold no evidence and score low.
    """

    def make():
        features = _features(model)

        def run(texts, piece):
            x = np.array(features(texts, piece)).T
            return [1 / (1 + np.exp(-np.clip(model.weights[0] + x @ np.array(model.weights[1:]), -30, 30)))]

        return run

    return map_texts(docs, make, f"`{column}` double", text, drop_text)


def is_toxic(score: Column) -> Column:
    """Whether a score calls for rejecting the text."""
    return score >= 0.5
