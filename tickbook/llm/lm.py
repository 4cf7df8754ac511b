"""Scores texts with a class-based bigram model.

Word types fall into classes by exchange clustering: each word moves to the class where the
class bigrams become likeliest. The most frequent words are clustered on the driver, from a
matrix of fixed size. Then Spark counts the classes around every other word of the training
texts and moves each to its best class. A word's probability is that of its
class after the class before, times that of the word within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.links import stored
from tickbook.llm.textmap import flat_map_texts
from tickbook.llm.wordhash import word_bounds, word_hashes

TYPES = 1024
"""Type 0 is the end of a text, then come the most frequent words; the last is any other word."""
CLASSES = 64
RARE = CLASSES
"""Stands for the class of a word before or after that isn't among the frequent ones."""
SIDES = CLASSES + 1
FREQUENT = 1 << 18
"""At most so many words' counts and classes go to every task (4 MB); those of all others are joined."""

N_TOKENS, N_KNOWN, COUNT_LOGS, CLASS_LOGS = range(4)
TAIL = 9


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of all texts, ASCII capitals as small letters, and each text's number of words."""
    whole = b"\n".join(text or b"" for text in texts)
    starts, ends = word_bounds(whole)
    last = np.cumsum([len(text or b"") + 1 for text in texts])
    return word_hashes(whole, starts, ends, lower=True), np.diff(np.searchsorted(starts, last), prepend=0)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word, named by its hash, stands in the texts."""

    def count(given):
        for texts, _ in given:
            words, n = np.unique(tokens(texts)[0], return_counts=True)
            yield [words.view(np.int64), n]

    return flat_map_texts(docs.select(text), count, "word long, n long", text).groupBy("word").agg(F.sum("n").alias("n"))


def look_up(hashes: np.ndarray, words: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    """The value of each token, given those of some words in order of their hashes."""
    if not len(words):
        return np.full(len(hashes), other)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, values[at], other)


def with_ends(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Values of texts' words with a 0 after each text."""
    return np.insert(values, np.cumsum(sizes), 0)


def count_bigrams(docs: DataFrame, words: np.ndarray, values: np.ndarray, size: int, text: str = "text") -> np.ndarray:
    """How often each value follows each other; a text starts after an end, which is 0.

    Words that aren't given have the last of the ``size`` values.
    """

    def count(given):
        sums = np.zeros(size * size, np.int64)
        for texts, _ in given:
            hashes, sizes = tokens(texts)
            now = with_ends(look_up(hashes, words, values, size - 1), sizes)
            sums += np.bincount(np.concatenate([[0], now[:-1]]) * size + now, minlength=size * size)
        rows = sums.reshape(size, size)
        used = np.flatnonzero(rows.any(axis=1))
        yield [used, [rows[i].astype("<i8").tobytes() for i in used]]

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<i8") for x in table.column("after").to_pylist())
        return pa.table({"type": table.column("type")[:1], "after": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((size, size), np.int64)
    for row in flat_map_texts(docs.select(text), count, "type int, after binary", text).groupBy("type").applyInArrow(add, "type int, after binary").collect():
        out[row.type] = np.frombuffer(row.after, "<i8")
    return out


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """The class of each type. The end of a text stays alone in class 0.

    Types start in classes by frequency. One after another leaves its class and joins the one
    that makes the class bigrams likeliest; the search ends when a round moves none.
    """
    weight = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1)), 0.0)
    size, total = len(bigrams), bigrams.sum(axis=0) + bigrams.sum(axis=1)
    order = [i for i in np.argsort(-total, kind="stable").tolist() if i and total[i]]
    of = np.full(size, 1)
    of[0] = 0
    for rank, i in enumerate(order):
        of[i] = 1 + rank % (classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # type by class of the neighbour
    pair = member.T @ after
    for _ in range(rounds):
        moved = 0
        for i in order:
            old, own = of[i], bigrams[i, i]
            right, left = after[i].copy(), before[i].copy()
            right[old] -= own
            left[old] -= own
            pair[old] -= right
            pair[:, old] -= left
            pair[old, old] -= own
            now = weight(pair)
            gain = (weight(pair + right) - now).sum(axis=1) + (weight(pair + left[:, None]) - now).sum(axis=0)
            inner = np.diagonal(pair)
            gain += (weight(inner + right + left + own) - weight(inner + right) - weight(inner + left) + weight(inner))
            rows, columns = pair.sum(axis=1), pair.sum(axis=0)
            gain -= weight(rows + left + right.sum() + own) - weight(rows + left)
            gain -= weight(columns + right + left.sum() + own) - weight(columns + right)
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            pair[new] += right
            pair[:, new] += left
            pair[new, new] += own
            if new != old:
                of[i], moved = new, moved + 1
                for table, column in ((after, bigrams[:, i]), (before, bigrams[i])):
                    table[:, old] -= column
                    table[:, new] += column
        if not moved:
            break
    return of


def count_contexts(docs: DataFrame, words: np.ndarray, classes: np.ndarray, text: str = "text") -> DataFrame:
    """(word, around, count): how often each word stands between two classes.

    ``classes`` are those of ``words``, in order of their hashes; these words are left out.
    ``around`` is the class before times SIDES, plus the class after.
    """

    def count(given):
        for texts, _ in given:
            hashes, sizes = tokens(texts)
            now = with_ends(look_up(hashes, words, classes, RARE), sizes)
            around = np.concatenate([[0], now[:-1]]) * SIDES + np.append(now[1:], 0)
            asked = now == RARE
            yield [with_ends(hashes, sizes)[asked].view(np.int64), around[asked]]

    return flat_map_texts(docs.select(text), count, "word long, around int", text).groupBy("word", "around").count()


def best_classes(contexts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """(word, n, class): the class in which each word makes its contexts likeliest.

    ``pairs`` says how often each class follows each other, RARE included.
    """
    smooth = pairs + 0.5
    size_after, size_before = smooth[:, :CLASSES].sum(axis=0), smooth[:CLASSES].sum(axis=1)
    before = np.log(smooth[:, :CLASSES]) - np.log(size_after)
    after = (np.log(smooth[:CLASSES]) - np.log(size_before)[:, None]).T

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                lists = part.column(1)
                around, n = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                left, right = (np.bincount(row * SIDES + side, n, part.num_rows * SIDES).reshape(-1, SIDES) for side in np.divmod(around, SIDES))
                score = left @ before + right @ after
                score[:, 0] = -np.inf  # the class of ends
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(left.sum(axis=1).astype(np.int64)), pa.array(score.argmax(axis=1).astype(np.int32))],
                                                 names=["word", "n", "class"])

    return contexts.groupBy("word").agg(F.collect_list(F.struct("around", "count")).alias("contexts")).mapInArrow(choose, "word long, n long, class int")


@dataclass
class ClassModel:
    """Counts that score a text; ``words`` holds the count and class of every training word."""

    words: DataFrame
    train_tokens: int
    distinct: int
    texts: int
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray]
    gains: np.ndarray
    """Log10 chance of a class after another, over the size of the class. The last column is
    for words that training lacks: each class keeps room for one."""


def fit(docs: DataFrame, text: str = "text") -> ClassModel:
    """Learns from all texts of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    counts = stored(count_words(docs, text), "word-counts")
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    texts = docs.count()
    top = sorted(((np.uint64(r.word % (1 << 64)), r.word, r.n) for r in counts.orderBy(F.desc("n"), "word").limit(TYPES - 2).collect()))
    settled = np.array([x[0] for x in top], np.uint64)
    bigrams = count_bigrams(docs, settled, np.arange(1, len(top) + 1), TYPES, text)
    start = exchange(bigrams)[1:len(top) + 1]
    known = np.zeros((TYPES, SIDES))
    known[np.arange(TYPES), np.concatenate([[0], start, np.full(TYPES - 1 - len(top), RARE)])] = 1
    pairs = known.T @ bigrams @ known
    fixed = spark.createDataFrame([(w, n, int(c)) for (_, w, n), c in zip(top, start)], "word long, n long, class int")
    contexts = count_contexts(docs, settled, start, text)
    words = stored(best_classes(contexts, pairs).union(fixed), "word-classes")
    frequent = frequent_words(words)
    follows = count_classes(docs, words, frequent, text)
    kinds = np.zeros(CLASSES)
    kinds[0] = 1
    for row in words.groupBy("class").count().collect():
        kinds[row["class"]] = row["count"]
    chance = (follows + 1) / (follows.sum(axis=1, keepdims=True) + CLASSES) / (follows.sum(axis=0) + kinds + 1)
    gains = np.log10(np.column_stack([chance, chance.sum(axis=1)]))
    return ClassModel(words, (total or 0) + texts, distinct + (texts > 0), texts, frequent, gains)


def count_classes(docs: DataFrame, words: DataFrame, frequent: tuple[np.ndarray, ...], text: str = "text") -> np.ndarray:
    """How often each class follows each other. Before a word, all but the frequent ones count as RARE."""

    def count(given):
        sums = np.zeros(SIDES * SIDES, np.int64)
        for texts, _ in given:
            hashes, sizes = tokens(texts)
            now = with_ends(look_up(hashes, frequent[0], frequent[2], RARE), sizes)
            before, rare = np.concatenate([[0], now[:-1]]), now == RARE
            sums += np.bincount((before * SIDES + now)[~rare], minlength=len(sums))
            yield [with_ends(hashes, sizes)[rare].view(np.int64), before[rare], np.full(rare.sum(), RARE), np.ones(rare.sum(), np.int64)]
        pairs = np.flatnonzero(sums)
        yield [pairs, *np.divmod(pairs, SIDES), sums[pairs]]

    out = np.zeros((SIDES, CLASSES), np.int64)
    rows = flat_map_texts(docs.select(text), count, "word long, before int, now int, times long", text).join(words, "word", "left")
    own = F.when(F.col("now") == RARE, F.col("class")).otherwise(F.col("now"))
    for row in rows.groupBy("before", own.alias("after")).agg(F.sum("times").alias("times")).collect():
        out[row.before, row.after] = row.times
    return out


def frequent_words(words: DataFrame, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes, counts and classes of all words above the lowest count that leaves ``most`` or fewer."""
    level = F.floor(F.log2("n") * 64)
    least, held = 1 << 30, 0
    for row in sorted(words.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        held += row["count"]
        if held > (FREQUENT if most is None else most):
            break
        least = row.level
    top = words.where(level >= least).select("word", "n", "class").toPandas()
    hashes = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top.n.to_numpy(np.int64)[order], top["class"].to_numpy(np.int64)[order]


def score_texts(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts: (key, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are the words and one end per text. base_score takes every token by itself, with
    one added to every count; score is that of the class model. A null text is an end only.
    ``key`` must be unique.
    """
    words, counts, classes = model.frequent
    shared = docs.sparkSession.sparkContext.broadcast((words, np.log10(counts + 1.0), classes))
    gains, texts = model.gains, model.texts

    def score(given):
        words, count_logs, of = shared.value
        places = np.arange(len(words))
        for batch, piece in given:
            hashes, sizes = tokens(batch)
            at = look_up(hashes, words, places, -1)
            found = at >= 0
            classes, logs = np.full(len(hashes), RARE), np.zeros(len(hashes))
            classes[found], logs[found] = of[at[found]], count_logs[at[found]]
            now = with_ends(classes, sizes)
            before, rare = np.concatenate([[0], now[:-1]]), now == RARE
            first = np.cumsum(sizes + 1) - sizes - 1
            total = lambda values: np.add.reduceat(values, first)
            sums = (sizes + 1, total(with_ends(found, sizes).astype(np.int64)) + (texts > 0), total(with_ends(logs, sizes)) + np.log10(texts + 1),
                    total(np.where(rare, 0.0, gains[before, now])))
            keys = piece.column("key")
            spread = np.tile(keys.fill_null(0).to_numpy(), 4)
            keys = np.array(keys.to_pylist(), object) if keys.null_count else keys.to_numpy()
            tail = np.repeat(keys, sizes + 1)[rare]
            yield [np.concatenate([np.tile(keys, 4), tail]), np.concatenate([np.repeat(np.arange(4), len(keys)), np.full(len(tail), TAIL)]),
                   np.concatenate([spread, with_ends(hashes, sizes)[rare].view(np.int64)]),
                   np.concatenate([np.zeros(4 * len(keys), np.int64), before[rare]]), np.concatenate([*sums, np.zeros(len(tail))])]

    rows = flat_map_texts(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), score,
                          "key long, kind byte, word long, before int, value double")
    seen = rows.join(model.words, "word", "left")
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0))
    tail = F.col("kind") == TAIL
    gain = F.get(F.lit(gains.reshape(-1)), F.col("before") * SIDES + F.coalesce("class", F.lit(RARE)))
    sums = seen.groupBy("key").agg(
        part(N_TOKENS).alias("tokens"), part(N_KNOWN).alias("known"), part(COUNT_LOGS).alias("logs"),
        (part(CLASS_LOGS) + F.sum(F.when(tail, gain).otherwise(0.0))).alias("classes"),
        F.sum(F.when(tail & F.col("n").isNotNull(), 1).otherwise(0)).alias("more"),
        F.sum(F.when(tail & F.col("n").isNotNull(), F.log10(F.col("n") + 1.0)).otherwise(0.0)).alias("more_logs"))
    logs = F.col("logs") + F.col("more_logs")
    return sums.select(
        F.col("key").alias(key), F.col("tokens").cast("long").alias("n_tokens"), (F.col("known").cast("long") + F.col("more")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("tokens") * float(np.log10(model.train_tokens + model.distinct + 1))).alias("base_score"),
        (logs + F.col("classes")).alias("score"))
