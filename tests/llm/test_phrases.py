"""Collocations against a plain count, and counting quotient filters against what they were given."""

from __future__ import annotations

import os
import random

import numpy as np
import plain
import pyarrow.parquet as pq
import pytest

from tickbook.llm import phrases, queries, quotient


def found(df) -> dict:
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


@pytest.mark.parametrize("bits", [3, 11, 17, 24, 32])
@pytest.mark.parametrize("size", [2, 3, 4])
def test_filters_give_back_every_phrase_and_count(size, bits):
    r = np.random.default_rng(bits * size)
    ids = r.integers(0, 1 << bits, 4000) * (r.random(4000) < 0.9)
    ids[:1500] = np.tile(ids[1500:1505], 300)
    width = quotient.layout(size, bits)[1]
    expected = {}
    for i in range(len(ids) - size + 1):
        phrase = tuple(ids[i:i + size].tolist())
        if all(phrase):
            expected[phrase] = expected.get(phrase, 0) + 1
    for shard_bits in (0, 2):
        spread, second, counts = quotient.counted(*quotient.packed(ids, size, bits))
        names, starts = quotient.shards(spread, width, shard_bits)
        got = {}
        for shard, i, j in zip(names.tolist(), starts, starts[1:]):
            part = quotient.write(spread[i:j], None if second is None else second[i:j], counts[i:j], width - shard_bits)
            first, other, sums = quotient.read(shard, *part, width - shard_bits)
            got.update(zip(map(tuple, quotient.unpacked(first, other, size, bits).tolist()), sums.tolist()))
        assert got == expected


def test_phrases_of_odd_texts(spark, monkeypatch):
    r = random.Random(3)
    words = ["New", "york", "Łódź", "a", "b\x0bc", "tab\tbed", "x\x1cy", "the", "of", "漢字", "ﬁ", "\x00"]
    rows = [(" ".join(r.choice(words) + r.choice(["", "", "", ".", ", ", "\n"]) for _ in range(60)), r.choice(["en", "en", None, "und"])) for _ in range(60)]
    rows += [(None, "en"), ("", None), (" .,\n", "xx"), ("new york " * 3000, "en"), *[("The end of the line", "de")] * 7]
    docs = spark.createDataFrame([(*row, 1, "b") for row in rows], "text string, lang string, A int, word string").repartition(5)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(phrases, "SHARD_PHRASES", 500)
    for limit in (5, 1000):
        assert found(phrases.mine_phrases(docs, 4, limit)) == plain.phrases(rows, 4, limit)


def test_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([(None, None), ("one", "en")], "text string, lang string")).collect() == []


def test_phrases_of_a_stored_corpus(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["text", "lang"]).to_pylist()
    assert found(queries.collocations(spark, sf001)) == plain.phrases([(r["text"], r["lang"]) for r in rows], 30, 2000)
