"""Fingerprints against the shingle sets they stand for."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickbook.llm import fingerprints


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    out = []
    for size in (3, 8, 30, 120, 500, 4000):
        for share in (0.0, 0.3, 0.7, 0.9, 1.0):
            for _ in range(20 if size < 4000 else 3):
                a = [word() for _ in range(size)]
                out.append((" ".join(a), " ".join(a[:int(size * share)] + [word() for _ in range(size - int(size * share))])))
    return out


def test_likeness_is_close_to_the_similarity_of_the_sets(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id long, text string, other string")
    both = fingerprints.fingerprint(fingerprints.fingerprint(rows), "other", "second")
    got = {r.id: r.near for r in both.select("id", fingerprints.likeness("fingerprint", "second").alias("near")).collect()}
    true = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs]
    errors = np.array([got[i] - t for i, t in enumerate(true)])
    assert all(got[i] == 1 for i, t in enumerate(true) if t == 1)
    assert np.abs(errors).max() < 0.25 and np.sqrt((errors ** 2).mean()) < 0.05 and abs(errors.mean()) < 0.02


def test_odd_texts_and_columns(spark):
    texts = [None, "", " \n\t", "One", "one ", "ONE", "ä ö ü\x0bß", "x " * 50_000, "a b c d e f", "A  b\nc d e f"]
    rows = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "id int, text string, words string, Fingerprint int")
    got = fingerprints.fingerprint(rows)
    assert got.columns == ["id", "text", "words", "fingerprint"]
    found = {r.id: (r.words, r.digits) for r in got.select("id", "words", fingerprints.as_text("fingerprint").alias("digits")).collect()}
    assert {w for w, _ in found.values()} == {"kept"} and {len(d) for _, d in found.values()} == {256}
    same = lambda *ids: len({found[i][1] for i in ids}) == 1
    assert same(0, 1, 2) and same(3, 4, 5) and same(8, 9) and len({d for _, d in found.values()}) == 5
    assert fingerprints.fingerprint(rows.where("false")).collect() == []


def test_only_built_in_expressions(spark):
    plan = fingerprints.fingerprint(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_a_fixed_fingerprint_stays(spark):
    rows = spark.createDataFrame([("to be or not to be that is the question",)], "text string")
    twice = [fingerprints.fingerprint(rows.repartition(n)).select(fingerprints.as_text("fingerprint")).first()[0] for n in (1, 3)]
    assert twice[0] == twice[1]
