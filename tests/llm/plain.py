"""Plain-Python statements of what the corpus operators return, for small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASSIGN = re.compile(
    "([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def remainder(key: int, modulus: int) -> int:
    return zlib.crc32(str(key).encode()) % modulus


def groups(keys, links) -> dict:
    """The smallest key that each key is connected with."""
    parent = {k: k for k in keys}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {k: root(k) for k in keys}


def similar_vectors(rows: list[tuple]) -> dict:
    """rows: (key, vector, label) -> key: (links, component)."""
    good = [(k, np.array(v, float), y) for k, v, y in rows
            if y is not None and v is not None and len(v) and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    links = []
    for i, (a, u, x) in enumerate(good):
        for b, v, y in good[i + 1:]:
            if x == y and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93:
                links.append((a, b))
    count = Counter(k for pair in links for k in pair)
    group = groups([k for k, *_ in rows], links)
    return {k: (count[k], group[k]) for k, *_ in rows}


def near_duplicates(docs: list[tuple]) -> dict:
    """docs: (key, text) -> key: (shingles, component)."""
    sets, holders = {}, defaultdict(set)
    for key, text in docs:
        words = SPACED.findall(lower(text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for s in sets[key]:
            holders[s].add(key)
    links, seen = [], set()
    for key, own in sets.items():
        for other, both in Counter(o for s in own for o in holders[s] if o > key).items():
            if 100 * both >= 75 * (len(own) + len(sets[other]) - both):
                links.append((key, other))
    group = groups(sets, links)
    return {k: (len(sets[k]), group[k]) for k in sets}


def repeated_passages(docs: list[tuple], size: int = 20) -> dict:
    """docs: (key, text) -> key: (words, removed, kept text)."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        words = SPACED.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        out[key] = (len(words), len(words) - len(kept), " ".join(kept))
    return out


def benchmark_hits(docs: list[tuple], items: list[tuple]) -> dict:
    """docs: (key, text), items: (id, text) -> key: (words, hit, sorted items)."""
    windows = defaultdict(set)
    for name, text in items:
        words = ALNUM.findall(lower(text or ""))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(name))
    sizes, out = {len(w) for w in windows}, {}
    for key, text in docs:
        words, hit, names = ALNUM.findall(lower(text or "")), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        out[key] = (len(words), len(hit), sorted(names))
    return out


def plain_secrets(text: str | None) -> str:
    """Plain secrets as kind:start:end, joined with commas."""
    text, found = text or "", []
    found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def unigram_scores(docs: list[tuple]) -> dict:
    """docs: (key, text) -> key: (tokens, known, training tokens, score)."""
    words = {key: [*SPACED.findall(lower(text or "")), None] for key, text in docs}
    counts = Counter(w for key, own in words.items() if remainder(key, 7) != 2 for w in own)
    total = sum(counts.values())
    return {key: (len(own), sum(counts[w] > 0 for w in own), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
            for key, own in words.items()}


def conversation(turns: list[tuple]) -> tuple:
    """(role, text) in order -> (turns, digest of all, trained characters, their digest)."""
    turns = [(r or "", t or "") for r, t in turns]
    trained = "".join(t for r, t in turns if r == "assistant")
    return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained)


def phrases(docs: list[tuple], least: int, limit: int) -> dict:
    """(lang, rank) -> phrase, a, l, r, n, score of rows (text, lang)."""
    out = {}
    for lang in {row[1] or "und" for row in docs}:
        n, f = 0, Counter()
        for text, own in docs:
            if text and (own or "und") == lang:
                for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
                    found = re.findall("[^\x20\x09]+", piece)
                    n += len(found)
                    f.update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in frequent.items():
            for q in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inner[q] = max(inner[q], a)
        rows = []
        for p, a in frequent.items():
            if 100 * inner[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:limit], 1):
            out[lang, rank] = phrase.decode(), -a, l, r, n, -score
    return out


def hard_negatives(rows: list[tuple], anchors: set, wanted: int = 5) -> set[tuple]:
    """(anchor, positive, rank, negative, positive score, negative score) of rows (id, vector, label)."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in usable:
        if i in anchors:
            found = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i and len(w) == len(v))
            for score, j, _ in [f for f in found if f[2] == label][:wanted]:
                hard = [f for f in found if f[2] != label and 80 * -score <= 100 * -f[0] <= 100 * -score][:wanted]
                out |= {(i, j, rank, k, -score, -other) for rank, (other, k, _) in enumerate(hard, 1)}
    return out


def class_scores(texts: list[tuple], training: list[tuple], classes: dict[str, int], frequent: set[str], n_classes: int) -> dict[int, float]:
    """Log10 chance of each text: the class after the one before, then the word within its class."""
    split = lambda text: SPACED.findall(lower(text or ""))
    before = lambda word: "end" if word is None else classes[word] if word in frequent else "rare"
    of = classes | {None: 0}
    counts, follows, size = Counter(), Counter(), Counter()
    for _, text in training:
        last = None
        for word in [*split(text), None]:
            counts[word] += 1
            follows[before(last), of[word]] += 1
            size[of[word]] += 1
            last = word
    after = Counter()
    for (first, _), n in follows.items():
        after[first] += n
    kinds = Counter(of[w] for w in counts)
    chance = lambda first, c: (follows[first, c] + 1) / (after[first] + n_classes) / (size[c] + kinds[c] + 1)
    scores = {}
    for key, text in texts:
        last, scores[key] = None, 0.0
        for word in [*split(text), None]:
            first = before(last)
            share = (counts[word] + 1) * chance(first, of[word]) if word in counts else sum(chance(first, c) for c in range(n_classes))
            scores[key] += math.log10(share)
            last = word
    return scores
