"""Byte-pair encoding and decoding by speculation and verification.

Greedy longest match proposes the tokens of each distinct word. A proposal is the true
encoding if and only if no adjacent pair of its tokens would have merged across their
border, which is checked for all pairs of many words at once. Only the words that fail go
through exact merging.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickbook.llm.textmap import map_texts

SETTLED = [*range(0x558), *range(0x2010, 0x205F), *range(0x20A0, 0x20C0)]
"""Characters whose class is the same in all recent Unicode versions. Texts with any other
character are cut into words by the tokenizers library itself."""


def _members(kind: str) -> str:
    """The settled characters of a class, as they stand within a pattern's brackets."""
    return "".join(re.escape(chr(c)) for c in SETTLED if regex.match(kind, chr(c)))


LETTER, DIGIT, SPACE = map(_members, (r"\p{L}", r"\p{N}", r"\s"))
SPLIT = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
UNSETTLED = re.compile("[^" + "".join(re.escape(chr(c)) for c in SETTLED) + "]")

NEVER = 1 << 62
CACHED_WORDS = 400_000
LONG_WORD = 64
GROUP_WORDS = 400_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes whole texts with the vocabulary of a byte-level tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        characters, vocab = _byte_characters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(characters[c] for c in token)
        self.ids = {t: i for i, t in enumerate(self.tokens) if t}
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.reach: dict[bytes, int] = {}  # the longest token that starts with these two bytes
        for token in self.ids:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        self.by_byte = [self.ids[bytes([b])] for b in range(256)]
        size = len(self.tokens)
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], int] = {}  # rank << 32 | merged token
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.merges[pair] = rank << 32 | whole
            if self.made[whole] < 0:
                self.made[whole], (self.left[whole], self.right[whole]) = rank, pair
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], np.array(list(self.merges.values()), np.int64)[order] >> 32
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_file(tokenizer_file)
        self.words: dict[str, bytes] = {}

    def _propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        out, i, n, ids, reach = [], 0, len(word), self.ids, self.reach
        while i < n:
            j = min(n, i + reach.get(word[i:i + 2], 1))
            while (token := ids.get(word[i:j])) is None:
                j -= 1
            out.append(token)
            i = j
        return out

    def _merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.key_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the tokens a[i], b[i] stay apart when their joined bytes are encoded.

        Steps back in time along a's right edge and b's left edge. ``a_ends`` and ``b_ends``
        are the ranks at which the present edge parts are merged into larger ones; a merge
        across the border wins if it comes before both (of equal ranks the left one).
        """
        fine, active = np.ones(len(a), bool), np.arange(len(a))
        a_ends, b_ends = np.full(len(a), NEVER - 1), np.full(len(a), NEVER - 1)
        while len(active):
            rank = self._merge_ranks(a, b)
            crossed = (rank < a_ends) & (rank <= b_ends)
            fine[active[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            active, a, b, a_ends, b_ends, made_a, made_b = (x[go] for x in (active, a, b, a_ends, b_ends, made_a, made_b))
            step_a = made_a > made_b
            a, a_ends = np.where(step_a, self.right[a], a), np.where(step_a, made_a, a_ends)
            b, b_ends = np.where(step_a, b, self.left[b]), np.where(step_a, b_ends, made_b)
        return fine

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the lowest rank first, leftmost among equals."""
        parts, merges = [self.by_byte[b] for b in word], self.merges
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        found = [merges.get(p, NEVER) for p in zip(parts, parts[1:])]
        while found and (best := min(found)) != NEVER:
            i = found.index(best)
            parts[i:i + 2] = [best & 0xFFFFFFFF]
            del found[i]
            if i:
                found[i - 1] = merges.get((parts[i - 1], parts[i]), NEVER)
            if i < len(found):
                found[i] = merges.get((parts[i], parts[i + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue, whose time grows little faster than the word."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = [(found, i, *p) for i, p in enumerate(zip(parts, parts[1:])) if (found := self.merges.get(p))]
        heapq.heapify(queue)
        while queue:
            found, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = found & 0xFFFFFFFF, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (found := self.merges.get((parts[x], parts[y]))):
                    heapq.heappush(queue, (found, x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, packed as little-endian unsigned 32-bit integers."""
        words = list(words)
        if not words:
            return {}
        raw = [w.encode() for w in words]
        proposed = [self._propose(w) for w in raw]
        counts = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        failed = np.unique(owner[inner[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]]])
        for i in failed.tolist():
            proposed[i] = self.merge(raw[i])
        return {w: np.array(p, "<u4").tobytes() for w, p in zip(words, proposed)}

    def _split(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def _cover(self, words: set[str]) -> None:
        new = words.difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = words
        self.words |= self.encode_words(new)

    def _parts(self, text: str) -> list[tuple[bytes, list[str]]]:
        """Stretches between special tokens: the special token before each, and its words."""
        if not any(s in text for s in self.special):
            return [(b"", self._split(text))]
        parts = ["", *self.split_special.split(text)]
        return [(np.array([self.special[s]], "<u4").tobytes() if s else b"", self._split(t)) for s, t in zip(parts[::2], parts[1::2])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        out, i = [], 0
        while i < len(texts):
            group, words = [], 0
            while i < len(texts) and words < GROUP_WORDS:
                group.append(self._parts(texts[i]))
                words += sum(len(w) for _, w in group[-1])
                i += 1
            distinct = set().union(*(w for parts in group for _, w in parts))
            self._cover(distinct)
            known = self.words
            out += [b"".join([x for special, w in parts for x in (special, *[known[v] for v in w])]) for parts in group]
            for word in [w for w in distinct if len(w) > LONG_WORD]:
                del known[word]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", errors="replace")


_codecs: dict[str, BytePairCodec] = {}


def codec(tokenizer_file: str) -> BytePairCodec:
    """The codec of a file, loaded once in each Python process."""
    if tokenizer_file not in _codecs:
        _codecs[tokenizer_file] = BytePairCodec(tokenizer_file)
    return _codecs[tokenizer_file]


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the token ids of every whole text and the text decoded from them.

    Adds n_tokens (long), token_ids (binary, little-endian unsigned 32-bit integers) and
    decoded (string); columns of these names are replaced. A null text counts as empty: no
    tokens and an empty decoded text. ``tokenizer_file`` must be readable on every executor.
    """

    def make():
        model = codec(tokenizer_file)

        def run(texts, _):
            ids = model.encode([(t or b"").decode("utf-8", errors="replace") for t in texts])
            return [[len(i) // 4 for i in ids], ids, [model.decode(i) for i in ids]]

        return run

    return map_texts(docs, make, "n_tokens long, token_ids binary, decoded string", text, drop_text)
