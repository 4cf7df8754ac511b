"""Finds secrets in texts, also under nested URL, Unicode, base64 and compressed layers.

Each layer of a text is scanned, then unwrapped in every way that changes it, down to the
innermost layer first. Long compressed contents are read in pieces. Every layer remembers which part of the original text
each of its characters came from, so all spans are in characters of the original text. Only a
layer with the same characters from the same places as an earlier one is left out.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tickbook.llm.textmap import map_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
"""Kinds of secrets: a password or token that is assigned a value of 6 or more characters, an
access key id of 20 or more, and a hexadecimal key of 24 or more digits."""

URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++(?=[=\r\n"'<\\]|\Z))*={0,2}""")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
SEPARATOR = re.compile(r"[/_-]")
SHORTEST = 16
"""Characters of the shortest base64 run that is decoded."""
WIDTHS = (60, 64, 72, 76)
"""Line lengths at which common tools wrap base64."""
READABLE = re.compile(r"[^\x00-\x08\x0e-\x1f\x7f-\x9f]*")
CUT = re.compile(
    r"""(?s).*(?:[^A-Za-z0-9+/_.=%\\&#;:"'\x20\t\r\n-]|[^A-Za-z0-9+/_\r;-]\r?\n|[g-zG-Z]\x20(?=[A-Za-z0-9]))""")
"""Reaches up to the last place of a text where no secret, escape or base64 run can go on."""
STEP, PIECE = 1 << 16, 1 << 22
"""Bytes unpacked from at once, and least size of the pieces in which long contents are read."""


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the plain secrets, leftmost first within each kind."""
    found, small = [], text.encode("utf-8", errors="replace").lower()
    if any(w in small for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if b"akia" in small:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class Layer:
    """A decoded text; ``starts`` and ``ends`` say where each character lies in the original."""

    def __init__(self, text: str, starts: np.ndarray | None = None, ends: np.ndarray | None = None):
        self.text, self._starts, self._ends = text, starts, ends

    @property
    def starts(self) -> np.ndarray:
        if self._starts is None:
            self._starts = np.arange(len(self.text))
        return self._starts

    @property
    def ends(self) -> np.ndarray:
        if self._ends is None:
            self._ends = np.arange(1, len(self.text) + 1)
        return self._ends

    @property
    def key(self) -> bytes:
        """Equal for layers of the same characters from the same places."""
        digest = hashlib.blake2b(self.text.encode("utf-8", errors="surrogatepass"))
        for places in (self.starts, self.ends):
            digest.update(places[:1].tobytes() if places.strides == (0,) else places.tobytes())
        return digest.digest()

    def replaced(self, parts: list[tuple[int, int, str]]) -> Layer:
        """The layer with the given stretches decoded in place."""
        texts, starts, ends, at = [], [], [], 0
        own_starts, own_ends = self.starts, self.ends
        for a, b, new in parts:
            texts += [self.text[at:a], new]
            starts += [own_starts[at:a], np.full(len(new), own_starts[a])]
            ends += [own_ends[at:a], np.full(len(new), own_ends[b - 1])]
            at = b
        return Layer("".join([*texts, self.text[at:]]), np.concatenate([*starts, own_starts[at:]]), np.concatenate([*ends, own_ends[at:]]))

    def inner(self, a: int, b: int, new: str) -> Layer:
        """A text of its own that was packed within a stretch."""
        return Layer(new, np.broadcast_to(self.starts[a], len(new)), np.broadcast_to(self.ends[b - 1], len(new)))


def _url(match: re.Match) -> str:
    return bytes.fromhex(match[0].replace("%", "")).decode(errors="replace")


def _unicode(match: re.Match) -> str | None:
    code = int(match[4]) if match[4] else int(match[1] or match[2] or match[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _decoded(run: str) -> bytes:
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _compressed(data: bytes) -> bool:
    """Whether data starts like a gzip or zlib stream."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] << 8 | data[1]) % 31 == 0


def _hopeful(data: bytes) -> bool:
    """Whether data can be the start of something readable."""
    try:
        return _compressed(data) or READABLE.fullmatch(codecs.getincrementaldecoder("utf-8")().decode(data)) is not None
    except UnicodeDecodeError:
        return False


def _inflated(read: Callable[[], Iterator[bytes]]) -> Iterator[bytes]:
    """Contents of all members of a gzip or zlib stream, up to its end or first damage."""
    unpacker = zlib.decompressobj(47)
    for chunk in read():
        for at in range(0, len(chunk), STEP):
            rest = chunk[at:at + STEP]
            while rest:
                try:
                    yield unpacker.decompress(rest, PIECE)
                except zlib.error:
                    return
                if unpacker.eof:
                    rest, unpacker = unpacker.unused_data, zlib.decompressobj(47)
                else:
                    rest = unpacker.unconsumed_tail
    yield unpacker.flush()


def _texts(read: Callable[[], Iterator[bytes]], strict: bool = True) -> Iterator[str]:
    """Decoded chunks; if ``strict``, fails at the first that isn't readable."""
    decoder = codecs.getincrementaldecoder("utf-8")("strict" if strict else "replace")
    for chunk in read():
        text = decoder.decode(chunk)
        if strict and not READABLE.fullmatch(text):
            raise ValueError("not readable")
        yield text


def _is_text(read: Callable[[], Iterator[bytes]]) -> bool:
    try:
        return sum(map(len, _texts(read))) > 0
    except ValueError:
        return False


def _pieces(read: Callable[[], Iterator[bytes]]) -> Iterator[str]:
    """A long text in pieces that can be searched one by one."""
    held, size = [], 0
    for text in _texts(read, strict=False):
        size += len(text)
        if size >= PIECE and (cut := CUT.match(text)):
            yield "".join([*held, text[:cut.end()]])
            held, size = [text[cut.end():]], len(text) - cut.end()
        else:
            held.append(text)
    yield "".join(held)


def _unzipped(data: bytes) -> Callable[[], Iterator[bytes]]:
    """Reads what lies under all compression of data, however often it was compressed."""
    read, seen = partial(iter, (data,)), set()
    while _compressed(_head(read)) and not _is_text(read):
        inner, held, size, digest = partial(_inflated, read), [], 0, hashlib.blake2b()
        for chunk in inner():
            digest.update(chunk)
            size += len(chunk)
            held = [*held, chunk] if size <= PIECE else []
        if digest.digest() in seen:  # a stream that unpacks to itself
            break
        seen.add(digest.digest())
        read = partial(iter, (b"".join(held),)) if size <= PIECE else inner
    return read


def _head(read: Callable[[], Iterator[bytes]]) -> bytes:
    head = b""
    for chunk in read():
        head += chunk[:2]
        if len(head) > 1:
            break
    return head


def _packed(run: str) -> tuple[Callable[[], Iterator[str]] | None, int]:
    """Reads the text within a base64 run, after any gzip or zlib compression, in pieces.

    If there is none, the number says how many characters of the run are readable at least.
    """
    if len(run.rstrip("=")) % 4 == 1:
        return None, 0
    data = _decoded(run)
    try:
        text = data.decode()
        good = READABLE.match(text).end()
        if text and good == len(text):
            return partial(iter, (text,)), len(run)
    except UnicodeDecodeError as error:
        good = error.start
    if _compressed(data) and any(_inflated(partial(iter, (data,)))):
        read = _unzipped(data)
        return partial(_pieces, read), len(run)
    return None, good


def _inside(run: str, first: int | None = None) -> tuple[int, Callable[[], Iterator[str]]] | None:
    """Where the readable text within a base64 run starts, and what reads it.

    The run may follow a path or a name that looks like base64 too, so it is also read from
    after each separator among its ``first`` characters.
    """
    size, known = len(run.rstrip("=")), [0] * 4  # a start within a stretch that was read before fails where that did
    for start in (0, *(m.end() for m in SEPARATOR.finditer(run, 0, len(run) if first is None else first))):
        if size - start < SHORTEST:
            break
        if start >= known[start % 4] and _hopeful(_decoded(run[start:start + SHORTEST])):
            content, good = _packed(run[start:])
            if content is not None:
                return start, content
            known[start % 4] = start + good
    return None


def _blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Base64 runs as lists of lines; one of several lines may be a run that was wrapped."""
    for match in BASE64.finditer(text):
        block = []
        for line in LINE.finditer(text, *match.span()):
            size = line.end() - line.start()
            if block:
                last, full = (d - c for c, d in (block[-1], block[1] if len(block) > 1 else block[0]))
                if size > last or last < full:
                    yield block
                    block = []
            block.append(line.span())
        yield block


def _unpacked(text: str) -> Iterator[tuple[int, int, Callable[[], Iterator[str]]]]:
    """(start, end, reader) of the base64 runs with readable contents.

    Lines that can also be read one by one are runs of their own, unless they are as long as
    those of common tools.
    """
    for block in _blocks(text):
        alone = [(a + found[0], b, found[1]) for a, b in block if (found := _inside(text[a:b]))]
        a, b = block[0]
        c, d = block[-2:][0]
        own = len(alone) == len(block) and (d - c not in WIDTHS or _compressed(_decoded(text[alone[0][0]:alone[0][0] + 4])))
        for lines in () if own else range(len(block), max(1, len(block) - 2), -1):
            if found := _inside("".join(text[c:d] for c, d in block[:lines]), b - a):
                end = block[lines - 1][1]
                alone = [(a + found[0], end, found[1]), *(x for x in alone if x[0] >= end)]
                break
        yield from alone


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers one step below."""
    text = layer.text
    for sign, pattern, decode in (("%", URL, _url), ("\\", UNICODE, _unicode), ("&#", UNICODE, _unicode)):
        if sign in text:
            parts = [(m.start(), m.end(), new) for m in pattern.finditer(text) if (new := decode(m)) is not None]
            if parts:
                yield layer.replaced(parts)
    read = {}
    for a, b, content in _unpacked(text):
        read[b] = a
        for new in content():
            yield layer.inner(a, b, new)
    for block in _blocks(text):
        if not block[0][0] <= read.get(block[-1][1], -1) < block[0][1]:
            yield from _raw(layer, block)


def _raw(layer: Layer, block: list[tuple[int, int]]) -> Iterator[Layer]:
    """The bytes of a base64 run that wasn't read as one text, a character each.

    They may hold single unreadable bytes, fields that end in NUL, two-byte characters, or a text
    that was wrapped. Each byte comes from its line, so a secret spans the lines that it stands in.
    """
    run = "".join(layer.text[a:b] for a, b in block).rstrip("=")
    if "=" in run:
        return
    line_ends = np.cumsum([b - a for a, b in block])
    firsts, lasts = np.array([a for a, _ in block]), np.array([b - 1 for _, b in block])
    for shift in range(4 if SEPARATOR.search(run) else 1):  # a path or name before the run may shift it
        size = (len(run) - shift) // 4 * 4
        own = run[shift:] if (len(run) - shift) % 4 != 1 else run[shift:shift + size]
        data = np.frombuffer(_decoded(own), np.uint8)
        line = np.minimum(np.searchsorted(line_ends, shift + np.arange(len(data)) * 4 // 3, side="right"), len(block) - 1)
        for kept in (slice(None), data > 0) if not data.all() else (slice(None),):
            yield Layer(data[kept].tobytes().decode("latin-1"), layer.starts[firsts[line[kept]]], layer.ends[lasts[line[kept]]])


def find(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The plain secrets of a text, and all secrets of all of its layers, both sorted."""
    base = sorted(scan(text))
    spans, seen, work = set(base), set(), [unwrap(Layer(text))]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
        elif (key := layer.key) not in seen:
            seen.add(key)
            spans.update((int(layer.starts[a]), kind, int(layer.ends[b - 1])) for a, kind, b in scan(layer.text))
            work.append(unwrap(layer))
    return base, sorted(spans)


def as_text(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined with commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """The text with every stretch that spans cover replaced by a mark."""
    out, at = [], 0
    for a, _, b in sorted(spans):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, text: str = "text", redact: bool = False, drop_text: bool = False) -> DataFrame:
    """``docs`` with the secrets of every whole text; null counts as empty.

    Adds n_assign, n_access, n_hex (plain secrets of each kind), base_spans (the plain ones)
    and spans (those of all layers), both as kind:start:end joined with commas, in characters,
    sorted by start and kind. Columns of these names are replaced. With ``redact`` the text
    is replaced by one where a mark stands for each secret (null stays null).
    """

    def run(texts, _):
        columns = [[] for _ in range(5 + redact)]
        for raw in texts:
            whole = (raw or b"").decode("utf-8", errors="replace")
            base, spans = find(whole)
            row = [*(sum(k == kind for _, k, _ in base) for kind in range(3)), as_text(base), as_text(spans)]
            if redact:
                row.append(None if raw is None else redacted(whole, spans))
            for column, value in zip(columns, row):
                column.append(value)
        return columns

    fields = "n_assign long, n_access long, n_hex long, base_spans string, spans string" + (f", `{text}` string" if redact else "")
    return map_texts(docs, lambda: run, fields, text, drop_text)
