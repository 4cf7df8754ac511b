"""Plain-Python restatements of rules that SQL cannot express, for checking the jobs."""

from __future__ import annotations

import unicodedata


def _word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd"


def tag_text(text: str | None, aliases: list[tuple[str, str, int]]) -> list[str]:
    """Sorted distinct ISINs of phrases starting a word, scanning left to right with the
    smallest priority winning at a position and matches never overlapping."""
    if text is None:
        return []
    ordered = sorted((p for p in aliases if p[0]), key=lambda a: a[2])
    lowered = text.lower()
    found, i = set(), 0
    while i < len(text):
        if i == 0 or not _word_char(text[i - 1]):
            for phrase, isin, _ in ordered:
                if lowered.startswith(phrase.lower(), i):
                    found.add(isin)
                    i += len(phrase)
                    break
            else:
                i += 1
            continue
        i += 1
    return sorted(found)


def has_keyword(text: str | None, keywords) -> bool:
    """True when some keyword starts a word of ``text`` (case ignored)."""
    if text is None:
        return False
    lowered = text.lower()
    for i in range(len(text)):
        if i == 0 or not _word_char(text[i - 1]):
            if any(lowered.startswith(k.lower(), i) for k in keywords):
                return True
    return False


# --- payload restatements -------------------------------------------------------------

import datetime as _dt
import json as _json
import re as _re
import xml.etree.ElementTree as _ET
from html.parser import HTMLParser as _HTMLParser
from zoneinfo import ZoneInfo as _ZoneInfo

WARSAW = _ZoneInfo("Europe/Warsaw")
_ISIN = _re.compile(r"[A-Z]{2}[A-Z0-9]{10}")


def warsaw_day(ts: _dt.datetime) -> _dt.date:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(WARSAW).date()


def counted_payloads(rows, kind):
    """Per (key, Warsaw day of fetch) the row with the greatest (fetched_at, body)."""
    best = {}
    for r in rows:
        if r["kind"] != kind:
            continue
        k = (r["key"], warsaw_day(r["fetched_at"]))
        if k not in best or (r["fetched_at"], r["body"]) > (best[k]["fetched_at"], best[k]["body"]):
            best[k] = r
    return best


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    return float(v) if isinstance(v, (int, float)) else None


def intraday_rows(rows):
    out = []
    for (key, _day), r in counted_payloads(rows, "chart_intraday").items():
        if not _ISIN.fullmatch(key):
            continue
        try:
            arr = _json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict) or arr[0].get("data") is None:
            continue
        for i, p in enumerate(arr[0]["data"]):
            if p.get("t") is None:
                continue
            t = _dt.datetime.fromtimestamp(p["t"], _dt.timezone.utc).replace(tzinfo=None)
            v = p.get("v")
            out.append((key, t, i, _num(p.get("p")), _num(p.get("o")), _num(p.get("h")), _num(p.get("l")),
                        _num(p.get("c")), None if v is None else int(v), warsaw_day(t), r["fetched_at"]))
    return out


class _Text(_HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def html_text(fragment):
    if fragment is None:
        return None
    p = _Text()
    p.feed(fragment)
    p.close()
    text = "".join(p.parts).strip()
    return text or None


def _rfc822(text):
    if text is None:
        return None
    s = _re.sub(r"^\s*[A-Za-z]{3},\s*", "", text.strip())
    for fmt in ("%d %b %Y %H:%M:%S %z", "%d %b %Y %H:%M:%S GMT"):
        try:
            d = _dt.datetime.strptime(s, fmt)
            if d.tzinfo is None:
                d = d.replace(tzinfo=_dt.timezone.utc)
            return d.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            pass
    return None


def feed_items(rows):
    """(title, link, date, summary, source, published_at, fetched_at) of parsable feeds."""
    out = []
    for r in rows:
        if r["kind"] != "rss":
            continue
        try:
            root = _ET.fromstring(r["body"])
        except _ET.ParseError:
            continue
        ch = root.find("channel")
        if ch is None:
            continue
        for it in ch.findall("item"):
            pub = _rfc822(it.findtext("pubDate"))
            title = it.findtext("title")
            out.append((title.strip() if title is not None else None, it.findtext("link"),
                        warsaw_day(pub) if pub else None, html_text(it.findtext("description")),
                        r["source"], pub, r["fetched_at"]))
    return out


def history_rows(rows):
    """Archive bars: newest payload per (key, snapshot day); last occurrence of a date wins."""
    out = {}
    for (key, snap), r in counted_payloads(rows, "chart_history").items():
        try:
            arr = _json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list) or not arr or all(not isinstance(e, dict) or e.get("data") is None for e in arr):
            continue
        for e in arr:
            for p in (e.get("data") or []) if isinstance(e, dict) else []:
                if p.get("t") is None:
                    continue
                t = _dt.datetime.fromtimestamp(p["t"], _dt.timezone.utc).replace(tzinfo=None)
                v = p.get("v")
                out[(key, warsaw_day(t), snap)] = (key, t, warsaw_day(t), _num(p.get("o")), _num(p.get("h")),
                                                   _num(p.get("l")), _num(p.get("c")), None if v is None else int(v),
                                                   snap, r["fetched_at"])
    return list(out.values())


def rate_rows(rows):
    """(rate_type, code, effective_date, mid, bid, ask, fetched_at, body) of parsable rate payloads."""
    out = []
    for r in rows:
        if not r["kind"].startswith("rates_"):
            continue
        try:
            tables = _json.loads(r["body"])
        except ValueError:
            continue
        for tb in tables:
            eff = tb.get("effectiveDate")
            try:
                eff = _dt.date.fromisoformat(eff) if eff and _re.fullmatch(r"\d{4}-\d{2}-\d{2}", eff) else None
            except ValueError:
                eff = None
            for x in tb.get("rates") or []:
                out.append((tb.get("table"), x.get("code"), eff, _num(x.get("mid")), _num(x.get("bid")),
                            _num(x.get("ask")), r["fetched_at"], r["body"]))
    return out


def gold_rows(rows):
    """(date, price, fetched_at, body) of parsable gold payloads, fields read by position."""
    out = []
    for r in rows:
        if r["kind"] != "gold":
            continue
        try:
            recs = _json.loads(r["body"])
        except ValueError:
            continue
        for rec in recs:
            vals = list(rec.values())
            d = vals[0] if vals else None
            try:
                day = _dt.date.fromisoformat(d) if isinstance(d, str) and _re.fullmatch(r"\d{4}-\d{2}-\d{2}", d) else None
            except ValueError:
                day = None
            price = _num(vals[1]) if len(vals) > 1 else None
            out.append((day, price, r["fetched_at"], r["body"]))
    return out


class _Rows(_HTMLParser):
    """Collects the text of td cells per tr."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self.cells, self.cell, self.skip = [], None, None, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "tr":
            self.cells = []
        elif tag == "td" and self.cells is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        elif tag == "td" and self.cell is not None:
            self.cells.append("".join(self.cell))
            self.cell = None
        elif tag == "tr" and self.cells is not None:
            self.rows.append(self.cells)
            self.cells = None

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def member_rows(rows):
    """(page, fetched_at, isin, valid) of index member pages: second data cell of each row."""
    out = set()
    for r in rows:
        if r["kind"] != "index_members":
            continue
        p = _Rows()
        p.feed(r["body"])
        for cells in p.rows:
            if len(cells) >= 2:
                v = cells[1].strip().upper()
                out.add((r["key"], r["fetched_at"], v, bool(_ISIN.fullmatch(v))))
    return sorted(out)


def index_levels(rows):
    out = []
    for (key, _day), r in counted_payloads(rows, "index_chart").items():
        try:
            arr = _json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict) or arr[0].get("data") is None:
            continue
        for i, p in enumerate(arr[0]["data"]):
            t = p.get("t")
            out.append((key, None if t is None else _dt.datetime.fromtimestamp(t, _dt.timezone.utc).replace(tzinfo=None),
                        i, _num(p.get("p"))))
    return sorted(out, key=repr)
