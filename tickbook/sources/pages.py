"""HTML pages -> index members, company profiles, articles and their publication times.

Pages are matched with regular expressions over the raw HTML (the pages have unclosed
tags and script bodies that defeat XML parsers), all inside the JVM. Field labels and
site layouts are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.checks import is_isin
from tickbook.functions.textcols import html_text, strip_tags, unicode_trim
from tickbook.functions.timecols import MARKET_TZ, local_day, local_wall

# Profile labels on the exchange's company page and the columns they fill.
PROFILE_LABELS = {
    "Na giełdzie od:": "listed_since",
    "Nazwa:": "name",
    "Skrót:": "ticker",
    "Nazwa pełna:": "full_name",
    "Adres siedziby:": "headquarters_address",
    "Województwo:": "voivodeship",
    "Strona www:": "website",
}
SECTOR_LABEL = "Sektor"

# Polish month names in the genitive, as written in dates ("7 listopada 2026").
POLISH_MONTHS = (
    "stycznia", "lutego", "marca", "kwietnia", "maja", "czerwca",
    "lipca", "sierpnia", "września", "października", "listopada", "grudnia",
)


def _elements(html: Column, tag: str) -> Column:
    """Inner HTML of every ``tag`` element, in document order."""
    return F.regexp_extract_all(html, F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"), F.lit(1))


def _without_scripts(html: Column) -> Column:
    return F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")


def member_rows(pages: DataFrame) -> DataFrame:
    """One row per (page, fetched_at, listed value) of index member pages, with ``valid``.

    A member is the second data cell of a table row; header rows (no data cells) and rows
    with fewer than two cells give nothing.
    """
    rows = pages.select(
        F.col("key").alias("page"), "fetched_at",
        F.explode(_elements(_without_scripts(F.col("body")), "tr")).alias("tr"))
    cells = rows.withColumn("td", _elements(F.col("tr"), "td")).where(F.size("td") >= 2)
    value = F.upper(unicode_trim(strip_tags(F.get(F.col("td"), 1))))
    out = cells.select("page", "fetched_at", value.alias("isin")).distinct()
    return out.withColumn("valid", F.coalesce(is_isin(F.col("isin")), F.lit(False)))


def membership_changes(members: DataFrame) -> DataFrame:
    """(page, fetched_at, previous_fetch, isin, change): instruments that 'joined' or 'left'
    a page's list since that page's previous fetch (the first fetch lists all as joined).

    ``members`` is ``member_rows`` output; only well-formed ISINs count. Both directions are
    anti-joins between consecutive fetches of a page, so no member list is collected.
    """
    valid = members.where(F.col("valid")).select("page", "fetched_at", "isin").distinct()
    fetches = members.select("page", "fetched_at").distinct()
    prev = F.lag("fetched_at").over(Window.partitionBy("page").orderBy("fetched_at"))
    steps = fetches.withColumn("previous_fetch", prev)
    now = valid.join(steps, ["page", "fetched_at"])
    before = valid.select("page", F.col("fetched_at").alias("previous_fetch"), "isin")
    joined = now.join(before, ["page", "previous_fetch", "isin"], "left_anti").withColumn("change", F.lit("joined"))
    left = (steps.join(before, ["page", "previous_fetch"])
            .join(valid, ["page", "fetched_at", "isin"], "left_anti").withColumn("change", F.lit("left")))
    cols = ["page", "fetched_at", "previous_fetch", "isin", "change"]
    return joined.select(*cols).unionByName(left.select(*cols))


def labelled_values(html: Column) -> Column:
    """Array of (label, value) structs pairing th and td cells by position (as text)."""
    ths = F.transform(_elements(html, "th"), lambda x: html_text(x))
    tds = F.transform(_elements(html, "td"), lambda x: html_text(x))
    return F.arrays_zip(ths.alias("label"), tds.alias("value"))


def value_of(pairs: Column, label: str) -> Column:
    """Value of the last pair with ``label`` (null when absent or unpaired)."""
    hits = F.filter(pairs, lambda p: p["label"] == F.lit(label))
    return F.try_element_at(hits, F.lit(-1))["value"]


def profile_fields(info_html: Column, sector_html: Column, description_html: Column,
                   labels: dict[str, str] = PROFILE_LABELS) -> list[Column]:
    """Columns of a profile: the labelled fields, sector and description."""
    pairs = labelled_values(_without_scripts(info_html))
    fields = [value_of(pairs, label).alias(col) for label, col in labels.items()]
    sector = value_of(labelled_values(_without_scripts(sector_html)), SECTOR_LABEL).alias("sector")
    desc_raw = F.regexp_extract(
        _without_scripts(description_html),
        r"(?is)<div\b[^>]*class\s*=\s*[\"'][^\"']*\bbg_lightGrey\b[^\"']*[\"'][^>]*>.*?</div\s*>\s*<div\b[^>]*>(.*?)</div\s*>",
        1,
    )
    description = html_text(F.when(desc_raw != "", desc_raw)).alias("description")
    return fields + [sector, description]


def time_text(html: Column) -> Column:
    """Content of the page's first ``time`` element (null when there is none)."""
    return F.try_element_at(_elements(html, "time"), F.lit(1))


def parse_polish_time(text: Column, fetched_at: Column, tz: str = MARKET_TZ) -> Column:
    """Instant of Polish date text relative to the fetch time (null when not understood).

    Forms: '7 listopada 2026 14:30', '12 minut temu', 'Dzisiaj, 09:15',
    'Wczoraj, 18:00' and '2026-12-01 10:00'; case is ignored; times are Warsaw local.
    """
    t = F.lower(unicode_trim(text))
    months = "|".join(POLISH_MONTHS)
    long_form = rf"^(\d{{1,2}}) ({months}) (\d{{4}}) (\d{{1,2}}):(\d{{2}})$"
    month_no = F.array_position(F.array(*[F.lit(m) for m in POLISH_MONTHS]), F.regexp_extract(t, long_form, 2))
    wall_day = local_day(fetched_at, tz)

    def at(y, m, d, hh, mm):
        wall = F.try_make_timestamp(y, m, d, hh, mm, F.lit(0), F.lit("UTC"))
        return F.to_utc_timestamp(wall, tz)

    def num(pattern, i):
        return F.regexp_extract(t, pattern, i).try_cast("int")

    iso = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$"
    ago = r"^(\d+) minut temu$"
    today = r"^dzisiaj, (\d{1,2}):(\d{2})$"
    yesterday = r"^wczoraj, (\d{1,2}):(\d{2})$"
    prev_day = F.date_sub(wall_day, 1)
    return (
        F.when(t.rlike(long_form), at(num(long_form, 3), month_no.cast("int"), num(long_form, 1),
                                      num(long_form, 4), num(long_form, 5)))
        .when(t.rlike(ago), F.to_utc_timestamp(
            local_wall(fetched_at, tz) - F.make_interval(mins=num(ago, 1)), tz))
        .when(t.rlike(today), at(F.year(wall_day), F.month(wall_day), F.dayofmonth(wall_day),
                                 num(today, 1), num(today, 2)))
        .when(t.rlike(yesterday), at(F.year(prev_day), F.month(prev_day), F.dayofmonth(prev_day),
                                     num(yesterday, 1), num(yesterday, 2)))
        .when(t.rlike(iso), at(num(iso, 1), num(iso, 2), num(iso, 3), num(iso, 4), num(iso, 5)))
    )


def publish_times(articles: DataFrame, tz: str = MARKET_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """(link, fetched_at, date_text, published_at, error) for article payloads, and their columns ``keep``."""
    text = time_text(F.col("body"))
    published = parse_polish_time(text, F.col("fetched_at"), tz)
    error = (F.when(text.isNull(), F.lit("missing"))
             .when(published.isNull(), F.lit("unparsable")))
    return articles.select(
        F.col("key").alias("link"), "fetched_at", text.alias("date_text"),
        published.alias("published_at"), error.alias("error"), *keep)


# Article layouts of the two news sites: where each field lies, as a path of (tag, class)
# steps from an outer element to an inner one. A page has the first layout whose body it holds.
ANY = "[a-z][a-z0-9]*"
ARTICLE_LAYOUTS = {
    "header-blue": {
        "body": [("div", "o-article-content")],
        "title": [(ANY, "o-article-header"), (ANY, "-blue")],
        "date": [(ANY, "-md-visible"), (ANY, "a-span")],
        "paragraph": ("p", None),
    },
    "article-container": {
        "body": [("article", "article-container")],
        "title": [(ANY, "ids-article-header--medium")],
        "date": [("time", None)],
        "paragraph": ("p", "ids-paragraph--(?:lead|default)"),
    },
}


def _opening(tag: str, class_name: str | None) -> str:
    """Pattern of an opening tag with a class, in quotes of either kind; group 1 is its name."""
    has_class = ""
    if class_name:
        word = rf"(?<![\w-]){class_name}(?![\w-])"
        before = r"(?:[^>\"'\s]++|\"[^\"]*+\"|'[^']*+'|\s++(?!class\s*=))*+"
        has_class = rf"(?={before}\s++class\s*=\s*(?:\"[^\"]*{word}|'[^']*{word}|{word}))"
    return rf"<({tag})(?=[\s>/]){has_class}(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"


def _until_closed(html: Column, tag: Column) -> Column:
    """``html``, which starts inside a ``tag`` element, up to where that element ends."""
    # The space makes the first piece start outside a tag, unlike all others.
    pieces = F.split(F.concat(F.lit(" "), html), F.concat(F.lit("(?i)(?=</?"), tag, F.lit(r"[\s>/])")))

    def step(state: Column, piece: Column) -> Column:
        change = F.when(state["at"] == 0, 0).when(piece.startswith("</"), -1).otherwise(1)
        depth = F.when(state["depth"] == 0, 0).otherwise(state["depth"] + change)
        return F.struct(depth.alias("depth"), (state["kept"] + F.when(depth > 0, 1).otherwise(0)).alias("kept"), (state["at"] + 1).alias("at"))

    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("kept"), F.lit(0).alias("at"))
    kept = F.aggregate(pieces, start, step, lambda state: state["kept"])
    return F.array_join(F.slice(pieces, F.lit(1), kept), "")


def inner_html(html: Column, path: list[tuple[str, str | None]]) -> Column:
    """What the first element at the end of ``path`` holds, inner elements of its kind included.

    A path's steps must start one after the other. Null if there is no such element; one that
    is never closed reaches to the end.
    """
    pattern = "(?is)" + ".*?".join(_opening(*step) for step in path) + "(.*)"
    name = F.regexp_extract(html, pattern, len(path))
    return F.when(name != "", _until_closed(F.regexp_extract(html, pattern, len(path) + 1), name))


def extract_articles(articles: DataFrame, layouts: dict[str, dict] = ARTICLE_LAYOUTS) -> DataFrame:
    """(link, source, fetched_at, layout, title, date_text, content) by each page's layout.

    Content is the text of the body paragraphs joined by newlines. Pages matching no
    layout give null fields.
    """
    html = F.regexp_replace(_without_scripts(F.col("body")), "(?s)<!--.*?-->", "")
    found = None
    for name, rules in layouts.items():
        hit = html.rlike("(?i)" + _opening(*rules["body"][-1]))
        found = F.when(hit, name) if found is None else found.when(hit, name)
    pages = articles.select(F.col("key").alias("link"), "source", "fetched_at", html.alias("html"), found.alias("layout"))

    def by_layout(field) -> Column:
        value = F.lit(None).cast("string")
        for name, rules in layouts.items():
            value = F.when(F.col("layout") == name, field(rules)).otherwise(value)
        return value

    def paragraphs(rules: dict) -> Column:
        pattern = f"(?is){_opening(*rules['paragraph'])}(.*?)(?=<p[\\s>]|</p\\s*>|$)"
        texts = F.array_compact(F.transform(F.regexp_extract_all(inner_html(F.col("html"), rules["body"]), F.lit(pattern), F.lit(2)), html_text))
        return F.when(F.size(texts) > 0, F.array_join(texts, "\n"))

    return pages.select(
        "link", "source", "fetched_at", "layout",
        by_layout(lambda rules: html_text(inner_html(F.col("html"), rules["title"]))).alias("title"),
        by_layout(lambda rules: html_text(inner_html(F.col("html"), rules["date"]))).alias("date_text"),
        by_layout(paragraphs).alias("content"),
    )
