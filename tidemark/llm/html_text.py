"""Main text of web pages: the article without the furniture that surrounds it.

A page is read as blocks of text, each with its place: the nearest element around it that has a
name of its own (``div.teaser``, ``nav``). Whether a place holds furniture is decided in two ways:

* Markup that states it: text inside ``article`` or ``main`` is content; text in menus, footers,
  adverts, forms, comments and the like is not, nor is anything else beside a stated article.
* Repetition, for the places that say nothing. All token streams of a host, cut by place, form one
  suffix array: suffixes are sorted, and each is compared with its neighbours from other pages.
  A place whose suffixes mostly repeat for many words is furniture on that host, also on pages
  where its text happens to be unique. Places with mostly unique runs are kept whole.

The suffix array leaves out stated articles, since republished articles and common quotations
repeat too. A suffix begins at every word of a place.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

#: Words of a suffix that are compared, and how many must agree (or all, up to the end of the place).
SUFFIX_WORDS, SHARED_WORDS = 16, 8

#: Elements whose content is never shown as text.
HIDDEN = {"head", "template", "noscript", "svg", "math", "object", "canvas", "audio", "video"}
#: Elements that hold controls or lead around the site.
FURNITURE = {"nav", "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu"}
#: Words in class names, ids and roles that mark the same.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu navbar nav navigation breadcrumb "
    "breadcrumbs sidebar footer cookie cookies consent notice popup modal overlay newsletter subscribe signup login search share "
    "sharing social related recommended comment comments commentlist disqus replies complementary contentinfo alert pagination widget toolbar".split()
)
#: Outside an article these mark the head of the site; inside, the article's own heading.
HEADER_NAMES = {"header", "masthead"}
CONTENT = {"article", "main"}
#: Elements that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Opening one of these ends an open one of the same set, up to the element that holds both.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# A tag must end within a bounded distance, so that stray quotes cannot make reading slow.
_INSIDE = r"(?=[^>]{0,9999}>)(?:[^<>\"']+|\"[^\"]{0,9999}\"|'[^']{0,9999}'|[\"']){0,200}+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/<>\"']*+)({_INSIDE})>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WHITE = re.compile(r"[ \t\n\r\f\v]+")


@dataclass
class Block:
    text: str
    place: str
    #: True inside a stated article, False in stated furniture, None if the markup says nothing.
    stated: bool | None


def blocks(page: str) -> Iterator[Block]:
    """The blocks of text of a page, in order. Broken markup is read as far as it goes."""
    stack: list[tuple[str, str, bool | None]] = [("", "", None)]
    parts: list[str] = []
    where = stack[0]

    def block() -> Iterator[Block]:
        text = _WHITE.sub(" ", html.unescape("".join(parts))).strip(" ")
        parts.clear()
        if text:
            yield Block(text, where[1], where[2])

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from block()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID:
            closes = SIBLINGS.get(name, ())
            if stack[-1][0] in closes:
                stack.pop()
            _, place, stated = stack[-1]
            names = sorted(v for k in _NAMES.finditer(m[4]) for v in (k[2] or k[3] or k[4] or "").lower().split()) if m[4] else []
            # "has-sidebar" and the classes of the whole page tell of other elements.
            told = [re.split(r"[-_]+", v) for v in names if name not in ("html", "body")]
            marks = {w for v in told if v[0] not in ("has", "no", "with", "without") for w in v} | {name}
            if name in HIDDEN or name in FURNITURE or marks & FURNITURE_NAMES or (marks & HEADER_NAMES and not stated):
                stated = False
            elif stated is None and (name in CONTENT or "main" in names or "articlebody" in marks):
                stated = True
            if names or name in FURNITURE or name in CONTENT or name == "header":
                place = ".".join([name, *names])
            stack.append((name, place, stated))
        where = stack[-1]
    parts.append(page[at:])
    yield from block()


def host_of(url: str | None) -> str:
    """Host name in lower case, without user and port; empty if there is none."""
    m = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)", url or "", re.I)
    return m[1].lower() if m else ""


def _suffixes(page: list[Block]) -> Iterator[tuple[str, bytes]]:
    """Place and first words, as 4-byte hashes, of all suffixes of the page outside stated articles."""
    streams: dict[str, list[int]] = {}
    for b in page:
        if not b.stated:
            streams.setdefault(b.place, []).extend(xxhash.xxh32_intdigest(w) for w in b.text.split())
    for place, words in streams.items():
        packed = np.array(words, ">u4").tobytes()  # sorts like the words' numbers
        for i in range(len(words)):
            yield place, packed[4 * i : 4 * (i + SUFFIX_WORDS)]


def _page_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[tuple[str, str, bytes], list[int]] = {}
        for url, page in zip(batch.column("url"), batch.column("html")):
            read_page = list(blocks(page.as_py() or ""))
            # Equal pages count as one, or a copied page would make its own text furniture.
            digest = xxhash.xxh64_intdigest("\n".join(b.text for b in read_page)) >> 1
            host = host_of(url.as_py())
            for place, suffix in _suffixes(read_page):
                seen = out.setdefault((host, place, suffix), [0, digest, digest])
                seen[:] = seen[0] + 1, min(seen[1], digest), max(seen[2], digest)
        keys, counts = list(out), list(out.values())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array([k[2] for k in keys], pa.binary())]
            + [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)],
            names=["host", "place", "suffix", "n", "low", "high"],
        )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk a sorted part of the suffix array; count suffixes per host and place, and those shared with a neighbour of another page."""
    counts: dict[tuple[str, str], list[int]] = {}
    last: tuple | None = None
    last_shared = False

    def add(row: tuple, shared: bool) -> None:
        own = counts.setdefault(row[:2], [0, 0])
        own[0] += row[3]
        own[1] += row[3] * shared

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("host", "place", "suffix", "n", "low", "high"))):
            shared = row[4] != row[5]
            if last is not None:
                same = last[0] == row[0] and (last[4], last[5]) != (row[4], row[5]) and len(row[2]) >= 4 * SHARED_WORDS <= len(last[2])
                if same and last[2][: 4 * SHARED_WORDS] == row[2][: 4 * SHARED_WORDS]:
                    shared = last_shared = True
                add(last, last_shared)
            last, last_shared = row, shared
    if last is not None:
        add(last, last_shared)
    keys = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string())]
        + [pa.array([counts[k][i] for k in keys], pa.int64()) for i in range(2)],
        names=["host", "place", "suffixes", "shared"],
    )


def repeated_places(pages: DataFrame) -> DataFrame:
    """``host, places``: per host, the places whose text mostly repeats on its other pages.

    ``pages`` has ``url`` and ``html``. The suffixes of a host are dealt by their first words, so
    neighbours that share enough of them meet in one task, and a large host is split.
    """
    found = pages.select("url", "html").mapInArrow(_page_suffixes, "host string, place string, suffix binary, n long, low long, high long")
    distinct = found.groupBy("host", "place", "suffix").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    head = F.substring("suffix", 1, 4 * SHARED_WORDS)
    array = distinct.repartition("host", head).sortWithinPartitions("host", "suffix", "place")
    counted = array.mapInArrow(_repeated, "host string, place string, suffixes long, shared long")
    places = counted.groupBy("host", "place").agg(F.sum("suffixes").alias("suffixes"), F.sum("shared").alias("shared"))
    return places.where("2 * shared > suffixes").groupBy("host").agg(F.collect_set("place").alias("places"))


def _main_text(page: str, repeated: set[str]) -> str:
    read_page = list(blocks(page))
    if any(b.stated for b in read_page):
        kept = [b.text for b in read_page if b.stated]
    else:
        kept = [b.text for b in read_page if b.stated is None and b.place not in repeated]
    return "\n\n".join(kept)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Blocks of the article stand in page order, two line ends between them, white space inside a
    block made one blank. A null page, and one with nothing but furniture, has an empty text.
    Pages without a host are compared with one another. Equal pages count once when repetition is
    judged. Of two rows with one id, both are returned.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [_main_text(p.as_py() or "", set(r.as_py() or ())) for p, r in zip(part.column("html"), part.column("places"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    places = stored(repeated_places(pages), "page-furniture").withColumnRenamed("host", "_host")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)", 1))
    known = pages.select("page_id", "url", "html", host.alias("_host")).join(places, "_host", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return known.select("page_id", "url", "html", "places").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return main_text(read(spark, tables_dir, "pages"))
