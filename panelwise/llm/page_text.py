"""Main text of web pages, by deducing the template that pages of one host share.

Containers such as ``div`` are told apart by their path: names, classes, ids and
places among siblings.  They bound slots, which hold the text up to the next
container.  Slots found on the same pages, and so with the same occurrence vector,
form an equivalence class; a page that lacks some slots only puts them into another
class.  Classes nest as their paths do.  A class is part of the template if its
pages hold different texts and there are at least ten of them, however many the host has.
Its slots with the same text on all of them are template text.  All other slots are
the article, in page order, without menus, forms, adverts and comments by their tags
or class names.  If ``article`` or ``main`` elements hold most of it, only they count.

A vector is kept as a sum of page hashes, and texts as their least and greatest
hash, so a host with a third of all pages is aggregated like any other, and pages
are read twice but never gathered.  Where all pages of a host are copies, or there are
few, nothing tells template from article and the names alone decide.

Defined results: NULL and empty pages give an empty text; pages without a URL
share the template of an unnamed host; unclosed and stray tags do not hide the
text after them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from panelwise.sources.storage import pin

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>?|<[!?][^>]*>?", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_DIGITS = re.compile(r"\d+")
#: Elements that never hold article text.
ASIDE = frozenset("nav header footer aside form head button select dialog iframe object menu".split())
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = frozenset("ad ads advert advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
                  "breadcrumbs sidebar widget cookie cookies consent notice alert popup modal share social related "
                  "newsletter subscribe signup login comment comments disqus footer header masthead".split())
#: Those of them that hold articles of their own, such as comments and teasers.
HOLDERS = frozenset("sidebar widget related comment comments disqus".split())
#: Words that say where or in what shape a part is; the word before them says what it is.
SHAPES = frozenset("area bar block body box bottom container content group holder inner item items left links list main "
                   "outer panel posts right section slot top unit wrap wrapper".split())
_LAYOUT = re.compile(r"(?:has|with|no|without)[-_]")
#: Pages that have to share a slot before its text can be template text.
LEAST_PAGES = 10
#: Up to so many template slots, of 8 bytes each, are sent to every executor.
MOST_BROADCAST = 1_000_000
#: Elements within a line of text; any other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: Elements that text flows through; all others bound slots.
FLOW = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption hr address table "
                          "caption colgroup thead tbody tfoot tr th td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, value)``: kind ``text`` with the text, ``open`` or ``close`` with class words."""
    at = 0
    for tag in _TOKEN.finditer(page):
        if tag.start() > at:
            yield "text", "", page[at:tag.start()]
        at = tag.end()
        if tag[3]:
            name = tag[3].lower()
            # the id of a heading or paragraph is made from its text
            named = " ".join("".join(x[1:]) for x in _NAMED.findall(tag[4] or "")
                             if name not in FLOW or x[0].lower() != "id")
            yield "close" if tag[2] else "open", name, _DIGITS.sub("0", named.lower())
    if at < len(page):
        yield "text", "", page[at:]


def _meaning(name: str) -> str:
    """The word that says what a class, id or role stands for: ``ad`` in ``ad-box``, but ``free`` in ``ad-free``."""
    if _LAYOUT.match(name):
        return ""
    words = [w for w in re.split(r"[\W_]+", name) if w and w != "0"]
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return words[-1] if words else ""


def _aside(name: str, named: str) -> int:
    """0 for an element that may hold article text, 2 for one whose articles are not the page's, else 1."""
    words = set(map(_meaning, named.split()))
    if name == "aside" or not HOLDERS.isdisjoint(words):
        return 2
    return int(name in ASIDE or not MARKS.isdisjoint(words))


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), seed % 2**64) - 2**63


class _Container:
    """An open element that bounds slots: its path, the slot that text now falls into, and its children."""

    def __init__(self, path: int):
        self.path = self.slot = path
        self.children: dict[str, int] = {}

    def child(self, label: str) -> _Container:
        place = self.children[label] = self.children.get(label, 0) + 1
        inner = _Container(_hash(f"{label} {place}", self.path))
        self.slot = _hash("after", inner.path)
        return inner


def blocks(page: str | None) -> list[tuple[int, str, bool]]:
    """``(slot, text, in_article)`` of the blocks of text outside menus, adverts and the like, in page order."""
    found: list[tuple[int, str, bool]] = []
    # name, container, whether in an article element, and how the element or one around it is left out
    opened = [("", _Container(0), False, 0)]
    line: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            found.append((opened[-1][1].slot, text, opened[-1][2]))
        line.clear()

    for kind, name, value in tokens(page or ""):
        _, around, inside, hidden = opened[-1]
        if kind == "text":
            if not hidden:
                line.append(value)
            continue
        if name not in INLINE:
            end_block()
        if kind == "open" and name not in VOID:
            if name not in INLINE:
                _end_open(opened, name)
                _, around, inside, hidden = opened[-1]
            article = name in ("article", "main")
            if article and hidden == 1:
                hidden = 0  # the element before was never closed
            elif not article and name not in ("html", "body") and hidden < 2:
                if not (inside and name == "header"):  # an article's own header has its title
                    hidden = max(hidden, _aside(name, value))
            if hidden and name in INLINE:
                end_block()
            if name not in FLOW:
                around = around if hidden else around.child(f"{name} {value}")
            elif name in INLINE and not hidden:
                continue
            opened.append((name, around, inside or article, hidden))
        elif kind == "close" and any(x[0] == name for x in opened):
            while opened.pop()[0] != name:
                pass
    end_block()
    return found


def _end_open(opened: list[tuple[str, _Container, bool, int]], name: str) -> None:
    """Close the paragraph or list item that the start of the block ``name`` ends."""
    for i in range(len(opened) - 1, 0, -1):
        last = opened[i][0]
        if last == "p" or last == name and name == "li" or {last, name} <= {"dt", "dd"}:
            del opened[i:]
            return
        if last not in INLINE:
            return


_SLOTS = ArrayType(StructType([StructField("slot", LongType()), StructField("text", LongType()),
                               StructField("longest", LongType())]))


@F.pandas_udf(_SLOTS)
def _slots(pages: pd.Series) -> pd.Series:
    rows = []
    for page in pages:
        texts: dict[int, list[str]] = {}
        for slot, text, _ in blocks(page):
            texts.setdefault(slot, []).append(text)
        longest = _hash(max((t for part in texts.values() for t in part), key=len, default=""))
        rows.append([{"slot": k, "text": _hash("\n".join(part)), "longest": longest} for k, part in texts.items()])
    return pd.Series(rows)


def template_texts(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, fixed)`` from ``pages(host, page, html)``: the slots that hold text of the host's template."""
    found = pages.select("host", "page", F.explode(_slots("html")).alias("s")).select("host", "page", "s.*")
    slots = found.groupBy("host", "slot").agg(
        F.sum(F.xxhash64("page").cast("decimal(38,0)")).alias("vector"), F.count(F.lit(1)).alias("pages"),
        (F.min("text") == F.max("text")).alias("same"), (F.min("longest") < F.max("longest")).alias("differ"))
    # slots of equal vectors are on the same pages, so any of them tells about these
    classes = slots.groupBy("host", "vector").agg(
        F.first("pages").alias("pages"), F.first("differ").alias("differ"),
        F.collect_list(F.when(F.col("same"), F.col("slot"))).alias("fixed"))
    return (classes.where(F.col("differ") & (F.size("fixed") > 0) & (F.col("pages") >= least_pages))
            .groupBy("host").agg(F.flatten(F.collect_list("fixed")).alias("fixed")))


def main_text(page: str | None, fixed: frozenset[int]) -> str:
    """The text of ``page`` outside the slots ``fixed`` by its template."""
    kept = [(text, inside) for slot, text, inside in blocks(page) if slot not in fixed]
    marked = sum(len(text) for text, inside in kept if inside)
    most = 2 * marked > sum(len(text) for text, _ in kept)
    return " ".join(text for text, inside in kept if inside or not most)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series, fixed: pd.Series) -> pd.Series:
    return pd.Series([main_text(p, frozenset(f if f is not None else ())) for p, f in zip(pages, fixed)])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html", least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(id, url, text, n_chars)`` for every page; text that fewer than ``least_pages`` share is no template's."""
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^(?:[\w+.-]+:)?//(?:[^/@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("address"),
                        F.col(html_column).alias("html"), host.alias("host"))
    fixed = pin(template_texts(rows.select("host", "page", "html"), least_pages))
    if (fixed.agg(F.sum(F.size("fixed"))).first()[0] or 0) <= MOST_BROADCAST:
        fixed = F.broadcast(fixed)  # otherwise both sides are shuffled and Spark splits a hot host
    text = _main_text("html", "fixed")
    return (rows.join(fixed, "host", "left").select("page", "address", text.alias("text"))
            .select(F.col("page").alias(id_column), F.col("address").alias(url_column), "text",
                    F.length("text").cast("long").alias("n_chars")))
