"""Main text of web pages: site templates are found by counting element subtrees per host.

Each page is read into its blocks of text, and every block-level element gets a hash of its
subtree.  Spark counts, per host, on how many different pages a subtree stands; what recurs
on most pages of a host, or of one section of it, is its template and goes.  Elements whose tag, role or class says
what they are (navigation, footers, forms, adverts, comments, ...) go without counting.  A name
alone does not condemn an element that holds the page's heading or its article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm.columns import map_rows
from syncweave.session import land

_markup = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S,
)
_attribute = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_parts = re.compile(r"[^a-z0-9]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup; everything up to the end tag is skipped.
RAW = set("script style textarea title iframe noembed noframes xmp".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
DROPPED = set("nav footer aside button select option menu dialog template noscript object svg canvas audio video head".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words in a class or id that name page furniture.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal "
    "overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus reply replies respond "
    "share sharing social related recommended newsletter subscribe signup login widget toolbar pagination pager skip".split()
)
#: An open element of the first kind ends when one of the second kind starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class _Element:
    __slots__ = ("dropped", "hash", "main", "named", "number", "tag")

    def __init__(self, tag: str, number: int, dropped: bool, main: bool, named: bool = False):
        self.tag, self.number, self.dropped, self.main, self.named = tag, number, dropped, main, named
        self.hash = hashlib.blake2b(tag.encode(), digest_size=8)


def _furniture(tag: str, attributes: str, in_main: bool) -> str | None:
    """'sure' if the element cannot hold the article, 'named' if only its name or a form around it says so."""
    if tag in DROPPED or tag == "header" and not in_main:
        return "sure"
    found = "named" if tag == "form" else None
    if not attributes.strip() or tag in ("html", "body", "main", "h1"):
        return found
    for name, value in _attribute.findall(attributes):
        name, value = name.lower(), html.unescape(value.strip("\"'")).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "sure"
        if name == "role" and value.strip() in DROPPED_ROLES:
            return "sure"
        if name == "style" and "display:none" in value.replace(" ", ""):
            return "sure"
        if name in ("class", "id"):
            words = set(_parts.split(value))
            if words & DROPPED_NAMES or not in_main and "header" in words:
                found = "named"
    return found


def _condemned(named: set[int], blocks: list[tuple[str, list[int], bool]], holders: list[tuple[str, list[int]]]) -> set[int]:
    """The elements of ``named`` that go.

    One stays if it holds a first heading or ``main``, or most of the page's text together with an
    article, or most of it where no heading or article stands outside.
    """
    inside = dict.fromkeys(named, 0)
    for text, around, _ in blocks:
        for n in named.intersection(around):
            inside[n] += len(text)
    every = sum(len(text) for text, _, _ in blocks)
    out = set()
    for n in named:
        held = {tag for tag, around in holders if n in around}
        outside = any(n not in around for _, around in holders)
        if not held & {"h1", "main"} and not (2 * inside[n] > every and (held or not outside)):
            out.add(n)
    return out


def read_page(source: str | None) -> tuple[bool, list[tuple[str, list[int]]]]:
    """Whether the page marks its article, and its text blocks with the subtree hashes around each.

    With an ``article`` or ``main`` element (or role ``main``) only the text in it counts.
    White space inside a block becomes one space; character references are decoded.
    """
    source = source or ""
    stack = [_Element("", 0, False, False)]
    hashes: list[int] = [0]
    blocks: list[tuple[str, list[int], bool]] = []
    pending: list[str] = []
    named: set[int] = set()
    holders: list[tuple[str, list[int]]] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        top = stack[-1]
        if text and not top.dropped:
            for e in stack:
                e.hash.update(text.encode("utf-8", "surrogatepass") + b"\n")
            blocks.append((text, [e.number for e in stack[1:] if e.number], top.main))

    def close(at: int) -> None:
        flush()
        while len(stack) > at:
            e = stack.pop()
            if e.number:
                hashes[e.number] = int.from_bytes(e.hash.digest(), "little", signed=True)

    at = 0
    while at < len(source):
        m = _markup.search(source, at)
        if not stack[-1].dropped:
            pending.append(source[at : m.start() if m else len(source)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if found and tag in INLINE and not stack[found].dropped:
                if all(e.tag in INLINE for e in stack[found:]):
                    del stack[found:]
            elif found:
                close(found)
            elif tag not in INLINE:
                flush()
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        top = stack[-1]
        main = top.main or tag in ("article", "main") or bool(re.search(r"\brole\s*=\s*[\"']?main\b", m[3] or m[6] or ""))
        kind = _furniture(tag, m[3] or m[6] or "", main)
        dropped = top.dropped or kind == "sure" or kind == "named" and tag in INLINE
        if tag in INLINE:
            if not (m[3] or m[6] or "").endswith("/"):
                stack.append(_Element(tag, 0, dropped, top.main))
            continue
        flush()
        if tag in VOID:
            continue
        ends = {"p"} if tag not in CLOSED_BY else {"p", *(t for t, by in CLOSED_BY.items() if tag in by)}
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                close(i)
                break
            if stack[i].tag not in INLINE:
                break
        top = stack[-1]
        hashes.append(0)
        stack.append(_Element(tag, len(hashes) - 1, top.dropped or dropped, main, kind == "named"))
        if kind == "named" and not stack[-1].dropped:
            named.add(len(hashes) - 1)
        elif tag in ("article", "main", "h1") and not stack[-1].dropped:
            holders.append((tag, [e.number for e in stack if e.named]))
    close(1)
    if named:
        gone = _condemned(named, blocks, holders)
        blocks = [b for b in blocks if gone.isdisjoint(b[1])]
    marked = any(main for _, _, main in blocks)
    return marked, [(text, [hashes[n] for n in around]) for text, around, main in blocks if main or not marked]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """(row, page_id, url, sites, marked, blocks) per page; ``sites`` are its host and the section of it; ``row`` names the page row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                read = [read_page(h if isinstance(h, str) else None) for h in part["html"]]
                out = part.drop(columns="html")
                out["marked"] = [m for m, _ in read]
                out["blocks"] = [[{"text": t, "around": a} for t, a in b] for _, b in read]
                yield out

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    section = F.concat(host, F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^/?#]+/)", 1))
    rows = pages.select(F.xxhash64("page_id", "url", "html").alias("row"), "page_id", "url", F.array_distinct(F.array(host, section)).alias("sites"), "html")
    return map_rows(
        rows,
        run,
        "row BIGINT, page_id BIGINT, url STRING, sites ARRAY<STRING>, marked BOOLEAN, blocks ARRAY<STRUCT<text: STRING, around: ARRAY<BIGINT>>>",
        key="page_id",
    )


def templates(parsed: DataFrame, least_pages: int, share: float, marked_share: float) -> DataFrame:
    """(row, gone): for pages that hold template subtrees of their host, the hashes of these.

    Each section of a host counts as a host too, so that a layout of few pages is found.
    Pages of a host with the same text count once, so copies of an article are no template.
    """
    text = F.xxhash64(F.transform("blocks", lambda b: b["text"]))
    found = parsed.select(
        "row", F.explode("sites").alias("host"), "marked", text.alias("page"), F.array_distinct(F.flatten(F.transform("blocks", lambda b: b["around"]))).alias("trees")
    )
    totals = found.groupBy("host", "marked", "page").agg(F.lit(1).alias("one")).groupBy("host", "marked").agg(F.sum("one").alias("pages"))
    posts = found.select("row", "host", "marked", "page", F.explode("trees").alias("tree"))
    held = posts.select("host", "marked", "tree", "page").distinct().groupBy("host", "marked", "tree").agg(F.count(F.lit(1)).alias("n"))
    often = held.where(F.col("n") >= least_pages).join(totals, ["host", "marked"])
    often = often.where(F.col("n") >= F.when(F.col("marked"), marked_share).otherwise(share) * F.col("pages"))
    return posts.join(often.select("host", "marked", "tree"), ["host", "marked", "tree"]).groupBy("row").agg(F.collect_set("tree").alias("gone"))


def main_text(pages: DataFrame, least_pages: int = 5, share: float = 0.5, marked_share: float = 0.9) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html).

    A subtree is a template if it stands on at least ``least_pages`` different pages of its
    host, or of a section of it, and on ``share`` of them; inside a marked article it takes ``marked_share``, since
    articles may quote each other.  NULL or empty html gives an empty text.
    """
    parsed = land(parsed_pages(pages), "parsed-pages")
    gone = land(templates(parsed, least_pages, share, marked_share), "templates")
    stays = lambda b: ~F.arrays_overlap(b["around"], F.coalesce("gone", F.array().cast("array<bigint>")))
    text = F.array_join(F.transform(F.filter("blocks", stays), lambda b: b["text"]), " ")
    return parsed.join(gone, "row", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
