"""Landed Atom feed pages as tables.

A page is checked and shredded once, on the executors: after one optional byte-order mark
it must be well-formed XML whose root is an Atom ``feed``.  Its elements come out as arrays
of ``(idx, parent, depth, ns, local, attrs, text)`` records -- the feed's own elements, and
one array per entry -- with namespaces resolved to URIs, so prefixes never matter.  All
field extraction is then Spark higher-order functions over those arrays (no shuffle), and
all cross-page work is ordinary joins and windows.

The XML parse is the only Python in the path: Spark's XML reader matches names by literal
prefix and cannot tell a malformed page from an empty one, and both matter here.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

ATOM = "http://www.w3.org/2005/Atom"
OPENSEARCH = "http://schemas.directory.example/opensearch/1.1/"
GD = "http://schemas.directory.example/g/2005"
CONTACT = "http://schemas.directory.example/contact/2008"
SHEETS = "http://schemas.directory.example/spreadsheets/2006"
SHEET_FIELDS = "http://schemas.directory.example/spreadsheets/2006/extended"
ITEMS = "http://base.example.com/ns/1.0"
APPS = "http://schemas.directory.example/apps/2006"

ELEMENT = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("ns", T.StringType()),
        T.StructField("local", T.StringType()),
        T.StructField(
            "attrs",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField("text", T.StringType()),
    ]
)
SHREDDED = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("feed", T.ArrayType(ELEMENT)),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType([T.StructField("position", T.IntegerType()), T.StructField("elements", T.ArrayType(ELEMENT))])
            ),
        ),
    ]
)

BOM = "﻿"
#: Characters of XML whose elements a worker holds at once, unless a single page is longer.
HELD_CHARS = 1 << 20

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed to run the parser.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split(tag: str) -> tuple[str | None, str]:
    if tag.startswith("{"):
        ns, _, local = tag[1:].partition("}")
        return ns, local
    return None, tag


def _flatten(elem: ET.Element, out: list, parent: int, depth: int, with_text: bool = True) -> None:
    """Append an element and all below it in document order; a stack stands in for recursion, so any depth works."""
    stack = [(elem, parent, depth, with_text)]
    while stack:
        elem, parent, depth, with_text = stack.pop()
        idx = len(out)
        ns, local = _split(elem.tag)
        attrs = [{"name": k, "value": v} for k, v in elem.attrib.items()]
        text = "".join(elem.itertext()) if with_text else None
        out.append({"idx": idx, "parent": parent, "depth": depth, "ns": ns, "local": local, "attrs": attrs, "text": text})
        stack += [(child, idx, depth + 1, True) for child in reversed(elem) if isinstance(child.tag, str)]


def shred_document(xml: str | None) -> dict:
    """Status ('ok', 'malformed' or 'not_feed') and the flattened feed and entry elements."""
    if xml is None:
        return {"status": "malformed", "feed": None, "entries": None}
    text = xml[1:] if xml.startswith(BOM) else xml
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return {"status": "malformed", "feed": None, "entries": None}
    if root.tag != f"{{{ATOM}}}feed":
        return {"status": "not_feed", "feed": None, "entries": None}
    feed: list = []
    ns, local = _split(root.tag)
    feed.append({"idx": 0, "parent": -1, "depth": 0, "ns": ns, "local": local,
                 "attrs": [{"name": k, "value": v} for k, v in root.attrib.items()], "text": None})
    entries = []
    for child in root:
        if not isinstance(child.tag, str):
            continue
        if child.tag == f"{{{ATOM}}}entry":
            elems: list = []
            _flatten(child, elems, -1, 0, with_text=False)
            entries.append({"position": len(entries) + 1, "elements": elems})
        else:
            _flatten(child, feed, 0, 1)
    return {"status": "ok", "feed": feed, "entries": entries}


def in_pieces(texts: Iterator[pa.Array], parse: Callable[[str | None], dict], out: pa.DataType) -> Iterator[pa.Array]:
    """Every text parsed, in order, a few at a time.

    The elements of a page take many times the memory of its text, so a worker must not hold
    those of a whole batch of pages.
    """
    for batch in texts:
        held, chars = [], 0
        for text in batch:
            text = text.as_py()
            held.append(parse(text))
            chars += len(text or "")
            if chars >= HELD_CHARS:
                yield pa.array(held, out)
                held, chars = [], 0
        if held or not len(batch):
            yield pa.array(held, out)


@arrow_udf(SHREDDED)
def shred_pages(xml: Iterator[pa.Array]) -> Iterator[pa.Array]:
    yield from in_pieces(xml, shred_document, to_arrow_type(SHREDDED))


DOCUMENT = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("elements", T.ArrayType(ELEMENT))])


def shred_any(xml: str | None) -> dict:
    """Any XML document: whether it is well-formed, and all its elements (root first)."""
    if xml is None:
        return {"ok": False, "elements": None}
    text = xml[1:] if xml.startswith(BOM) else xml
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return {"ok": False, "elements": None}
    out: list = []
    _flatten(root, out, -1, 0)
    return {"ok": True, "elements": out}


@arrow_udf(DOCUMENT)
def shred_documents(xml: Iterator[pa.Array]) -> Iterator[pa.Array]:
    yield from in_pieces(xml, shred_any, to_arrow_type(DOCUMENT))


def kind_of(page_url: Column) -> Column:
    """The path segment after '/feeds/' in the page URL, NULL without one."""
    k = F.regexp_extract(page_url, r"/feeds/([^/?#]+)", 1)
    return F.when(k != "", k)


def shred(pages: DataFrame) -> DataFrame:
    """Pages with ``kind``, ``status``, ``feed`` and ``entries`` columns (the XML text is kept)."""
    return pages.withColumn("kind", kind_of(F.col("page_url"))).withColumn("_s", shred_pages(F.col("xml"))).select(
        "*", "_s.status", "_s.feed", "_s.entries"
    ).drop("_s")


# Field access over flattened elements --------------------------------------------------


def children(elements: Column, ns: str | None, local: str, parent: int | Column = 0) -> Column:
    """Elements with the given namespace and local name whose parent is ``parent``."""
    parent_c = parent if isinstance(parent, Column) else F.lit(parent)
    return F.filter(
        elements,
        lambda e: (e["parent"] == parent_c)
        & (e["local"] == F.lit(local))
        & ((e["ns"] == F.lit(ns)) if ns is not None else e["ns"].isNull()),
    )


def first_child(elements: Column, ns: str | None, local: str, parent: int | Column = 0) -> Column:
    return F.get(children(elements, ns, local, parent), 0)


def attr(element: Column, name: str) -> Column:
    """Attribute value by name ('{uri}local' for namespaced attributes)."""
    return F.get(F.filter(element["attrs"], lambda a: a["name"] == F.lit(name)), 0)["value"]


def trimmed(c: Column) -> Column:
    """Text trimmed of surrounding XML white space (space, tab, CR, LF)."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def child_text(elements: Column, ns: str | None, local: str, parent: int | Column = 0) -> Column:
    return first_child(elements, ns, local, parent)["text"]


def as_int(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def good_pages(pages: DataFrame, latest_only: bool = False) -> DataFrame:
    """Shredded pages that are well-formed Atom feeds; optionally only each URL's latest landing."""
    good = shred(pages).filter(F.col("status") == "ok")
    if latest_only:
        good = latest_landing(good)
    return good


def latest_landing(pages: DataFrame) -> DataFrame:
    """Keep each page URL's row with the latest ``fetched_at`` (ties keep every copy)."""
    latest = pages.groupBy("page_url").agg(F.max("fetched_at").alias("_latest"))
    return pages.join(latest, "page_url").filter(F.col("fetched_at") == F.col("_latest")).drop("_latest")


def entries_of(pages: DataFrame) -> DataFrame:
    """One row per entry of each shredded page: ``position`` and its ``elements``."""
    return pages.select("*", F.explode("entries").alias("_e")).select(
        "*", F.col("_e.position").alias("position"), F.col("_e.elements").alias("elements")
    ).drop("_e", "entries")
