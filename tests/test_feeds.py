"""Feed reading checked against a direct ElementTree walk over the same pages."""

import os
import xml.etree.ElementTree as ET

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from syncweave.functions.times import parse_feed_time
from syncweave.operators import feed_tables
from syncweave.sources import feeds
from syncweave.sources.tables import read_table, schema_of

A = "{http://www.w3.org/2005/Atom}"
OS = "{http://schemas.directory.example/opensearch/1.1/}"


def brute_read(pdf: pd.DataFrame, kind: str) -> list[tuple]:
    out = []
    for row in pdf.itertuples(index=False):
        if f"/feeds/{kind}/" not in row.page_url:
            continue
        text = row.xml[1:] if row.xml.startswith("﻿") else row.xml
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            continue
        if root.tag != f"{A}feed":
            continue

        def num(tag):
            el = root.find(f"{OS}{tag}")
            t = (el.text or "").strip() if el is not None else ""
            return int(t) if t.lstrip("+-").isdigit() else None

        for pos, e in enumerate(root.findall(f"{A}entry"), 1):
            def text_of(tag):
                el = e.find(f"{A}{tag}")
                return "".join(el.itertext()).strip(" \t\r\n") if el is not None else None

            out.append((row.page_url, pos, num("totalResults"), num("startIndex"), text_of("id"), text_of("title"),
                        text_of("updated")))
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("kind", ["videos", "contacts", "events"])
def test_read_feed_matches_direct_parse(spark, scale_dir, kind):
    pages = read_table(spark, scale_dir, "feed_pages")
    got = feed_tables.read_feed(pages, kind).select(
        "page_url", "position", "total_results", "start_index", "entry_id", "title", "updated_text"
    )
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: tuple(str(x) for x in r))
    assert rows == brute_read(pages.toPandas(), kind)


def test_quarantine_reasons(spark):
    pages = spark.createDataFrame(
        [
            # Made-up pages for the test: a good feed behind a byte-order mark, a truncated one,
            # a bare ampersand, and an HTML error page.
            ("https://x/feeds/videos/a", None, "﻿<feed xmlns='http://www.w3.org/2005/Atom'></feed>"),
            ("https://x/feeds/videos/b", None, "<feed xmlns='http://www.w3.org/2005/Atom'><entry>"),
            ("https://x/feeds/videos/c", None, "<feed xmlns='http://www.w3.org/2005/Atom'>a & b</feed>"),
            ("https://x/other", None, "<html><body>error</body></html>"),
            ("https://x/feeds/users/d", None, "<feed><entry/></feed>"),
        ],
        schema_of("feed_pages"),
    ).withColumn("fetched_at", F.current_timestamp())
    got = {r.page_url: (r.kind, r.reason) for r in feed_tables.quarantine_bad_pages(pages).collect()}
    assert got == {
        "https://x/feeds/videos/b": ("videos", "malformed"),
        "https://x/feeds/videos/c": ("videos", "malformed"),
        "https://x/other": (None, "not_feed"),
        "https://x/feeds/users/d": ("users", "not_feed"),
    }


def test_prefixes_do_not_matter(spark):
    # Made-up page: the Atom namespace under a non-default prefix, entries still found.
    xml = (
        "<a:feed xmlns:a='http://www.w3.org/2005/Atom'><a:entry><a:id> x1 </a:id><a:title>T &amp; U</a:title>"
        "<a:updated>2020-01-02</a:updated></a:entry><entry><id>not atom</id></entry></a:feed>"
    )
    pages = spark.createDataFrame([("https://x/feeds/videos/p", None, xml)], schema_of("feed_pages"))
    rows = feed_tables.read_feed(pages, "videos").collect()
    assert [(r.entry_id, r.title, r.updated_text) for r in rows] == [("x1", "T & U", "2020-01-02")]


def test_time_rules(spark):
    cases = {
        "20120102": "1970-08-21 20:55:02",
        "2019-01-01t00:00:00z": "2019-01-01 00:00:00",
        "2021-07-22T16:55:40-07:00": "2021-07-22 23:55:40",
        "2021-07-15 20:14:57": "2021-07-15 20:14:57",
        "2019-02-28": "2019-02-28 00:00:00",
        "2019-02-30": None,
        "2019-01-01T25:00:00Z": None,
        "junk": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r.t: (r.ts.strftime("%Y-%m-%d %H:%M:%S") if r.ts else None) for r in df.select(
        "t", parse_feed_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def brute_chains(pdf: pd.DataFrame) -> dict[str, list[str]]:
    good = {}
    for row in pdf.sort_values("fetched_at").itertuples(index=False):
        text = row.xml[1:] if row.xml.startswith("﻿") else row.xml
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            continue
        if root.tag != f"{A}feed":
            continue
        nxt = [ln.get("href") for ln in root.findall(f"{A}link") if ln.get("rel") == "next"]
        si = root.find(f"{OS}startIndex")
        start = int(si.text.strip()) if si is not None and (si.text or "").strip().isdigit() else None
        good[row.page_url] = (nxt[0] if nxt else None, start)
    chains = {}
    for url, (_, start) in good.items():
        if start != 1:
            continue
        seen, cur = [], url
        while cur is not None and cur in good and cur not in seen:
            seen.append(cur)
            cur = good[cur][0]
        chains[url] = seen
    return chains


def test_collect_pages_follows_chains(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    got = feed_tables.collect_pages(pages).select("start_url", "page_seq", "page_url").distinct().collect()
    chains: dict[str, dict[int, str]] = {}
    for r in got:
        chains.setdefault(r.start_url, {})[r.page_seq] = r.page_url
    expect = brute_chains(pages.toPandas())
    expect = {k: v for k, v in expect.items() if v}
    empty_first = {k for k, v in expect.items() if k not in chains}
    assert {k: [chains[k][i] for i in sorted(chains[k])] for k in chains} == {
        k: v for k, v in expect.items() if k not in empty_first
    }


def test_chain_health_cycle_and_broken(spark):
    def page(url, nxt, start, n):
        link = f"<link rel='next' href='{nxt}'/>" if nxt else ""
        entries = "".join(f"<entry><id>{url}#{i}</id></entry>" for i in range(n))
        return (url, None, f"<feed xmlns='http://www.w3.org/2005/Atom' xmlns:o='http://schemas.directory.example/"
                f"opensearch/1.1/'>{link}<o:startIndex>{start}</o:startIndex><o:totalResults>3</o:totalResults>"
                f"{entries}</feed>")

    rows = [
        page("https://x/feeds/a/1", "https://x/feeds/a/2", 1, 1),
        page("https://x/feeds/a/2", "https://x/feeds/a/3", 2, 1),
        page("https://x/feeds/a/3", None, 3, 1),
        page("https://x/feeds/b/1", "https://x/feeds/b/2", 1, 2),
        page("https://x/feeds/b/2", "https://x/feeds/b/1", 2, 2),
        page("https://x/feeds/c/1", "https://x/feeds/c/9", 1, 1),
    ]
    pages = spark.createDataFrame(rows, schema_of("feed_pages")).withColumn("fetched_at", F.current_timestamp())
    got = {r.start_url: (r.pages, r.entries, r.end_state, r.total_matches)
           for r in feed_tables.chain_health(pages).collect()}
    assert got == {
        "https://x/feeds/a/1": (3, 3, "complete", True),
        "https://x/feeds/b/1": (2, 4, "cycle", False),
        "https://x/feeds/c/1": (1, 1, "broken", False),
    }


def test_long_chain_is_not_capped(spark):
    n = 70
    rows = []
    for i in range(1, n + 1):
        link = f"<link rel='next' href='https://x/feeds/l/{i + 1}'/>" if i < n else ""
        start = "<o:startIndex>1</o:startIndex>" if i == 1 else ""
        rows.append((f"https://x/feeds/l/{i}", None, "<feed xmlns='http://www.w3.org/2005/Atom' "
                     f"xmlns:o='http://schemas.directory.example/opensearch/1.1/'>{link}{start}"
                     f"<entry><id>e{i}</id></entry></feed>"))
    pages = spark.createDataFrame(rows, schema_of("feed_pages")).withColumn("fetched_at", F.current_timestamp())
    got = feed_tables.collect_pages(pages).orderBy("page_seq").collect()
    assert [r.entry_id for r in got] == [f"e{i}" for i in range(1, n + 1)]


def test_write_feed_round_trip(spark, scale_dir):
    from syncweave.operators import feed_writer
    from syncweave.session import scratch_path

    entries = read_table(spark, scale_dir, "media_entries").filter(F.col("kind") == "video")
    folder = scratch_path(spark, "feed-roundtrip")
    feed_writer.write_feed(entries, folder, "video", 25)
    back = feed_writer.written_entries(feed_writer.read_written(spark, folder, "video", 25))
    want = entries.select(
        "entry_id", F.regexp_replace("title", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("title"), "published", "updated"
    )
    got = back.select("entry_id", "title", "published", "updated")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(folder.removeprefix("file:"))


def test_pages_are_parsed_a_few_at_a_time():
    # Made-up pages of a fifth of the held size each, all in one batch.
    pages = [f"<feed xmlns='{feeds.ATOM}'><title>{i}{'x' * (feeds.HELD_CHARS // 5)}</title></feed>" for i in range(20)]
    pieces = list(feeds.in_pieces(iter([pa.array([*pages, None])]), feeds.shred_document, to_arrow_type(feeds.SHREDDED)))
    assert max(map(len, pieces)) <= 5
    found = [row for piece in pieces for row in piece.to_pylist()]
    assert [row["status"] for row in found] == ["ok"] * 20 + ["malformed"]
    assert [int(row["feed"][1]["text"].rstrip("x")) for row in found[:20]] == list(range(20))
