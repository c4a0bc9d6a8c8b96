"""Kind-specific feed queries checked against direct ElementTree walks of the same pages."""

import datetime as dt
import math
import xml.etree.ElementTree as ET

from syncweave.operators import feed_tables
from syncweave.sources.tables import read_table, schema_of

A = "{http://www.w3.org/2005/Atom}"
OS = "{http://schemas.directory.example/opensearch/1.1/}"
GS = "{http://schemas.directory.example/spreadsheets/2006}"
GSX = "{http://schemas.directory.example/spreadsheets/2006/extended}"
APPS = "{http://schemas.directory.example/apps/2006}"
GD = "{http://schemas.directory.example/g/2005}"
WS = " \t\r\n"


def good_roots(pdf, kind, latest=False):
    rows = [r for r in pdf.itertuples(index=False) if f"/feeds/{kind}/" in r.page_url]
    out = []
    for r in rows:
        text = r.xml[1:] if r.xml.startswith("﻿") else r.xml
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            continue
        if root.tag == f"{A}feed":
            out.append((r, root))
    if latest:
        best = {}
        for r, root in out:
            if r.page_url not in best or r.fetched_at > best[r.page_url][0].fetched_at:
                best[r.page_url] = (r, root)
        out = list(best.values())
    return out


def text(el):
    return "".join(el.itertext()).strip(WS) if el is not None else None


def test_cell_feed_values(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    want = {}
    for r, root in good_roots(pages.toPandas(), "cells"):
        fid = text(root.find(f"{A}id"))
        si = root.find(f"{OS}startIndex")
        si = int(si.text.strip()) if si is not None and si.text.strip().isdigit() else -1
        for pos, e in enumerate(root.findall(f"{A}entry"), 1):
            cell = e.find(f"{GS}cell")
            num = cell.get("numericValue") if cell is not None else None
            try:
                num = float(num) if num is not None and math.isfinite(float(num)) else None
            except ValueError:
                num = None
            key = (fid, text(e.find(f"{A}title")))
            order = (r.fetched_at, si, pos)
            val = (int(cell.get("row")), int(cell.get("col")), cell.get("inputValue"), num, "".join(cell.itertext()))
            if key not in want or order > want[key][0]:
                want[key] = (order, val)
    got = {(r.feed_id, r.cell): (r.row_no, r.col_no, r.input_value, r.numeric_value, r.display_value)
           for r in feed_tables.cell_feed_values(pages).collect()}
    assert got == {k: v for k, (_, v) in want.items()}


def test_sheet_rows(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    want = {}
    for r, root in good_roots(pages.toPandas(), "list", latest=True):
        for pos, e in enumerate(root.findall(f"{A}entry"), 1):
            fields = {}
            for c in e:
                if c.tag.startswith(GSX):
                    fields[c.tag[len(GSX):]] = "".join(c.itertext())
            want[(r.page_url, pos)] = (text(e.find(f"{A}id")).rsplit("/", 1)[-1], text(e.find(f"{A}title")), fields)
    got = {(r.page_url, r.position): (r.row_id, r.title, dict(r.fields)) for r in feed_tables.sheet_rows(pages).collect()}
    assert got == want


def test_directory_memberships(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    pdf = pages.toPandas()
    users, nicks, recips = {}, {}, set()
    for _, root in good_roots(pdf, "users", latest=True):
        for e in root.findall(f"{A}entry"):
            dom = text(e.find(f"{A}id")).split("/a/feeds/")[1].split("/")[0]
            login, name = e.find(f"{APPS}login"), e.find(f"{APPS}name")
            users[(dom, login.get("userName"))] = (name.get("givenName"), name.get("familyName")) if name is not None else (None, None)
    for _, root in good_roots(pdf, "nicknames", latest=True):
        for e in root.findall(f"{A}entry"):
            dom = text(e.find(f"{A}id")).split("/a/feeds/")[1].split("/")[0]
            nicks.setdefault((dom, e.find(f"{APPS}login").get("userName")), set()).add(e.find(f"{APPS}nickname").get("name"))
    for _, root in good_roots(pdf, "recipients", latest=True):
        for e in root.findall(f"{A}entry"):
            eid = text(e.find(f"{A}id"))
            dom = eid.split("/a/feeds/")[1].split("/")[0]
            lst = eid.split("emailList/2.0/")[1].split("/")[0]
            recips.add((dom, lst, e.find(f"{GD}who").get("email").lower()))
    keys = set(users) | set(nicks)
    want = {}
    for dom, user in keys:
        lists = sorted({lst for d, lst, addr in recips if d == dom and addr == f"{user}@{dom}".lower()})
        names = users.get((dom, user), (None, None))
        want[(dom, user)] = ((dom, user) in users, names[0], names[1], sorted(nicks.get((dom, user), set())), lists)
    got = {(r.domain, r.username): (r.in_directory, r.given_name, r.family_name, list(r.nicknames), list(r.lists))
           for r in feed_tables.directory_memberships(pages).collect()}
    assert got == want


CONTACT = "{http://schemas.directory.example/contact/2008}"


def test_read_contact_feed(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    want = {}
    for r, root in good_roots(pages.toPandas(), "contacts", latest=True):
        for pos, e in enumerate(root.findall(f"{A}entry"), 1):
            eid = text(e.find(f"{A}id"))
            name, org = e.find(f"{GD}name"), e.find(f"{GD}organization")
            email, phone = e.find(f"{GD}email"), e.find(f"{GD}phoneNumber")
            site = [w for w in e.findall(f"{CONTACT}website") if w.get("rel") == "profile"]

            def after_hash(v):
                return v.rsplit("#", 1)[1] if v and "#" in v else None

            want[(r.page_url, pos)] = (
                eid.rsplit("/", 1)[1] if "/" in eid else None,
                e.get(f"{GD}etag"),
                text(name.find(f"{GD}givenName")) if name is not None else None,
                text(name.find(f"{GD}familyName")) if name is not None else None,
                text(org.find(f"{GD}orgName")) if org is not None else None,
                email.get("address") if email is not None else None,
                after_hash(email.get("rel")) if email is not None else None,
                email is not None and email.get("primary") == "true",
                text(phone),
                after_hash(phone.get("rel")) if phone is not None else None,
                site[0].get("href") if site else None,
            )
    got = {
        (r.page_url, r.position): (r.remote_id, r.etag, r.given_name, r.family_name, r.org_name, r.email,
                                   r.email_label, r.email_primary, r.phone, r.phone_label, r.profile_url)
        for r in feed_tables.read_contact_feed(pages).collect()
    }
    assert got == want


def test_record_sections(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    want = {}
    for r, root in good_roots(pages.toPandas(), "health", latest=True):
        for e in root.findall(f"{A}entry"):
            eid = text(e.find(f"{A}id"))
            body = next((x for x in e.iter() if x.tag.split("}")[-1] == "Body"), None)
            if body is None:
                continue
            sec = next((x for x in body if x.tag.split("}")[-1] == "Problems"), None)
            if sec is None:
                continue
            for seq, item in enumerate(list(sec), 1):
                def sub(parent, name):
                    return next((x for x in parent if x.tag.split("}")[-1] == name), None) if parent is not None else None

                d, s = sub(sub(item, "Description"), "Text"), sub(sub(item, "Status"), "Text")
                want[(r.page_url, eid, seq)] = (item.tag.split("}")[-1], text(d), text(s))
    got = {(r.page_url, r.entry_id, r.item_seq): (r.item_name, r.description, r.status)
           for r in feed_tables.record_sections(pages, "Conditions").collect()}
    assert got == want and len(got) > 0


G = "{http://base.example.com/ns/1.0}"


def test_item_attributes(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    want = set()
    for r, root in good_roots(pages.toPandas(), "items", latest=True):
        for e in root.findall(f"{A}entry"):
            eid = text(e.find(f"{A}id"))
            item_type = text(e.find(f"{G}item_type"))
            seen = {}
            for c in e:
                if c.tag.startswith(G):
                    name = c.tag[len(G):]
                    seen[name] = seen.get(name, 0) + 1
                    want.add((r.page_url, eid, item_type, name, c.get("type"), text(c), seen[name]))
    got = {(r.page_url, r.entry_id, r.item_type, r.name, r.type, r.value, r.seq)
           for r in feed_tables.item_attributes(pages).collect()}
    assert got == want and len(got) > 0


def test_summarize_errors(spark, scale_dir):
    from syncweave.operators import reports

    receipts = read_table(spark, scale_dir, "sync_receipts")
    failed = {tuple(r) for r in receipts.filter("NOT ok").collect()}
    items = []
    for rec in failed:
        run_id, queue_id, xml = rec[0], rec[1], rec[6]
        try:
            errors = [x for x in ET.fromstring(xml).iter() if x.tag.split("}")[-1] == "error"] if xml else []
        except ET.ParseError:
            errors = []
        if not errors:
            items.append((run_id, queue_id, None, "unparsed", None))
        for x in errors:
            code = x.get("errorCode")
            code = int(code) if code is not None and code.strip().lstrip("+-").isdigit() else None
            items.append((run_id, queue_id, code, x.get("reason"), x.get("invalidInput")))
    want = {}
    for run_id, queue_id, code, reason, invalid in items:
        pairs, n, sample = want.get((code, reason), (set(), 0, None))
        pairs.add((run_id, queue_id))
        if invalid is not None and (sample is None or invalid < sample):
            sample = invalid
        want[(code, reason)] = (pairs, n + 1, sample)
    got = {(r.error_code, r.reason): (r.receipts, r.items, r.sample_input)
           for r in reports.summarize_errors(receipts).collect()}
    assert got == {k: (len(p), n, s) for k, (p, n, s) in want.items()}


def test_verify_directory_and_key_pages(spark, scale_dir):
    pages = read_table(spark, scale_dir, "feed_pages")
    state = read_table(spark, scale_dir, "sync_state").toPandas()
    entry_ids = {r.remote_id for r in feed_tables.read_contact_feed(pages).collect() if r.remote_id is not None}
    held = set(state["remote_id"].dropna())
    want = {(rid, None, "orphan_entry") for rid in entry_ids - held}
    for row in state.itertuples(index=False):
        if row.remote_id not in (None, "", "0") and isinstance(row.remote_id, str) and row.remote_id not in entry_ids:
            want.add((row.remote_id, int(row.contact_id), "missing_entry"))
    got = {(r.remote_id, r.contact_id, r.issue)
           for r in feed_tables.verify_directory(read_table(spark, scale_dir, "sync_state"),
                                                 feed_tables.read_contact_feed(pages)).collect()}
    assert got == want

    users, nicknames, _ = feed_tables.directory_accounts(pages)
    names = [(r.domain, r.nickname) for r in nicknames.collect() if r.nickname is not None]
    if names:
        domain = min(d for d, _ in names)
        expect = sorted({n for d, n in names if d == domain and n >= "m"})[:5]
        got = [r.name for r in feed_tables.page_from_key(pages, "nickname", domain, "m", 5).orderBy("rank").collect()]
        assert got == expect


def test_record_section_with_very_many_items(spark):
    """A made-up care record; looking through all of it for every item would take hours."""
    n = 5000
    items = "".join(f"<Problem><Description><Text> p{i} </Text></Description><Status><Text>s{i}</Text></Status></Problem>" for i in range(n))
    xml = f"<feed xmlns='http://www.w3.org/2005/Atom'><entry><id>r</id><Body><Problems>{items}</Problems><Alerts><Alert/></Alerts></Body></entry></feed>"
    pages = spark.createDataFrame([("http://h/feeds/health/1", dt.datetime(2024, 1, 1), xml)], schema_of("feed_pages"))
    found = feed_tables.record_sections(pages, "Conditions").orderBy("item_seq").collect()
    assert [(r.item_seq, r.item_name, r.description, r.status) for r in found] == [(i + 1, "Problem", f"p{i}", f"s{i}") for i in range(n)]
