"""Operators over landed Atom feed pages: entries, quarantine, page chains, sheets, catalogue
items, care records, accounts and the contact directory read back.

Pages are shredded once (``syncweave.sources.feeds``); every field below is a higher-order
function over the shredded element arrays, and every cross-page question is a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.functions.presence import extract_remote_id, is_present
from syncweave.functions.times import parse_feed_time
from syncweave.session import cut_lineage
from syncweave.sources.feeds import (
    kind_of,
    APPS,
    ATOM,
    CONTACT,
    GD,
    ITEMS,
    OPENSEARCH,
    SHEET_FIELDS,
    SHEETS,
    as_int,
    attr,
    child_text,
    children,
    entries_of,
    first_child,
    good_pages,
    shred,
    trimmed,
)

ENTRY_COLUMNS = (
    "page_url",
    "fetched_at",
    "position",
    "total_results",
    "start_index",
    "items_per_page",
    "entry_id",
    "title",
    "updated_text",
    "updated",
)


def page_fields(pages: DataFrame) -> DataFrame:
    """Adds the feed's openSearch figures, its own id and its first next link."""
    feed = F.col("feed")
    next_link = F.get(
        F.filter(children(feed, ATOM, "link"), lambda e: attr(e, "rel") == F.lit("next")), 0
    )
    return pages.select(
        "*",
        as_int(child_text(feed, OPENSEARCH, "totalResults")).alias("total_results"),
        as_int(child_text(feed, OPENSEARCH, "startIndex")).alias("start_index"),
        as_int(child_text(feed, OPENSEARCH, "itemsPerPage")).alias("items_per_page"),
        trimmed(child_text(feed, ATOM, "id")).alias("feed_id"),
        attr(next_link, "href").alias("next_href"),
        next_link.isNotNull().alias("has_next"),
    )


def entry_rows(pages: DataFrame) -> DataFrame:
    """One row per entry of shredded good pages, with read_feed's columns and the element array."""
    rows = entries_of(page_fields(pages))
    els = F.col("elements")
    updated_text = trimmed(child_text(els, ATOM, "updated"))
    return rows.select(
        "*",
        trimmed(child_text(els, ATOM, "id")).alias("entry_id"),
        trimmed(child_text(els, ATOM, "title")).alias("title"),
        updated_text.alias("updated_text"),
        parse_feed_time(updated_text).alias("updated"),
    )


def read_feed(pages: DataFrame, kind: str) -> DataFrame:
    """Entry rows of every good page of one kind; a page landed twice gives its entries twice."""
    good = good_pages(pages.filter(kind_of(F.col("page_url")) == kind)).filter(F.col("kind") == kind)
    return entry_rows(good).select(*ENTRY_COLUMNS)


def quarantine_bad_pages(pages: DataFrame, keep_xml: bool = False) -> DataFrame:
    """Pages that are not well-formed Atom feeds, with the reason ('malformed' or 'not_feed')."""
    bad = shred(pages).filter(F.col("status") != "ok")
    cols = [
        "page_url",
        "fetched_at",
        "kind",
        F.col("status").alias("reason"),
        F.char_length("xml").cast("int").alias("xml_length"),
    ]
    if keep_xml:
        cols.append("xml")
    return bad.select(*cols)


def feed_times(pages: DataFrame) -> DataFrame:
    """Every distinct entry update text of good pages, with its UTC reading and whether it is a time."""
    good = good_pages(pages)
    texts = entry_rows(good).select(F.col("updated_text").alias("text")).filter(F.col("text").isNotNull()).distinct()
    ts = parse_feed_time(F.col("text"))
    return texts.select("text", ts.alias("ts"), ts.isNotNull().alias("ok"))


# Page chains ---------------------------------------------------------------------------


def chain_nodes(pages: DataFrame) -> DataFrame:
    """Good pages, latest landing per URL, with the URL their next link points at (if any)."""
    good = page_fields(good_pages(pages, latest_only=True)).dropDuplicates(["page_url"])
    return good.select(
        "page_url", "fetched_at", "kind", "start_index", "total_results", "has_next", "next_href", "feed", "entries"
    )


def walk_chains(nodes: DataFrame) -> DataFrame:
    """(start_url, page_seq, page_url) for every page reached from each start page (startIndex 1).

    Pointer doubling: round k extends every live walk by ``2**k`` pages at once through a jump
    table ``page -> page 2**k steps on``, and squares the table.  A walk stops at a page with
    no good successor, and is cut at its first repeated page.  Rounds grow with the log of
    the longest chain; each round's tables are checkpointed to keep plans short.
    """
    succ = cut_lineage(
        nodes.join(nodes.select(F.col("page_url").alias("next_href")), "next_href", "left_semi").select(
            F.col("page_url").alias("p"), F.col("next_href").alias("q")
        )
    )
    jump = succ
    walk = cut_lineage(
        nodes.filter(F.col("start_index") == 1).select(
            F.col("page_url").alias("start_url"), F.lit(1).cast("bigint").alias("page_seq"), F.col("page_url")
        )
    )
    step = 1
    while True:
        # Walks still open: their last page has a successor and no page repeats yet.
        tails = walk.groupBy("start_url").agg(
            F.max_by("page_url", "page_seq").alias("tail"),
            F.max("page_seq").alias("last_seq"),
            (F.count(F.lit(1)) > F.count_distinct("page_url")).alias("repeated"),
        )
        live = tails.filter(~F.col("repeated")).join(succ, F.col("tail") == F.col("p")).select("start_url")
        if live.isEmpty():
            break
        ext = (
            walk.join(live, "start_url", "left_semi")
            .join(jump, F.col("page_url") == F.col("p"))
            .select("start_url", (F.col("page_seq") + F.lit(step)).alias("page_seq"), F.col("q").alias("page_url"))
        )
        walk = cut_lineage(walk.unionByName(ext))
        jump = cut_lineage(
            jump.alias("x")
            .join(jump.alias("y"), F.col("x.q") == F.col("y.p"))
            .select(F.col("x.p").alias("p"), F.col("y.q").alias("q"))
        )
        step *= 2
    # Cut each walk at its first repeated page.
    first_seen = walk.groupBy("start_url", "page_url").agg(F.min("page_seq").alias("_first"))
    repeats = (
        walk.join(first_seen, ["start_url", "page_url"])
        .filter(F.col("page_seq") > F.col("_first"))
        .groupBy("start_url")
        .agg(F.min("page_seq").alias("_cut"))
    )
    cut = walk.join(repeats, "start_url", "left").filter(F.col("_cut").isNull() | (F.col("page_seq") < F.col("_cut")))
    return cut.select("start_url", F.col("page_seq").cast("int").alias("page_seq"), "page_url")


def collect_pages(pages: DataFrame) -> DataFrame:
    """Entries of every page of every chain, in chain and page order, without deduplicating."""
    nodes = cut_lineage(chain_nodes(pages))
    walks = walk_chains(nodes)
    entries = entry_rows(nodes.select("page_url", "fetched_at", "kind", "feed", "entries")).select(
        "page_url", "position", "entry_id"
    )
    return walks.join(entries, "page_url").select("start_url", "page_seq", "page_url", "position", "entry_id")


def chain_health(pages: DataFrame) -> DataFrame:
    """Per start page: pages and entries reached, how the chain ends, and the stated total."""
    nodes = cut_lineage(chain_nodes(pages).withColumn("n_entries", F.size("entries")).drop("feed", "entries"))
    walks = walk_chains(nodes)
    per = walks.join(nodes.select("page_url", "n_entries", "has_next", "next_href"), "page_url")
    agg = per.groupBy("start_url").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n_entries").cast("bigint").alias("entries"),
        F.max_by(F.struct("has_next", "next_href"), "page_seq").alias("_last"),
    )
    # The last page points back into its own chain: a join on (chain, page), no gathered lists.
    in_chain = walks.select(
        "start_url", F.col("page_url").alias("_next_href"), F.lit(True).alias("_in_chain")
    ).distinct()
    agg = agg.withColumn("_next_href", F.col("_last.next_href")).join(
        in_chain, ["start_url", "_next_href"], "left"
    ).drop("_next_href")
    good_urls = nodes.select(F.col("page_url").alias("_target"), F.lit(True).alias("_good"))
    agg = agg.join(good_urls, F.col("_last.next_href") == F.col("_target"), "left")
    end_state = (
        F.when(~F.col("_last.has_next"), "complete")
        .when(F.coalesce(F.col("_in_chain"), F.lit(False)), "cycle")
        .when(F.col("_good").isNull(), "broken")
        .otherwise("cycle")
    )
    starts = nodes.select(F.col("page_url").alias("start_url"), "kind", F.col("total_results").alias("stated_total"))
    out = agg.join(starts, "start_url")
    return out.select(
        "start_url",
        "kind",
        "pages",
        "entries",
        end_state.alias("end_state"),
        "stated_total",
        F.when(F.col("stated_total").isNotNull(), F.col("entries") == F.col("stated_total")).alias("total_matches"),
    )


# Sheets --------------------------------------------------------------------------------


def cell_feed_values(pages: DataFrame) -> DataFrame:
    """One row per (feed, cell title): the cell of its last entry by (fetched_at, startIndex, position)."""
    good = good_pages(pages.filter(kind_of(F.col("page_url")) == "cells")).filter(F.col("kind") == "cells")
    rows = entry_rows(good)
    cell = first_child(F.col("elements"), SHEETS, "cell")
    vals = rows.select(
        "feed_id",
        F.col("title").alias("cell"),
        F.struct("fetched_at", "start_index", "position").alias("_order"),
        F.struct(
            as_int(attr(cell, "row")).alias("row_no"),
            as_int(attr(cell, "col")).alias("col_no"),
            attr(cell, "inputValue").alias("input_value"),
            _number(attr(cell, "numericValue")).alias("numeric_value"),
            cell["text"].alias("display_value"),
        ).alias("_v"),
    )
    last = vals.groupBy("feed_id", "cell").agg(F.max_by("_v", "_order").alias("_v"))
    return last.select("feed_id", "cell", "_v.*")


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text: Column) -> Column:
    """A finite number written in decimal or exponent notation, else NULL ('NaN' is not a number)."""
    t = trimmed(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def _last_per_key(pairs: Column) -> Column:
    """Keep, for each key, only its last (key, value) pair."""
    return F.filter(
        pairs,
        lambda x, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))), lambda y: y["key"] == x["key"]),
    )


def sheet_rows(pages: DataFrame) -> DataFrame:
    """Sheet row feeds as records: row id, title and a field map (the last of a repeated name wins)."""
    return sheet_entries(pages).drop("sheet_url")


def sheet_entries(pages: DataFrame) -> DataFrame:
    """Sheet rows with ``sheet_url``, the part of their entry id before the row id."""
    good = good_pages(pages.filter(kind_of(F.col("page_url")) == "list"), latest_only=True).filter(
        F.col("kind") == "list"
    )
    rows = entry_rows(good)
    fields = F.transform(
        F.filter(F.col("elements"), lambda e: (e["parent"] == 0) & (e["ns"] == F.lit(SHEET_FIELDS))),
        lambda e: F.struct(e["local"].alias("key"), F.coalesce(e["text"], F.lit("")).alias("value")),
    )
    return rows.select(
        "page_url",
        "position",
        F.regexp_extract(F.col("entry_id"), r"^(.*)/[^/]*$", 1).alias("sheet_url"),
        F.regexp_extract(F.col("entry_id"), r"([^/]*)$", 1).alias("row_id"),
        "title",
        F.map_from_entries(_last_per_key(fields)).alias("fields"),
    )


# Catalogue items and care records ------------------------------------------------------


def item_attributes(pages: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Every value of the named catalogue attributes, with its declared type and the item type."""
    good = good_pages(pages.filter(kind_of(F.col("page_url")) == "items"), latest_only=True).filter(
        F.col("kind") == "items"
    )
    rows = entry_rows(good)
    els = F.col("elements")
    attrs = F.filter(els, lambda e: (e["parent"] == 0) & (e["ns"] == F.lit(ITEMS)))
    numbered = F.transform(
        attrs,
        lambda x, i: F.struct(
            x.alias("e"),
            (F.size(F.filter(F.slice(attrs, 1, i), lambda y: y["local"] == x["local"])) + 1).alias("seq"),
        ),
    )
    out = rows.select(
        "page_url",
        "entry_id",
        trimmed(child_text(els, ITEMS, "item_type")).alias("item_type"),
        F.explode(numbered).alias("a"),
    ).select(
        "page_url",
        "entry_id",
        "item_type",
        F.col("a.e.local").alias("name"),
        attr(F.col("a.e"), "type").alias("type"),
        trimmed(F.col("a.e.text")).alias("value"),
        F.col("a.seq").cast("int").alias("seq"),
    )
    if names is not None:
        out = out.filter(F.col("name").isin(*list(names)))
    return out


# Section aliases of care records: requested name -> stored section name.
SECTION_ALIASES = {"Conditions": "Problems", "Allergies": "Alerts", "TestResults": "Results", "LabResults": "Results"}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once and not for every element that a filter in ``use`` looks at."""
    return F.get(F.transform(F.array(value), use), 0)


def _local_child(els: Column, parent: Column, local: str) -> Column:
    return F.get(F.filter(els, lambda e: (e["parent"] == parent) & (e["local"] == F.lit(local))), 0)


def record_sections(pages: DataFrame, category: str) -> DataFrame:
    """The items of one section of every embedded care record, with description and status."""
    section = SECTION_ALIASES.get(category, category)
    good = good_pages(pages.filter(kind_of(F.col("page_url")) == "health"), latest_only=True).filter(
        F.col("kind") == "health"
    )
    rows = entry_rows(good)
    els = F.col("elements")
    body = F.get(F.filter(els, lambda e: e["local"] == F.lit("Body")), 0)["idx"]
    items = _bound(body, lambda b: _bound(_local_child(els, b, section)["idx"], lambda s: F.filter(els, lambda e: e["parent"] == s)))
    # What an item holds stands between it and the next one.
    after = lambda found, i: F.coalesce(F.get(found, i + 1)["idx"], F.size(els))
    held = lambda found: F.transform(
        found, lambda e, i: F.struct(e["idx"].alias("idx"), e["local"].alias("local"), F.slice(els, e["idx"] + 1, after(found, i) - e["idx"]).alias("own"))
    )
    exploded = rows.select("page_url", "entry_id", F.posexplode(_bound(items, held)).alias("pos", "item"))

    def text_of(name: str) -> Column:
        return _bound(_local_child(F.col("item.own"), F.col("item.idx"), name)["idx"], lambda at: _local_child(F.col("item.own"), at, "Text")["text"])

    return exploded.select(
        "page_url",
        "entry_id",
        F.lit(section).alias("section"),
        (F.col("pos") + 1).cast("int").alias("item_seq"),
        F.col("item.local").alias("item_name"),
        trimmed(text_of("Description")).alias("description"),
        trimmed(text_of("Status")).alias("status"),
    )


# Accounts ------------------------------------------------------------------------------


def _kind_rows(pages: DataFrame, kind: str) -> DataFrame:
    good = good_pages(pages.filter(kind_of(F.col("page_url")) == kind), latest_only=True).filter(
        F.col("kind") == kind
    )
    return entry_rows(good)


def _domain(entry_id: Column) -> Column:
    d = F.regexp_extract(entry_id, r"/a/feeds/([^/]+)", 1)
    return F.when(d != "", d)


def directory_accounts(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(users, nicknames, recipients) read from landed account feeds, latest landing per page."""
    els = F.col("elements")
    users = _kind_rows(pages, "users").select(
        _domain(F.col("entry_id")).alias("domain"),
        attr(first_child(els, APPS, "login"), "userName").alias("username"),
        attr(first_child(els, APPS, "name"), "givenName").alias("given_name"),
        attr(first_child(els, APPS, "name"), "familyName").alias("family_name"),
    )
    nicknames = _kind_rows(pages, "nicknames").select(
        _domain(F.col("entry_id")).alias("domain"),
        attr(first_child(els, APPS, "nickname"), "name").alias("nickname"),
        attr(first_child(els, APPS, "login"), "userName").alias("username"),
    )
    list_name = F.regexp_extract(F.col("entry_id"), r"emailList/2\.0/([^/]+)", 1)
    recipients = _kind_rows(pages, "recipients").select(
        _domain(F.col("entry_id")).alias("domain"),
        F.when(list_name != "", list_name).alias("list_name"),
        attr(first_child(els, GD, "who"), "email").alias("recipient"),
    )
    return users, nicknames, recipients


def directory_memberships(pages: DataFrame) -> DataFrame:
    """Per (domain, username): whether the account exists, its names, nicknames and lists."""
    users, nicknames, recipients = directory_accounts(pages)
    users = users.filter(F.col("username").isNotNull()).dropDuplicates(["domain", "username"])
    keys = users.select("domain", "username").unionByName(
        nicknames.filter(F.col("username").isNotNull()).select("domain", "username")
    ).distinct()
    nick = nicknames.filter(F.col("nickname").isNotNull()).groupBy("domain", "username").agg(
        F.sort_array(F.collect_set("nickname")).alias("nicknames")
    )
    lists = (
        recipients.filter(F.col("list_name").isNotNull() & F.col("recipient").isNotNull())
        .select("domain", "list_name", F.lower("recipient").alias("_addr"))
        .distinct()
    )
    member_of = (
        keys.join(lists, (keys["domain"] == lists["domain"]) & (
            F.lower(F.concat(keys["username"], F.lit("@"), keys["domain"])) == lists["_addr"]
        ))
        .select(keys["domain"], keys["username"], "list_name")
        .groupBy("domain", "username")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    out = (
        keys.join(users.withColumn("in_directory", F.lit(True)), ["domain", "username"], "left")
        .join(nick, ["domain", "username"], "left")
        .join(member_of, ["domain", "username"], "left")
    )
    empty = F.array().cast("array<string>")
    return out.select(
        "domain",
        "username",
        F.coalesce("in_directory", F.lit(False)).alias("in_directory"),
        "given_name",
        "family_name",
        F.coalesce("nicknames", empty).alias("nicknames"),
        F.coalesce("lists", empty).alias("lists"),
    )


def account_names(pages: DataFrame, entity: str, domain: str) -> DataFrame:
    """Distinct names of one entity type ('user', 'nickname', 'list' or 'recipient') in a domain."""
    users, nicknames, recipients = directory_accounts(pages)
    source = {
        "user": users.select("domain", F.col("username").alias("name")),
        "nickname": nicknames.select("domain", F.col("nickname").alias("name")),
        "list": recipients.select("domain", F.col("list_name").alias("name")),
        "recipient": recipients.select("domain", F.col("recipient").alias("name")),
    }[entity]
    return source.filter((F.col("domain") == domain) & F.col("name").isNotNull()).select("name").distinct()


def page_from_key(pages: DataFrame, entity: str, domain: str, start: str, n: int = 100) -> DataFrame:
    """The ``n`` smallest names ``>= start`` (by code point), ranked from 1."""
    names = account_names(pages, entity, domain).filter(F.col("name") >= F.lit(start))
    top = names.orderBy("name").limit(n)
    return top.select(F.row_number().over(Window.orderBy("name")).cast("int").alias("rank"), "name")


# Contact directory read back -----------------------------------------------------------


def _after_hash(c: Column) -> Column:
    return F.when(c.contains("#"), F.substring_index(c, "#", -1))


def read_contact_feed(pages: DataFrame) -> DataFrame:
    """The directory as landed contact feeds show it: one row per entry with its mapped fields."""
    rows = _kind_rows(pages, "contacts")
    els = F.col("elements")
    name = first_child(els, GD, "name")
    org = first_child(els, GD, "organization")
    email = first_child(els, GD, "email")
    phone = first_child(els, GD, "phoneNumber")
    website = F.get(
        F.filter(children(els, CONTACT, "website"), lambda e: attr(e, "rel") == F.lit("profile")), 0
    )
    entry = F.get(els, 0)
    return rows.select(
        "page_url",
        "position",
        extract_remote_id(F.col("entry_id")).alias("remote_id"),
        attr(entry, f"{{{GD}}}etag").alias("etag"),
        trimmed(child_text(els, GD, "givenName", name["idx"])).alias("given_name"),
        trimmed(child_text(els, GD, "familyName", name["idx"])).alias("family_name"),
        trimmed(child_text(els, GD, "orgName", org["idx"])).alias("org_name"),
        attr(email, "address").alias("email"),
        _after_hash(attr(email, "rel")).alias("email_label"),
        F.coalesce(attr(email, "primary") == "true", F.lit(False)).alias("email_primary"),
        trimmed(phone["text"]).alias("phone"),
        _after_hash(attr(phone, "rel")).alias("phone_label"),
        attr(website, "href").alias("profile_url"),
    )


def verify_directory(state: DataFrame, contact_entries: DataFrame) -> DataFrame:
    """State rows whose remote id no entry has ('missing_entry'), and entries no state row has ('orphan_entry')."""
    ids = contact_entries.filter(F.col("remote_id").isNotNull()).select("remote_id").distinct()
    present = state.filter(is_present("remote_id")).select("remote_id", "contact_id")
    missing = present.join(ids, "remote_id", "left_anti").select(
        "remote_id", "contact_id", F.lit("missing_entry").alias("issue")
    )
    orphans = ids.join(state.select("remote_id").filter(F.col("remote_id").isNotNull()), "remote_id", "left_anti").select(
        "remote_id", F.lit(None).cast("bigint").alias("contact_id"), F.lit("orphan_entry").alias("issue")
    )
    return missing.unionByName(orphans)
