"""Scheduled runs, histories and repairs against plain loops over the same tables."""

import datetime as dt
import os
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff
from syncweave.operators import capture, feed_tables, history, mailing
from syncweave.operators.entries import directory_fields
from syncweave.plans import directory_jobs as dj
from syncweave.plans import schedule, sync
from syncweave.plans.change_store import ChangeStore
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.tables import Sources, read_sources, read_table, schema_of
from syncweave.streaming import group_stream, sync_stream


def rows(spark, location, table):
    return read_table(spark, location, table).collect()


def present(value):
    return value not in (None, "", "0")


def plain_schedule(spark, location, times):
    people = {r.contact_id: r.is_deleted for r in rows(spark, location, "contacts") if r.contact_type == "Individual"}
    held = {r.contact_id for r in rows(spark, location, "sync_state") if present(r.remote_id)}
    log = [(r.modified_date, r.entity_id) for r in rows(spark, location, "change_log") if r.entity_table == "crm_contact"]
    out, since = [], dt.datetime(2000, 1, 1)
    for number, until in enumerate(times, 1):
        n = dict.fromkeys(("create", "update", "delete", "noop"), 0)
        captured = {i for t, i in log if since < t <= until and i in people}
        for i in captured:
            n[("delete" if i in held else "noop") if people[i] else ("update" if i in held else "create")] += 1
            (held.discard if people[i] else held.add)(i)
        out.append((number, until, len(captured), *n.values(), len(held)))
        since = until
    return out


def test_schedule_equals_a_plain_loop_and_resumes(spark, scale_dir):
    times = [*dj.RUN_TIMES, dj.RUN_TIMES[-1]]
    want = plain_schedule(spark, scale_dir, times)
    root, sources = scratch_path(spark, "schedule"), read_sources(spark, scale_dir)
    first = schedule.run_schedule(spark, sources, root, times[:3])
    assert [tuple(r) for r in first.orderBy("run_no").collect()] == want[:3]
    found = schedule.run_schedule(spark, sources, root, times)
    assert [tuple(r) for r in found.orderBy("run_no").collect()] == want
    store = ChangeStore(spark, root, schedule.TABLES)
    assert store.resume() == len(times)
    entries = store.read("directory").select("contact_id").collect()
    assert len(entries) == len(set(entries)) == want[-1][-1]


def test_store_folds_changes_and_forgets_unrecorded_ones(spark):
    store = ChangeStore(spark, scratch_path(spark, "folded"), {"t": "id BIGINT, v STRING"}, most_changes=2)
    table = lambda *found: spark.createDataFrame(found, "id BIGINT, v STRING, gone BOOLEAN")
    now = lambda: {r.id: r.v for r in store.read("t").collect()}
    store.change("t", table((1, "a", False), (2, "b", False)))
    store.record(1)
    for n, (change, want) in enumerate([((2, None, True), {1: "a"}), ((1, "c", False), {1: "c"}), ((2, "d", False), {1: "c", 2: "d"})]):
        store.change("t", table(change))
        assert now() == want and len(store.parts["t"]) <= 3
    store.resume()
    assert now() == {1: "a", 2: "b"}


def test_group_stream_captures_what_one_group_run_does(spark, scale_dir, tmp_path):
    log = read_table(spark, scale_dir, "change_log")
    for part in range(3):
        log.where(f"log_id % 3 = {part}").coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    sources, checkpoint = read_sources(spark, scale_dir), str(tmp_path / "checkpoint")
    root = scratch_path(spark, "groups")
    found = group_stream.run_group_stream(spark, str(tmp_path / "log"), sources, root, checkpoint, (1, 2))
    members, tombstones = capture.capture_group_parts(sources, (1, 2), None, None)
    fields = lambda df: df.select("contact_id", "is_deleted", *directory_fields(df)).collect()
    want = {r.contact_id: (False, not r.is_deleted, *(r[2:] if not r.is_deleted else [None] * 8)) for r in fields(members)}
    want |= {r.contact_id: (True, False, *[None] * 8) for r in fields(tombstones)}
    assert {r.contact_id: tuple(r[1:]) for r in found.collect()} == want
    again = group_stream.run_group_stream(spark, str(tmp_path / "log"), sources, root, checkpoint, (1, 2))
    assert again.count() == len(want)
    runs = ChangeStore(spark, root, schedule.TABLES).runs()
    assert len(runs) == 4 and sum(f.get("create", 0) for _, f in runs) == sum(
        1 for r in members.collect() if not r.is_deleted and not present(r.remote_id)
    )


def test_sync_stream_sends_no_table_through_the_driver(spark, tmp_path, monkeypatch):
    table = lambda name, *found: spark.createDataFrame(found, schema_of(name))
    people = [(i, "Individual", f"First{i}", "Last", None, None, i == 3) for i in range(1, 6)]
    day = dt.datetime(2020, 1, 1)
    sources = Sources(
        table("contacts", *people), table("change_log"), table("emails", (1, 1, "one@example.org", 1, True)),
        table("phones"), table("group_members"), table("sync_state", (3, "r3", day)),
    )
    for part in ((1, 2, 3), (2, 4)):
        log = [(10 * part[0] + i, "crm_contact", i, None, day, None) for i in part]
        table("change_log", *log).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    store = SyncStore(spark, scratch_path(spark, "stream"))
    sync.seed(store, table("sync_queue"), sources.sync_state)
    store.record_run(0, None, 0, 0, 0, 0, 0)
    plans, write = [], SyncStore.write

    def watched(self, df, name, version):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, name, version)

    monkeypatch.setattr(SyncStore, "write", watched)
    found = sync_stream.run_sync_stream(spark, str(tmp_path / "log"), sources, store, str(tmp_path / "checkpoint"))
    assert {r.contact_id: (r.present, r.given_name) for r in found.collect()} == {
        1: (True, "First1"), 2: (True, "First2"), 3: (False, None), 4: (True, "First4")
    }
    assert len(plans) == 10 and any("Join" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_presence_history_equals_a_plain_walk(spark, scale_dir):
    steps = defaultdict(list)
    for r in set(rows(spark, scale_dir, "sync_receipts")):
        if r.ok and r.action != "noop":
            steps[r.contact_id].append((r.done_at, r.queue_id, r.run_id, r.action))
    want = set()
    for contact, found in steps.items():
        spans, open_ = [], False
        for i, (at, _, _, action) in enumerate(sorted(found)):
            if not open_ and (action != "delete" or i == 0):
                spans.append([None if i == 0 and action != "create" else at, None, 0])
                open_ = True
            if action == "delete":
                if open_:
                    spans[-1][1] = at
                open_ = False
            else:
                spans[-1][2] += 1
        want |= {(contact, n, *s) for n, s in enumerate(spans, 1)}
    found = dj.presence_history_job(spark, scale_dir).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_delivery_delay_equals_sql(spark, scale_dir):
    assert diff(dj.delivery_delay_job(spark, scale_dir), dj.DELIVERY_DELAY_SQL, scale_dir) is None


def clean(text):
    return (text or "").strip(" \t\r\n") or None


def landed(spark, location):
    return feed_tables.read_contact_feed(read_table(spark, location, "feed_pages")).where("remote_id IS NOT NULL").collect()


def test_repairs_equal_a_plain_comparison(spark, scale_dir):
    entries = {}
    for r in sorted(landed(spark, scale_dir), key=lambda r: (r.page_url, r.position)):
        entries.setdefault(r.remote_id, r)
    held = {r.contact_id: r.remote_id for r in rows(spark, scale_dir, "sync_state") if present(r.remote_id)}
    sources = read_sources(spark, scale_dir)
    everyone = capture.enrich(sources.contacts.where("contact_type = 'Individual' AND NOT is_deleted"), sources)
    own = {r.contact_id: r for r in everyone.select("contact_id", *directory_fields(everyone)).collect()}
    pairs = [("given_name",) * 2, ("family_name",) * 2, ("organization_name", "org_name"), ("email",) * 2, ("phone_text", "phone")]
    want = {}
    for i, r in own.items():
        entry = entries.get(held.get(i))
        if entry is None:
            want[i] = (held.get(i), "create", [])
        elif wrong := [a for a, b in pairs if clean(r[a]) != clean(entry[b])]:
            want[i] = (held[i], "update", wrong)
    for remote in set(held.values()) & set(entries):
        owners = [i for i, held_id in held.items() if held_id == remote]
        if not any(i in own for i in owners):
            want[min(owners)] = (remote, "delete", [])
    found = dj.reconcile_directory_job(spark, scale_dir).collect()
    assert len(found) == len(want) and {r.contact_id: tuple(r[1:]) for r in found} == want


def test_adoptions_equal_a_plain_matching(spark, scale_dir):
    address = lambda e: (e or "").strip().lower()
    state = rows(spark, scale_dir, "sync_state")
    known, synced = {r.remote_id for r in state}, {r.contact_id for r in state if present(r.remote_id)}
    free = defaultdict(set)
    for r in landed(spark, scale_dir):
        if r.remote_id not in known:
            free[r.remote_id] |= {address(r.email)} - {""}
    people = {r.contact_id for r in rows(spark, scale_dir, "contacts") if r.contact_type == "Individual" and not r.is_deleted} - synced
    owners = defaultdict(set)
    for r in rows(spark, scale_dir, "emails"):
        if r.contact_id in people and address(r.email):
            owners[address(r.email)].add(r.contact_id)
    matches = {e: set().union(*[owners[a] for a in found]) for e, found in free.items()}
    times = defaultdict(int)
    for found in matches.values():
        for i in found:
            times[i] += 1
    want = set()
    for e, found in matches.items():
        sole = len(found) == 1 and times[min(found)] == 1
        want.add((e, "none" if not found else "adopted" if sole else "ambiguous", min(found) if sole else None, len(found)))
    found = dj.adopt_directory_entries_job(spark, scale_dir).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_duplicate_people_equal_a_plain_search(spark, scale_dir):
    people = {r.contact_id for r in rows(spark, scale_dir, "contacts") if r.contact_type == "Individual" and not r.is_deleted}
    group = {i: i for i in people}
    by_address = defaultdict(list)
    for r in rows(spark, scale_dir, "emails"):
        if r.contact_id in people and (r.email or "").strip():
            by_address[r.email.strip().lower()].append(r.contact_id)
    changed = True
    while changed:
        changed = False
        for found in by_address.values():
            low = min(group[i] for i in found)
            for i in found:
                changed |= group[i] != low
                group[i] = low
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    found = dj.duplicate_people_job(spark, scale_dir).collect()
    assert {tuple(r) for r in found} == {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_mailing_lists_equal_plain_sets(spark, scale_dir):
    address = lambda e: (e or "").strip().lower()
    recipients = feed_tables.directory_accounts(read_table(spark, scale_dir, "feed_pages"))[2].where("list_name IS NOT NULL")
    now = defaultdict(set)
    for r in recipients.collect():
        now[r.domain, r.list_name] |= {address(r.recipient)} - {""}
    people = {r.contact_id for r in rows(spark, scale_dir, "contacts") if r.contact_type == "Individual" and not r.is_deleted}
    primary = {}
    for r in sorted(rows(spark, scale_dir, "emails"), key=lambda r: r.email_id):
        if r.is_primary:
            primary.setdefault(r.contact_id, address(r.email))
    wanted = defaultdict(set)
    for r in rows(spark, scale_dir, "group_members"):
        wanted[r.group_id] |= {primary.get(r.contact_id, "")} - {""} if r.contact_id in people else set()
    lists = dict(enumerate(sorted(now), 1))
    want = set()
    for group, found in wanted.items():
        name = lists.get(group, ("example.org", f"group-{group}"))
        want |= {(group, *name, a, "add") for a in found - now[name]} | {(group, *name, a, "remove") for a in now[name] - found}
    found = dj.sync_mailing_lists_job(spark, scale_dir)
    assert sorted(map(tuple, found.collect())) == sorted(want)

    following = mailing.next_recipients(recipients, found)
    tables = [read_table(spark, scale_dir, t) for t in ("contacts", "emails", "group_members")]
    again = mailing.list_changes(*tables, following, mailing.lists_of_groups(recipients, tables[2]))
    assert again.count() == 0


def test_delivery_delay_of_one_contact_with_very_many_changes(spark):
    """Looking ahead from every change to all later ones would take minutes here."""
    n = 400_000
    at = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id")).cast("timestamp_ntz")  # from 2024-01-01
    log = spark.range(n).select(F.col("id").alias("log_id"), F.lit("crm_contact").alias("entity_table"), F.lit(1).cast("long").alias("entity_id"), at.alias("modified_date"))
    contacts = spark.createDataFrame([(1, "Individual", False)], "contact_id BIGINT, contact_type STRING, is_deleted BOOLEAN")
    done = spark.range(n, n + 1).select(F.lit(1).cast("long").alias("contact_id"), F.lit(True).alias("ok"), at.alias("done_at"))
    started = time.monotonic()
    found = history.delivery_delay(log, contacts, done).orderBy("day").collect()
    assert time.monotonic() - started < 60
    assert sum(r.changes for r in found) == sum(r.delivered for r in found) == n
    assert found[0].longest_seconds == n and found[-1].longest_seconds == n - 86_400 * (len(found) - 1)
