"""Pending changes to entries, accounts and sheet rows against plain loops in order."""

from syncweave.operators import versioned
from syncweave.operators.accounts import apply_account_changes
from syncweave.sources.tables import read_table


def ordered(spark, location, table):
    return sorted(read_table(spark, location, table).collect(), key=lambda r: r[0])


def test_entry_changes_follow_the_chain_of_tags(spark, scale_dir):
    entries = read_table(spark, scale_dir, "media_entries")
    now = {r.entry_id: (r.etag, r.title, r.content) for r in entries.collect()}
    following, outcomes = versioned.merge_if_match(entries, read_table(spark, scale_dir, "entry_changes"))
    found = {r.change_id: r for r in outcomes.collect()}
    changes = ordered(spark, scale_dir, "entry_changes")
    assert len(found) == len(changes)
    for c in changes:
        r = found[c.change_id]
        if c.entry_id not in now:
            assert r.outcome == "missing"
            continue
        tag = now[c.entry_id][0]
        free = c.if_match in (None, "*") or (c.op == "update" and c.if_match.startswith("W/"))
        assert r.outcome == ("applied" if free or c.if_match == tag else "conflict") and r.etag_before == tag
        if r.outcome == "applied" and c.op == "delete":
            del now[c.entry_id]
        elif r.outcome == "applied":
            assert r.etag_after.startswith('"')
            now[c.entry_id] = (r.etag_after, c.title, c.content)
    assert {r.entry_id: (r.etag, r.title, r.content) for r in following.collect()} == now
    assert {"applied", "conflict", "missing"} <= {r.outcome for r in found.values()}


def plain_accounts(landed, changes):
    """Users, nicknames, lists and recipients after all changes, and the code of every rejected one."""
    users = {(r.domain, r.username): (r.given_name, r.family_name, r.suspended) for r in landed.users.collect()}
    nicknames = {(r.domain, r.nickname): r.username for r in landed.nicknames.collect()}
    lists = {(r.domain, r.list_name) for r in landed.lists.collect()}
    recipients = {(r.domain, f"{r.list_name}/{r.recipient}") for r in landed.recipients.collect()}
    codes = {}
    for c in changes:
        key, owner = (c.domain, c.name), (c.domain, c.username)
        table = {"user": users, "nickname": nicknames, "list": lists, "recipient": recipients}[c.entity]
        missing = {"nickname": owner not in users, "recipient": (c.domain, c.name.split("/")[0]) not in lists}.get(c.entity, False)
        codes[c.change_id] = None
        if c.op == "create" and (missing or key in table):
            codes[c.change_id] = 1301 if missing else 1300
        elif c.op != "create" and key not in table:
            codes[c.change_id] = 1301
        elif c.op == "create" and c.entity in ("list", "recipient"):
            table.add(key)
        elif c.op == "create":
            table[key] = c.username if c.entity == "nickname" else (c.given_name, c.family_name, False)
        elif c.op == "delete":
            table.remove(key) if isinstance(table, set) else table.pop(key)
            if c.entity == "user":
                nicknames = {k: u for k, u in nicknames.items() if (k[0], u) != key}
            if c.entity == "list":
                recipients = {k for k in recipients if (k[0], k[1].split("/")[0]) != key}
        else:
            given, family, suspended = users[key]
            users[key] = (c.given_name or given, c.family_name or family, suspended) if c.op == "update" else (given, family, c.op == "suspend")
    return users, nicknames, lists, recipients, codes


def check_accounts(landed, changes):
    following, outcomes = apply_account_changes(landed, changes)
    want = plain_accounts(landed, sorted(changes.collect(), key=lambda r: r.change_id))
    found = outcomes.collect()
    assert len(found) == len(want[4]) and {r.change_id: r.error_code for r in found} == want[4]
    assert {(r.domain, r.username): (r.given_name, r.family_name, r.suspended) for r in following.users.collect()} == want[0]
    assert {(r.domain, r.nickname): r.username for r in following.nicknames.collect()} == want[1]
    assert {tuple(r) for r in following.lists.collect()} == want[2]
    assert {(r.domain, f"{r.list_name}/{r.recipient}") for r in following.recipients.collect()} == want[3]
