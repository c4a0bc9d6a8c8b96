"""The thirteen change-capture cases, built as small tables, in all-contacts and group mode."""

import datetime as dt

from syncweave.operators import capture
from syncweave.sources.tables import Sources, schema_of

W = dt.datetime(2021, 1, 1)
AFTER = dt.datetime(2021, 6, 1)
BEFORE = dt.datetime(2020, 6, 1)

# case: (type, deleted, log rows [(table, time)], remote id, in group)
CASES = {
    1: ("Individual", False, [("crm_contact", AFTER)], None, True),
    2: ("Individual", False, [("crm_contact", AFTER)] * 3, "r2", True),
    3: ("Individual", False, [("crm_contact", W)], "r3", True),
    4: ("Individual", False, [], None, True),
    5: ("Individual", True, [("crm_contact", BEFORE)], "r5", True),
    6: ("Individual", True, [("crm_contact", AFTER)], None, True),
    7: ("Individual", True, [("crm_contact", BEFORE)], None, True),
    8: ("Individual", False, [("crm_contact", AFTER)], "r8", False),
    9: ("Individual", False, [("crm_contact", AFTER)], None, False),
    10: ("Organization", False, [("crm_contact", AFTER)], None, True),
    11: ("Organization", False, [], "r11", False),
    12: ("Individual", False, [("crm_activity", AFTER)], "r12", True),
    13: (None, None, [("crm_contact", AFTER)], "r13", False),
}

ALL_MODE = {1: "create", 2: "update", 6: "noop", 8: "update", 9: "create"}
GROUP_MODE = {1: "create", 2: "update", 4: "create", 5: "delete", 6: "noop", 8: "delete", 11: "delete", 13: "delete"}


def sources(spark):
    contacts, log, state, members = [], [], [], []
    log_id = 0
    for cid, (ctype, deleted, logs, remote, member) in CASES.items():
        if ctype is not None:
            contacts.append((cid, ctype, f"G{cid}", f"F{cid}", None, None, deleted))
        for table, when in logs:
            log_id += 1
            log.append((log_id, table, cid, None, when, None))
        if remote is not None:
            state.append((cid, remote, None))
        if member:
            members.append((1, cid))
            members.append((1, cid))  # a repeated membership row counts once
    members.append((7, 8))  # a group that is not listed
    def df(rows, name):
        return spark.createDataFrame(rows, schema_of(name))

    return Sources(
        df(contacts, "contacts"), df(log, "change_log"), df([], "emails"), df([], "phones"),
        df(members, "group_members"), df(state, "sync_state"),
    )


def test_all_contacts_mode(spark):
    got = capture.classify_actions(capture.capture_all(sources(spark), W))
    assert {r.contact_id: r.action for r in got.collect()} == ALL_MODE


def test_group_mode(spark):
    got = capture.classify_actions(capture.capture_group(sources(spark), [1, 2], W))
    rows = {r.contact_id: r for r in got.collect()}
    assert {k: r.action for k, r in rows.items()} == GROUP_MODE
    for cid in (8, 11, 13):
        assert rows[cid].first_name is None and rows[cid].is_deleted
    assert rows[2].first_name == "G2"


def test_as_of_is_inclusive_upper_bound(spark):
    got = capture.capture_all(sources(spark), W, as_of=AFTER)
    assert sorted(r.contact_id for r in got.collect()) == [1, 2, 6, 8, 9]
    got = capture.capture_all(sources(spark), W, as_of=AFTER - dt.timedelta(seconds=1))
    assert got.count() == 0


def test_primary_children_lowest_id_and_no_fallback(spark):
    s = sources(spark)
    emails = spark.createDataFrame(
        [(5, 1, "b@x", 2, True), (3, 1, "a@x", 1, True), (1, 1, "z@x", 1, False), (7, 2, "n@x", 1, False)],
        schema_of("emails"),
    )
    phones = spark.createDataFrame([(9, 1, "555", "0", 1, 1, True)], schema_of("phones"))
    s = Sources(s.contacts, s.change_log, emails, phones, s.group_members, s.sync_state)
    rows = {r.contact_id: r for r in capture.capture_all(s, W).collect()}
    assert (rows[1].email, rows[1].email_location_id, rows[1].email_is_primary) == ("a@x", 1, True)
    assert (rows[1].phone, rows[1].phone_ext, rows[1].phone_is_primary) == ("555", "0", True)
    assert rows[2].email is None and rows[2].email_is_primary is None
