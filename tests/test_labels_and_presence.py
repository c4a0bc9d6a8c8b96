"""Hand-derived cases for presence, labels, phone text and entry mapping."""

import xml.etree.ElementTree as ET


from syncweave.functions.labels import email_label, phone_label, phone_text
from syncweave.functions.presence import blank_to_null, is_present
from syncweave.operators import entries

# Expected phone label by (type, location); locations 2, 3 and 5 mean work.
PHONE_TABLE = {
    1: {1: "home", 2: "work", 3: "work", 5: "work", 4: "other", None: "other"},
    2: {k: "mobile" for k in (1, 2, 3, 5, 4, None)},
    3: {1: "home_fax", 2: "work_fax", 3: "work_fax", 5: "work_fax", 4: "fax", None: "fax"},
    4: {k: "pager" for k in (1, 2, 3, 5, 4, None)},
    5: {k: "other" for k in (1, 2, 3, 5, 4, None)},
    None: {k: "other" for k in (1, 2, 3, 5, 4, None)},
}


def test_phone_labels_all_pairs(spark):
    rows = [(t, loc) for t in PHONE_TABLE for loc in PHONE_TABLE[t]]
    df = spark.createDataFrame(rows, "t INT, loc INT")
    got = {(r.t, r.loc): r.label for r in df.select("t", "loc", phone_label("t", "loc").alias("label")).collect()}
    for (t, loc), label in got.items():
        assert label == PHONE_TABLE[t][loc], (t, loc)
    assert len(got) == 36


def test_email_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (5,), (None,)], "loc INT")
    got = [r[0] for r in df.select(email_label("loc")).collect()]
    assert got == ["home", "work", "other", "other", "other"]


def test_presence_rules(spark):
    df = spark.createDataFrame([(None,), ("",), ("0",), (" ",), ("00",), ("x",)], "v STRING")
    got = [tuple(r) for r in df.select(is_present("v"), blank_to_null("v")).collect()]
    assert got == [(False, None), (False, None), (False, None), (True, " "), (True, "00"), (True, "x")]


def test_phone_text(spark):
    df = spark.createDataFrame(
        [("555-1", "12"), ("555-1", "0"), ("555-1", None), (None, "12"), ("", "12")], "p STRING, e STRING"
    )
    got = [r[0] for r in df.select(phone_text("p", "e")).collect()]
    assert got == ["555-1 x12", "555-1", "555-1", None, None]


def _queue_rows(spark, rows):
    schema = (
        "queue_id BIGINT, contact_id BIGINT, action STRING, remote_id STRING, first_name STRING, last_name STRING, "
        "organization STRING, job_title STRING, email STRING, email_location_id INT, email_is_primary BOOLEAN, "
        "phone STRING, phone_ext STRING, phone_type_id INT, phone_location_id INT, phone_is_primary BOOLEAN"
    )
    return spark.createDataFrame(rows, schema)


def test_build_entries_routes_and_fields(spark):
    rows = [
        (1, 10, "create", None, "0", "Lee", None, "Clerk", "a&b@example.org", 2, True, "555-1", "12", 3, 5, True),
        (2, 11, "update", "abc", "Ann", "", "A & B", None, None, None, None, None, "12", 1, 1, None),
        (3, 12, "delete", "abc", None, None, None, None, None, None, None, None, None, None, None, None),
        (4, 13, "update", "", "X", None, None, None, None, None, None, None, None, None, None, None),
        (5, 14, "noop", None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    out = {r.queue_id: r for r in entries.build_entries(_queue_rows(spark, rows), "https://h/m8", "me@x.org").collect()}
    assert out[1].given_name is None and out[1].family_name == "Lee" and out[1].job_title == "Clerk"
    assert out[1].email_label == "work" and out[1].phone_text == "555-1 x12" and out[1].phone_label == "work_fax"
    assert (out[1].method, out[1].url) == ("POST", "https://h/m8/default/full")
    assert out[2].organization_name == "A & B" and out[2].phone_text is None and out[2].email is None
    assert (out[2].method, out[2].url) == ("PUT", "https://h/m8/default/full/abc")
    assert (out[3].method, out[3].url) == ("DELETE", "https://h/m8/default/base/abc")
    assert out[4].method == "PUT" and out[4].url is None
    assert out[5].method is None and out[5].url is None
    assert out[5].profile_url.endswith("cid=14")
    named = entries.build_entries(_queue_rows(spark, rows), "https://h/m8", "default", requester="a+b@x.org").collect()
    asked = {r.queue_id: r.url for r in named}
    assert asked[1] == "https://h/m8/default/full?xoauth_requestor_id=a%2Bb%40x.org"
    assert asked[3] == "https://h/m8/default/base/abc?xoauth_requestor_id=a%2Bb%40x.org"
    assert asked[4] is None and asked[5] is None


def test_render_entries_escapes_once_and_orders(spark):
    rows = [
        (1, 10, "update", "r1", "Ann", None, "A & B", None, "a&b@example.org", 1, True, "555 <1>", None, 2, 1, False),
        (2, 11, "create", None, None, None, None, None, None, None, None, None, None, None, None, None),
        (3, 12, "delete", "r3", None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    out = {r.queue_id: r.entry_xml for r in entries.render_entries(_queue_rows(spark, rows)).collect()}
    assert set(out) == {1, 2}
    root = ET.fromstring(out[1])
    gd = entries.DEFAULT_DATA_NS
    assert root.tag == f"{{{entries.ATOM_NS}}}entry"
    assert root.get(f"{{{gd}}}etag") == "*"
    kids = [c.tag.split("}")[1] for c in root]
    assert kids == ["category", "website", "name", "organization", "email", "phoneNumber"]
    assert root.find(f"{{{gd}}}organization/{{{gd}}}orgName").text == "A & B"
    assert root.find(f"{{{gd}}}name/{{{gd}}}familyName") is None
    email = root.find(f"{{{gd}}}email")
    assert email.get("address") == "a&b@example.org" and email.get("primary") == "true"
    assert email.get("rel") == f"{gd}#home"
    phone = root.find(f"{{{gd}}}phoneNumber")
    assert phone.text == "555 <1>" and phone.get("primary") is None and phone.get("rel") == f"{gd}#mobile"
    created = ET.fromstring(out[2])
    assert created.get(f"{{{gd}}}etag") is None
    assert [c.tag.split("}")[1] for c in created] == ["category", "website"]
