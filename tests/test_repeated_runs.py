"""Scheduled runs after the first, and inputs beyond earlier limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syncweave.functions.times import parse_feed_time
from syncweave.functions.urls import url_parts, url_verdict
from syncweave.operators import delivery
from syncweave.operators.media import global_rank
from syncweave.plans import sync
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.feeds import shred_document
from syncweave.sources.tables import read_sources, read_table


def seeded(spark, location, name):
    store = SyncStore(spark, scratch_path(spark, name))
    ver = sync.seed(store, read_table(spark, location, "sync_queue").limit(0), read_table(spark, location, "sync_state"))
    store.record_run(ver.run_id, None, 0, 0, ver.queue, ver.state, ver.directory)
    return store


@pytest.mark.parametrize("groups", [[1, 2], None])
def test_a_second_run_repeats_no_create_or_delete(spark, data_root, groups):
    location = f"{data_root}/sf0.001"
    store, sources = seeded(spark, location, "repeated"), read_sources(spark, location)
    middle, end = dt.datetime(2023, 1, 1), dt.datetime(2027, 1, 1)
    first = sync.run_once(spark, store, sources, middle if groups is None else end, None, groups).first()
    assert first.created > 0
    known = read_state(store)
    assert not [c for c in created(store) if not known.get(c)]
    second = sync.run_once(spark, store, sources, end, None, groups).first()
    if groups:
        assert (second.created, second.deleted) == (0, 0)
    else:
        assert second.updated > 0
        assert not [c for c in created(store) if known.get(c)]


def read_state(store):
    ver = sync.current(store)
    return {r.contact_id: r.remote_id for r in store.spark.read.parquet(store.path("sync_state", ver.state)).collect()}


def created(store):
    run = store.last_run()
    rows = store.spark.read.parquet(store.path("receipts", run.receipts_version)).where("action = 'create'").collect()
    return {r.contact_id for r in rows}


def test_ranks_are_distinct_over_many_partitions(spark):
    ranked = global_rank(spark.range(300_000).select(F.xxhash64("id").alias("v")), [F.col("v").asc()], "rank")
    low, high, n = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert (low, high, n) == (1, 300_000, 300_000)


def test_addresses_ports_and_domains(spark):
    cases = {
        "http://host.zz/": "local", "http://host.com:" + "9" * 45 + "/": "bad_port", "http://host.com:00080/": "dns",
        "http://[:]/": "bad_host", "http://[::1]/": "ip", "http://[1:2:3:4:5:6:7:8]/": "ip", "http://[1::2::3]/": "bad_host",
        "http://[::ffff:1.2.3.4]/": "ip",
    }
    df = spark.createDataFrame([(u,) for u in cases], "href string")
    found = df.select("href", url_verdict(url_parts(F.col("href"))).alias("v")).collect()
    assert {r.href: r.v for r in found} == cases


def test_epoch_seconds_may_have_leading_zeros(spark):
    df = spark.createDataFrame([("0" * 30 + "60",), ("0",), ("9" * 30,)], "t string")
    assert [r[0] for r in df.select(parse_feed_time(F.col("t")).cast("long")).collect()] == [60, 0, None]


def test_deep_documents_are_read():
    deep = '<feed xmlns="http://www.w3.org/2005/Atom"><entry>' + "<a>" * 3000 + "x" + "</a>" * 3000 + "</entry></feed>"
    found = shred_document(deep)
    assert found["status"] == "ok" and len(found["entries"][0]["elements"]) == 3001


def test_delivery_stops_at_a_contacts_first_failure():
    import pandas as pd

    class Refusing(delivery.Writer):
        def send(self, request):
            return delivery.Outcome(request.contact_id != 1, "new", None)

    rows = pd.DataFrame([(1, 1, None, "create", ""), (2, 1, None, "update", ""), (3, 2, None, "create", ""), (4, 2, None, "update", "")],
                        columns=["queue_id", "contact_id", "remote_id", "action", "entry_xml"])
    out = pd.concat(delivery._deliver_partition(iter([rows]), Refusing, 1, "http://x"))
    assert out["queue_id"].tolist() == [1, 2, 3, 4] and out["ok"].tolist() == [False, False, True, True]
