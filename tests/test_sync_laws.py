"""Laws of the scheduled pipeline: draining in any batch size ends in the same directory,
a run with no changes does nothing, and delivery isolates failures per contact."""

import datetime as dt
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from syncweave.operators import delivery, directory, entries, queue
from syncweave.plans import sync
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.tables import read_sources, read_table, schema_of


def seeded(spark, location, q=None):
    store = SyncStore(spark, scratch_path(spark, "law"))
    q = read_table(spark, location, "sync_queue") if q is None else q
    ver = sync.seed(store, q, read_table(spark, location, "sync_state"))
    store.record_run(ver.run_id, None, 0, 0, ver.queue, ver.state, ver.directory)
    return store


FIELDS = ["contact_id", *entries.DIRECTORY_FIELDS]


@pytest.fixture(scope="module")
def small_queue(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    return location, read_table(spark, location, "sync_queue")


@pytest.mark.parametrize("batch", [None, 37, 300])
def test_drain_equals_net_application(spark, small_queue, batch):
    location, q = small_queue
    want = directory.apply_to_directory(
        directory.standin_directory(read_table(spark, location, "sync_state")), q
    ).select(FIELDS)
    got = sync.drain(spark, seeded(spark, location), batch)
    assert got.select(FIELDS).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(FIELDS)).count() == 0
    assert got.filter(F.col("remote_id").isNull()).count() == 0


def test_drain_resumes_after_stop(spark, small_queue):
    location, _ = small_queue
    store = seeded(spark, location)
    sync.run_once(spark, store, None, None, 100)
    sync.run_once(spark, store, None, None, 100)
    resumed = sync.drain(spark, store, 100)
    fresh = sync.drain(spark, seeded(spark, location), 100)
    assert resumed.select(FIELDS).exceptAll(fresh.select(FIELDS)).count() == 0
    runs = store.runs().orderBy("run_id").collect()
    assert [r.run_id for r in runs] == list(range(len(runs)))


def test_drain_records_every_batch_without_a_job_per_batch(spark, small_queue):
    """Batches of one row each, in three goes; a job per batch would take many minutes."""
    location, q = small_queue
    n = q.count()
    store = seeded(spark, location)
    got = sync.drain(spark, store, 1, most_rows=n // 2)
    want = sync.drain(spark, seeded(spark, location), None)
    assert got.select(FIELDS).exceptAll(want.select(FIELDS)).count() == 0
    assert want.select(FIELDS).exceptAll(got.select(FIELDS)).count() == 0
    runs = store.runs().where("run_id > 0")
    assert runs.count() == n and runs.where("processed != 1").count() == 0
    assert len(store.versions("directory")) <= 4
    ids = sync._read(store, "sync_state", sync.current(store).state, schema_of("sync_state")).where("remote_id IS NOT NULL")
    # A contact that the state knew before keeps the id it had there.
    known = read_table(spark, location, "sync_state").where("remote_id IS NOT NULL AND remote_id NOT IN ('', '0')")
    issued = got.where("remote_id LIKE 'sw-%'").join(known, "contact_id", "left_anti")
    assert issued.count() > 0 and issued.join(ids, ["contact_id", "remote_id"], "left_anti").count() == 0


def test_second_run_with_no_changes_does_nothing(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    empty = spark.createDataFrame([], schema_of("sync_queue"))
    store = seeded(spark, location, empty)
    as_of = dt.datetime(2027, 1, 1)
    first = sync.run_once(spark, store, read_sources(spark, location), as_of, None).first()
    assert first.captured > 0 and first.processed == first.captured
    second = sync.run_once(spark, store, read_sources(spark, location), as_of, None).first()
    assert (second.captured, second.processed) == (0, 0)
    assert second.message == "Nothing needed to be synchronized."
    assert second.watermark == as_of


# The writer below runs on Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingWriter(delivery.Writer):
    """Accepts every write except updates of one contact (a made-up outage for the test)."""

    def send(self, request):
        if request.contact_id == 2 and request.method == "PUT":
            return delivery.Outcome(False, None, "<error errorCode='1000' reason='Unknown'/>")
        if request.method == "POST":
            return delivery.Outcome(True, f"new-{request.queue_id}")
        return delivery.Outcome(True)


def test_delivery_carries_new_ids_and_isolates_failures(spark):
    rows = [
        (1, 1, None, "create", "<entry/>"),
        (2, 1, None, "update", "<entry/>"),
        (3, 2, "r2", "update", "<entry/>"),
        (4, 2, "r2", "delete", None),
        (5, 3, "r3", "delete", None),
        (6, 3, None, "noop", None),
    ]
    actions = spark.createDataFrame(rows, "queue_id BIGINT, contact_id BIGINT, remote_id STRING, action STRING, entry_xml STRING")
    got = {r.queue_id: r for r in delivery.deliver(actions, FailingWriter, 7, "https://h/s").collect()}
    assert got[1].ok and got[1].remote_id == "new-1"
    assert got[2].ok and got[2].remote_id == "new-1"
    assert not got[3].ok and not got[4].ok and got[4].error_xml == delivery.NOT_SENT
    assert got[5].ok and got[6].ok and got[6].remote_id is None
    pending = queue.pending_after_failure(delivery.deliver(actions, FailingWriter, 7, "https://h/s"))
    assert {r.queue_id for r in pending.collect()} == {3, 4}


def test_group_mode_run_and_dry_run(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    empty = spark.createDataFrame([], schema_of("sync_queue"))
    sources = read_sources(spark, location)
    store = seeded(spark, location, empty)
    before = store.runs().count()
    dry = sync.run_once(spark, store, sources, dt.datetime(2027, 1, 1), None, group_ids=[1, 2], target=False).first()
    assert store.runs().count() == before
    wet = sync.run_once(spark, store, sources, dt.datetime(2027, 1, 1), None, group_ids=[1, 2]).first()
    assert (dry.captured, dry.created, dry.updated, dry.deleted) == (wet.captured, wet.created, wet.updated, wet.deleted)
    assert wet.deleted > 0 and store.runs().count() == before + 1


def test_restart_after_a_half_written_run(spark, small_queue):
    location, _ = small_queue
    store = seeded(spark, location)
    ver = sync.current(store)
    # A run that stopped after writing some tables but before recording itself.
    store.write(read_table(spark, location, "sync_queue").limit(3), "queue", ver.queue + 1)
    store.write(spark.createDataFrame([], sync.DIRECTORY_DDL), "directory", ver.directory + 1)
    resumed = sync.drain(spark, store, 200)
    fresh = sync.drain(spark, seeded(spark, location), 200)
    assert resumed.select(FIELDS).exceptAll(fresh.select(FIELDS)).count() == 0
    assert fresh.select(FIELDS).exceptAll(resumed.select(FIELDS)).count() == 0


@pytest.mark.parametrize("depth,captures", [(149, True), (150, False)])
def test_refill_gate_in_a_run(spark, data_root, depth, captures):
    location = os.path.join(data_root, "sf0.001")
    q = read_table(spark, location, "sync_queue").orderBy("queue_id").limit(depth)
    store = seeded(spark, location, q)
    as_of = dt.datetime(2027, 1, 1)
    row = sync.run_once(spark, store, read_sources(spark, location), as_of, 50).first()
    assert row.processed == 50
    assert (row.captured > 0) == captures
    assert row.watermark == (as_of if captures else dt.datetime(2000, 1, 1))
    assert sync.advance_watermark(None, as_of, captured=False) is None
