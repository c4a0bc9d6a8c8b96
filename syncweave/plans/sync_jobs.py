"""Whole-pipeline jobs over a store location, each taking ``(spark, location)``.

Each job seeds a fresh versioned store (under the session's checkpoint folder) from the
location's queue and sync state, runs, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncweave.operators import delivery, entries, queue
from syncweave.plans import sync
from syncweave.plans import contact_jobs
from syncweave.plans.contact_jobs import AS_OF, BATCH_SIZE
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.tables import read_sources, read_table, schema_of


def _seeded_store(spark: SparkSession, location: str, name: str, empty: bool = False) -> SyncStore:
    store = SyncStore(spark, scratch_path(spark, name))
    q = read_table(spark, location, "sync_queue")
    st = read_table(spark, location, "sync_state")
    if empty:
        q = spark.createDataFrame([], schema_of("sync_queue"))
        directory_df = spark.createDataFrame([], sync.DIRECTORY_DDL)
        ver = sync.seed(store, q, st, directory_df)
    else:
        ver = sync.seed(store, q, st)
    store.record_run(ver.run_id, None, 0, 0, ver.queue, ver.state, ver.directory)
    return store


def sync_run_job(spark: SparkSession, location: str) -> DataFrame:
    """One scheduled run with the default watermark, batch size 50, into a directory table."""
    store = _seeded_store(spark, location, "sync-run")
    return sync.run_once(spark, store, read_sources(spark, location), AS_OF, BATCH_SIZE)


def initial_backfill_job(spark: SparkSession, location: str) -> DataFrame:
    """First load of an empty directory from every Individual ever logged as changed."""
    store = _seeded_store(spark, location, "backfill", empty=True)
    sync.run_once(spark, store, read_sources(spark, location), AS_OF, None)
    # Every captured contact has exactly one row in the first batch; it is a create exactly
    # when the contact had no present remote id.
    receipts_version = store.last_run().receipts_version
    receipts = store.read("receipts", receipts_version, StructType.fromDDL(delivery.RECEIPT_DDL)).select(
        "contact_id", (F.col("action") == "create").alias("created")
    )
    return sync.present_directory(store).join(receipts, "contact_id").select(
        "contact_id", *entries.DIRECTORY_FIELDS, "created"
    )


def drain_queue_job(spark: SparkSession, location: str) -> DataFrame:
    """Batches of 50 over the whole queue until it is empty; the final directory."""
    store = _seeded_store(spark, location, "drain")
    return sync.drain(spark, store, BATCH_SIZE)


def deliver_actions_job(spark: SparkSession, location: str) -> DataFrame:
    """Receipts of delivering the whole replayed queue to a table target, written once and read back."""
    replayed = queue.replay_queue(read_table(spark, location, "sync_queue"))
    rendered = entries.render_entries(replayed).select("queue_id", "entry_xml")
    actions = replayed.join(rendered, "queue_id", "left")
    receipts = delivery.deliver(actions, delivery.TableTargetWriter, 1, entries.DEFAULT_FEED_BASE + "/" + entries.DEFAULT_SCOPE)
    store = SyncStore(spark, scratch_path(spark, "deliver"))
    return store.write(receipts, "receipts", 1).select(*[F.col(c) for c in receipts.columns])


# The first load: every captured Individual that is not deleted, with its directory fields.
INITIAL_BACKFILL_SQL = f"""
WITH cap AS ({contact_jobs.CAPTURE_ALL_SQL})
SELECT contact_id, {contact_jobs.ENTRY_FIELDS_SQL},
       NOT COALESCE(remote_id IS NOT NULL AND remote_id NOT IN ('', '0'), FALSE) AS created
FROM cap WHERE NOT is_deleted
"""


# One scheduled run: the refill gate, then the 50 lowest queue rows replayed and counted.
# (New rows get ids above every existing one, so with 50 or more rows queued the batch is
# taken from the existing queue.)
SYNC_RUN_SQL = f"""
WITH d AS (SELECT COUNT(*) AS depth FROM sync_queue),
cap AS ({contact_jobs.CAPTURE_ALL_SQL}),
b AS (SELECT * FROM sync_queue ORDER BY queue_id LIMIT 50),
q AS (SELECT *, LAG(is_deleted) OVER (PARTITION BY contact_id ORDER BY queue_id) AS prev_deleted FROM b),
e AS (SELECT *, CASE WHEN prev_deleted IS NULL THEN COALESCE(remote_id IS NOT NULL AND remote_id NOT IN ('', '0'), FALSE)
                     ELSE NOT prev_deleted END AS present FROM q),
a AS (SELECT {contact_jobs._ACTION_CASE} AS action FROM e),
t AS (SELECT COUNT(*) FILTER (WHERE action = 'create') AS created, COUNT(*) FILTER (WHERE action = 'update') AS updated,
             COUNT(*) FILTER (WHERE action = 'delete') AS deleted, COUNT(*) AS processed FROM a)
SELECT CASE WHEN depth < 150 THEN (SELECT COUNT(*) FROM cap) ELSE 0 END AS captured,
       created, updated, deleted, processed,
       CASE WHEN depth < 150 THEN TIMESTAMP '2027-01-01 00:00:00' ELSE TIMESTAMP '2000-01-01 00:00:00' END AS watermark,
       CASE WHEN processed = 0 THEN 'Nothing needed to be synchronized.'
            ELSE printf('%d contact(s) created. %d contact(s) updated. %d contact(s) deleted.', created, updated, deleted)
       END AS message
FROM d, t
"""
