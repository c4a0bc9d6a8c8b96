"""Continuous sync from the change log read as a stream.

Each micro-batch of log rows captures the Individuals it names (as a run would, reading the
contacts and children as they are now and the remote ids as the store holds them), appends
them to the queue, and drains the whole queue into the directory table.  Stream offsets
replace the time watermark, so a row stamped long ago is still taken exactly once.  A
replayed micro-batch finds its run already recorded and is skipped.  Tables are joined by
shuffles alone, so what reaches the driver does not grow with the number of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncweave.operators import capture, entries
from syncweave.plans import sync
from syncweave.plans.store import SyncStore
from syncweave.session import shuffled_joins
from syncweave.sources.tables import Sources, schema_of
from syncweave.streaming.common import landing_stream, read_batches, start, write_batch

SEEN_DDL = "contact_id BIGINT"


def sync_batch(
    spark: SparkSession,
    log_batch: DataFrame,
    batch_id: int,
    sources: Sources,
    store: SyncStore,
    seen_root: str,
    entity_table: str = capture.CONTACT_TAG,
) -> None:
    run_id = batch_id + 1
    ver = sync.current(store)
    if ver is not None and ver.run_id >= run_id:
        return
    ids = (
        log_batch.filter(F.col("entity_table") == entity_table)
        .select(F.col("entity_id").alias("contact_id"))
        .distinct()
    )
    base = capture.keep_changed(capture.eligible_contacts(sources.contacts), ids)
    state_now = store.read("sync_state", ver.state, schema_of("sync_state"))
    live = Sources(
        sources.contacts, sources.change_log, sources.emails, sources.phones, sources.group_members, state_now
    )
    with shuffled_joins(spark):
        captured = capture.enrich(base, live).persist()
        write_batch(captured.select("contact_id"), seen_root, batch_id)
        sync.run_once(spark, store, None, None, None, captured_rows=captured)
        captured.unpersist()


def run_sync_stream(
    spark: SparkSession,
    log_source: str,
    sources: Sources,
    store: SyncStore,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Drain the landed change log through capture and delivery; returns the contacts synced."""
    seen_root = f"{store.root}/seen"
    stream = landing_stream(spark, log_source, schema_of("change_log"), max_files_per_trigger)
    start(
        stream, lambda df, bid: sync_batch(spark, df, bid, sources, store, seen_root), checkpoint
    ).awaitTermination()
    return synced_contacts(spark, sources, store, seen_root)


def synced_contacts(spark: SparkSession, sources: Sources, store: SyncStore, seen_root: str) -> DataFrame:
    seen = read_batches(spark, seen_root, StructType.fromDDL(SEEN_DDL)).distinct()
    flags = sources.contacts.select("contact_id", (~F.col("is_deleted")).alias("present"))
    directory_now = sync.present_directory(store).drop("remote_id")
    out = seen.join(flags, "contact_id").join(directory_now, "contact_id", "left")
    return out.select(
        "contact_id",
        "present",
        *[F.when(F.col("present"), F.col(c)).alias(c) for c in entries.DIRECTORY_FIELDS],
    )
