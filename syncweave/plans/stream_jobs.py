"""Streaming jobs over stored tables, each taking ``(spark, location)`` and returning what the stream wrote.

The streams read the table's own files.  Where the order of rows matters all files present go
into one micro-batch, whatever order they were written in; streams over the change log, whose
order does not, take a bounded number each time.  A service that follows a landing folder calls
the ``streaming`` functions itself and sets the files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncweave.plans import sync
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.tables import read_sources, read_table, schema_of, table_path
from syncweave.streaming import counts, group_stream, ingest, replay, sync_stream

#: Files of the change log that one micro-batch takes at most.
LOG_FILES = 16
GROUPS = (1, 2)


def _files(location: str, table: str) -> str:
    """A pattern for the table's path: a stream takes a single file only through one."""
    return table_path(location, table) + "*"


def _sink(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_change_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Changes and distinct entities per day and entity table."""
    return counts.run_change_counts(spark, _files(location, "change_log"), *_sink(spark, "stream-counts"), None)


def stream_run_status_job(spark: SparkSession, location: str) -> DataFrame:
    """Runs, delivered and failed queue rows, and the latest delivery, from the receipts."""
    return counts.run_status(spark, _files(location, "sync_receipts"), *_sink(spark, "stream-status"), None)


def stream_feed_ingest_job(spark: SparkSession, location: str) -> DataFrame:
    """Entries of the landed video pages; bad pages go to a quarantine table."""
    return ingest.run_feed_ingest(spark, _files(location, "feed_pages"), *_sink(spark, "stream-ingest"), "videos", None)


def replay_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """The action of every queued row, given the contact's earlier rows."""
    return replay.decided(replay.run_replay(spark, _files(location, "sync_queue"), *_sink(spark, "stream-replay"), None))


def sync_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """The directory entries of all contacts that the change log names, after capture and delivery."""
    store = SyncStore(spark, scratch_path(spark, "stream-store"))
    ver = sync.seed(store, spark.createDataFrame([], schema_of("sync_queue")), read_table(spark, location, "sync_state"))
    store.record_run(ver.run_id, None, 0, 0, ver.queue, ver.state, ver.directory)
    _, checkpoint = _sink(spark, "stream-sync")
    return sync_stream.run_sync_stream(spark, _files(location, "change_log"), read_sources(spark, location), store, checkpoint, LOG_FILES)


def sync_group_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """Every contact that group sync captured while it read the change log, as last captured."""
    root = scratch_path(spark, "group-stream")
    return group_stream.run_group_stream(
        spark, _files(location, "change_log"), read_sources(spark, location), f"{root}/store", f"{root}/checkpoint", GROUPS,
        max_files_per_trigger=LOG_FILES,
    )
