"""Scheduled runs one after another over stored changes.

Every run captures what changed since the one before, decides each contact's action against the
state that is left, and writes only what it changed: queue rows, receipts, directory entries and
sync state.  The store keeps the last run's queue rows and receipts; between runs the queue is empty,
since every run delivers all it captured.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.operators import capture, directory
from syncweave.operators.entries import DIRECTORY_FIELDS, directory_fields
from syncweave.plans.change_store import ChangeStore
from syncweave.sources.tables import SCHEMAS, Sources

_FIELDS = ", ".join(f"{c} STRING" for c in DIRECTORY_FIELDS)
TABLES = {
    "sync_state": SCHEMAS["sync_state"],
    "directory": f"contact_id BIGINT, remote_id STRING, {_FIELDS}",
    "queue": SCHEMAS["sync_queue"] + ", action STRING, evicted BOOLEAN",
    "receipts": SCHEMAS["sync_receipts"].replace("run_id BIGINT, queue_id BIGINT", "queue_id BIGINT, run_id BIGINT"),
}
SUMMARY_DDL = (
    "run_no INT, as_of TIMESTAMP_NTZ, captured BIGINT, created BIGINT, updated BIGINT, deleted BIGINT, noops BIGINT, entries BIGINT"
)
#: Queue ids of a run start at its number times this; contact ids are below it.
RUN_IDS = 1 << 40


def open_store(spark: SparkSession, root: str, state: DataFrame, more_tables: dict[str, str] | None = None) -> ChangeStore:
    """A store that goes on after its last recorded run, or starts from ``state`` if it has none."""
    store = ChangeStore(spark, root, TABLES | (more_tables or {}))
    if store.resume() is None:
        store.replace("sync_state", state)
        store.replace("directory", directory.standin_directory(state))
        store.record(0, as_of=None, entries=store.read("directory").count())
    return store


def deliver_captured(store: ChangeStore, captured: DataFrame, run_no: int, done_at: dt.datetime) -> dict[str, int]:
    """Deliver captured contacts, one row each, to the directory table and count them by action.

    ``captured`` holds queue rows and ``evicted``.  Only the captured contacts are written.
    """
    queue_id = F.lit(run_no).cast("long") * RUN_IDS + F.col("contact_id")
    rows = capture.classify_actions(captured).withColumn("queue_id", queue_id)
    rows = store.replace("queue", rows)
    action, done = F.col("action"), F.lit(done_at).cast("timestamp_ntz")
    issued = F.when(action == "create", directory.new_remote_id(F.col("contact_id"), F.col("queue_id"))).otherwise(F.col("remote_id"))
    store.replace("receipts", rows.select(
        "queue_id", F.lit(run_no).cast("long").alias("run_id"), "contact_id", "action", F.lit(True).alias("ok"),
        issued.alias("remote_id"), F.lit(None).cast("string").alias("error_xml"), done.alias("done_at"),
    ))
    store.change("sync_state", rows.select(
        "contact_id", issued.alias("remote_id"), done.alias("last_synced"), F.col("is_deleted").alias("gone")
    ))
    store.change("directory", rows.where(action != "noop").select(
        "contact_id", issued.alias("remote_id"), *directory_fields(rows), F.col("is_deleted").alias("gone")
    ))
    found = {r.action: r["count"] for r in rows.groupBy("action").count().collect()}
    return {a: found.get(a, 0) for a in ("create", "update", "delete", "noop")}


def run_schedule(
    spark: SparkSession,
    sources: Sources,
    root: str,
    times: Iterable[dt.datetime],
    first_watermark: dt.datetime = capture.DEFAULT_WATERMARK,
) -> DataFrame:
    """One run at each of ``times`` in order; returns one row per run recorded under ``root``.

    A run takes changes after the run before it.  Called again with the same times, perhaps more
    of them, it goes on after the last recorded run.
    """
    store = open_store(spark, root, sources.sync_state)
    done, facts = store.runs()[-1]
    watermark = dt.datetime.fromisoformat(facts["as_of"]) if facts["as_of"] else first_watermark
    entries = facts["entries"]
    for as_of in list(times)[done:]:
        live = replace(sources, sync_state=store.read("sync_state"))
        captured = capture.capture_all(live, watermark, as_of).withColumn("evicted", F.lit(False))
        done += 1
        n = deliver_captured(store, captured, done, as_of)
        entries += n["create"] - n["delete"]
        store.record(done, as_of=as_of.isoformat(), captured=sum(n.values()), entries=entries, **n)
        watermark = as_of
    rows = [
        (run_no, dt.datetime.fromisoformat(f["as_of"]), f["captured"], f["create"], f["update"], f["delete"], f["noop"], f["entries"])
        for run_no, f in store.runs() if run_no
    ]
    return spark.createDataFrame(rows, SUMMARY_DDL)
