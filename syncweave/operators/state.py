"""Sync state: the contact-to-remote-id table, folded forward from a run's receipts.

Order matters: deletes are applied first, so a delete followed by a create in one run ends
with the new id rather than keeping the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present

STATE_COLUMNS = ("contact_id", "remote_id", "last_synced")


def latest_run_id(receipts: DataFrame) -> int | None:
    return receipts.agg(F.max("run_id")).first()[0]


def successful(receipts: DataFrame, run_id: int | None) -> DataFrame:
    ok = receipts.filter(F.col("ok"))
    if run_id is not None:
        ok = ok.filter(F.col("run_id") == F.lit(run_id))
    return ok.select("run_id", "queue_id", "contact_id", "action", "remote_id", "done_at").distinct()


def without_empty_creates(state: DataFrame, receipts: DataFrame) -> DataFrame:
    """The state without rows that hold no id for contacts created by these receipts, so that the new id is stored."""
    created = receipts.filter(F.col("ok") & (F.col("action") == "create")).select("contact_id").distinct()
    blocked = state.filter(~is_present("remote_id")).join(created, "contact_id", "left_semi").select("contact_id").distinct()
    return state.join(blocked, "contact_id", "left_anti").select(*STATE_COLUMNS)


def record_deletes(state: DataFrame, receipts: DataFrame) -> DataFrame:
    deleted = receipts.filter(F.col("action") == "delete").select("contact_id").distinct()
    return state.join(deleted, "contact_id", "left_anti")


def last_success(receipts: DataFrame) -> DataFrame:
    """Per contact, the last successful receipt by (done_at, queue_id)."""
    return receipts.groupBy("contact_id").agg(
        F.max_by(F.struct("action", "remote_id", "done_at"), F.struct("done_at", "queue_id")).alias("_l")
    ).select("contact_id", "_l.action", "_l.remote_id", "_l.done_at")


def record_creates(state: DataFrame, last: DataFrame) -> DataFrame:
    """Insert (contact, remote id, done_at) for creates; an existing row wins."""
    creates = last.filter(F.col("action") == "create").select(
        "contact_id", "remote_id", F.col("done_at").alias("last_synced")
    )
    return state.unionByName(creates.join(state.select("contact_id"), "contact_id", "left_anti"))


def record_updates(state: DataFrame, last: DataFrame) -> DataFrame:
    """Stamp ``last_synced`` on every row whose remote id equals an update receipt's (case-sensitive)."""
    stamps = (
        last.filter((F.col("action") == "update") & F.col("remote_id").isNotNull())
        .groupBy("remote_id")
        .agg(F.max("done_at").alias("_stamp"))
    )
    joined = state.join(stamps, "remote_id", "left")
    return joined.select(
        "contact_id", "remote_id", F.coalesce(F.col("_stamp"), F.col("last_synced")).alias("last_synced")
    )


def fold_receipts(state: DataFrame, receipts: DataFrame, run_id: int | None = None) -> DataFrame:
    """Next sync state after one run's successful receipts (the latest run by default)."""
    if run_id is None:
        run_id = latest_run_id(receipts)
    ok = successful(receipts, run_id)
    state = state.select(*STATE_COLUMNS)
    after_deletes = record_deletes(state, ok)
    last = last_success(ok)
    with_creates = record_creates(after_deletes, last)
    return record_updates(with_creates, last).select(*STATE_COLUMNS)
