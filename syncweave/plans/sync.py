"""Scheduled sync runs over a versioned store: refill gate, capture, enqueue, watermark,
batch, replay, apply to a directory table, fold state, carry ids, acknowledge, summarize.

Every run writes new versions of the queue, sync state and directory, then its receipts,
and appends its row to ``runs`` last; a run that stops before that leaves the previous
versions current, so the next run simply starts again from them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncweave.functions.presence import is_present
from syncweave.operators import capture, directory, entries, queue, state
from syncweave.operators.sequence import with_last_before
from syncweave.operators.reports import summary_message
from syncweave.plans.store import SyncStore, advance_watermark
from syncweave.session import land
from syncweave.sources.tables import Sources, schema_of

RUN_SUMMARY_DDL = (
    "captured BIGINT, created BIGINT, updated BIGINT, deleted BIGINT, processed BIGINT, "
    "watermark TIMESTAMP_NTZ, message STRING"
)
DIRECTORY_DDL = (
    "contact_id BIGINT, remote_id STRING, given_name STRING, family_name STRING, organization_name STRING, "
    "job_title STRING, email STRING, email_label STRING, phone_text STRING, phone_label STRING"
)
#: Queue rows that a drain delivers between two writes of the whole tables.
ROWS_AT_ONCE = 5_000_000


@dataclass
class Versions:
    run_id: int
    watermark: dt.datetime | None
    queue: int
    state: int
    directory: int


def seed(store: SyncStore, queue_df: DataFrame, state_df: DataFrame, directory_df: DataFrame | None = None) -> Versions:
    """Version 0 of the store from existing tables (the directory defaults to the stand-in)."""
    if directory_df is None:
        directory_df = directory.standin_directory(state_df)
    store.write(queue_df.select(*queue.QUEUE_ALL_COLUMNS), "queue", 0)
    store.write(state_df.select(*state.STATE_COLUMNS), "sync_state", 0)
    store.write(directory_df.select(*directory.DIRECTORY_COLUMNS), "directory", 0)
    return Versions(0, None, 0, 0, 0)


def current(store: SyncStore) -> Versions | None:
    last = store.last_run()
    if last is None:
        return None
    return Versions(last.run_id, last.watermark, last.queue_version, last.state_version, last.directory_version)


def _read(store: SyncStore, table: str, version: int, ddl: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    return store.read(table, version, schema)


def batch_receipts(batch: DataFrame, run_id: int | Column, done_at: dt.datetime, current_dir: DataFrame) -> DataFrame:
    """Receipts of a batch applied to a table target, where every write succeeds.

    ``run_id`` may be a column, for rows of several batches in a row.  A create issues a new id; later rows of the contact in the batch use it; a delete clears it.
    Without either, the id is the contact's entry's own, or else the one on the queue row.
    """
    own = current_dir.filter(is_present("remote_id")).select("contact_id", F.col("remote_id").alias("_own"))
    batch = batch.join(own, "contact_id", "left")
    new_id = directory.new_remote_id(F.col("contact_id"), F.col("queue_id"))
    staged = with_last_before(
        batch.withColumn(
            "_issued", F.when(F.col("action") == "create", new_id).when(F.col("action") == "delete", F.lit(""))
        ),
        "contact_id",
        "queue_id",
        "_issued",
    ).withColumnRenamed("last__issued", "_carried")
    carried = F.when(F.col("_carried") == "", F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("_carried"), F.col("_own"), F.when(is_present("remote_id"), F.col("remote_id")))
    )
    remote = F.when(F.col("action") == "create", new_id).otherwise(carried)
    return staged.select(
        (run_id if isinstance(run_id, Column) else F.lit(run_id)).cast("bigint").alias("run_id"),
        "queue_id",
        "contact_id",
        "action",
        F.lit(True).alias("ok"),
        remote.alias("remote_id"),
        F.lit(None).cast("string").alias("error_xml"),
        F.lit(done_at).cast("timestamp_ntz").alias("done_at"),
    )


def last_changes(batch: DataFrame, receipts: DataFrame, *keys: str) -> DataFrame:
    """(keys, action, _rid, directory fields) of each key's last row that is not a noop, with the id its
    receipt holds (a noop changes nothing, so it never decides)."""
    last = (
        batch.filter(F.col("action") != "noop")
        .join(receipts.select("queue_id", F.col("remote_id").alias("_rid")), "queue_id")
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[c for c in batch.columns if c not in keys], "_rid"), "queue_id").alias("_l"))
        .select(*keys, "_l.*")
    )
    return last.select(*keys, "action", "_rid", *entries.directory_fields(last))


def apply_batch(current_dir: DataFrame, batch: DataFrame, receipts: DataFrame) -> DataFrame:
    """Next directory after a batch: per contact its last change decides."""
    fields = last_changes(batch, receipts, "contact_id").select(
        "contact_id", "action", "_rid", *[F.col(c).alias(f"_new_{c}") for c in entries.DIRECTORY_FIELDS]
    )
    joined = current_dir.join(fields, "contact_id", "full_outer")
    act = F.col("action")
    upsert = act.isin("create", "update")
    remote = F.when(act == "create", F.col("_rid")).when(
        act == "update", F.coalesce(F.col("_rid"), F.col("remote_id"))
    ).otherwise(F.col("remote_id"))
    keep = F.when(act.isNull() | (act == "noop"), F.col("remote_id").isNotNull()).otherwise(act != "delete")
    cols = [F.when(upsert, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in entries.DIRECTORY_FIELDS]
    return joined.filter(keep).select("contact_id", remote.alias("remote_id"), *cols)


def run_once(
    spark: SparkSession,
    store: SyncStore,
    sources: Sources | None,
    as_of: dt.datetime | None,
    batch_size: int | None = queue.DEFAULT_BATCH_SIZE,
    group_ids: Iterable[int] | None = None,
    default_watermark: dt.datetime = capture.DEFAULT_WATERMARK,
    target: bool = True,
    captured_rows: DataFrame | None = None,
) -> DataFrame:
    """One run; returns its one-row summary.

    ``sources=None`` skips capture (a drain step); ``captured_rows`` enqueues rows captured
    elsewhere (a stream's micro-batch) instead of capturing by watermark.
    """
    row, _ = run_step(
        spark, store, sources, as_of, batch_size, group_ids, default_watermark, target, captured_rows
    )
    out = spark.createDataFrame(
        [row], "captured BIGINT, created BIGINT, updated BIGINT, deleted BIGINT, processed BIGINT, watermark TIMESTAMP_NTZ"
    )
    return out.withColumn(
        "message", summary_message(F.col("created"), F.col("updated"), F.col("deleted"), F.col("processed"))
    )


def run_step(
    spark: SparkSession,
    store: SyncStore,
    sources: Sources | None,
    as_of: dt.datetime | None,
    batch_size: int | None = queue.DEFAULT_BATCH_SIZE,
    group_ids: Iterable[int] | None = None,
    default_watermark: dt.datetime = capture.DEFAULT_WATERMARK,
    target: bool = True,
    captured_rows: DataFrame | None = None,
    versions: Versions | None = None,
) -> tuple[tuple, Versions | None]:
    """One run: its summary figures (captured, created, updated, deleted, processed, watermark)
    and the versions it recorded.  ``versions`` saves a read of the runs table."""
    ver = versions or current(store)
    if ver is None:
        raise RuntimeError("the store has no recorded run; seed it first")
    watermark = ver.watermark or default_watermark
    run_id = ver.run_id + 1
    q = _read(store, "queue", ver.queue, schema_of("sync_queue"))
    st = _read(store, "sync_state", ver.state, schema_of("sync_state"))
    dr = _read(store, "directory", ver.directory, DIRECTORY_DDL)

    captured_n = 0
    next_watermark = watermark
    qv = ver.queue
    if sources is not None:
        # Entries that earlier runs made are known to the store alone.
        sources = replace(sources, sync_state=st)
    if captured_rows is not None:
        q, captured_n = queue.enqueue_counted(q, captured_rows)
        if target:
            q, qv = store.write_next(q, "queue")
    elif sources is not None:
        gate = queue.refill_gate(q, batch_size).first() if batch_size else None
        if gate is None or gate["capture"]:
            if group_ids is not None:
                captured = capture.capture_group(sources, group_ids, watermark, as_of)
            else:
                captured = capture.capture_all(sources, watermark, as_of)
            q, captured_n = queue.enqueue_counted(q, captured)
            next_watermark = advance_watermark(watermark, as_of, captured=True)
            if target:
                q, qv = store.write_next(q, "queue")

    batch = queue.next_batch(q, batch_size)
    replayed = queue.replay_queue(batch)
    done_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    receipts = batch_receipts(replayed, run_id, done_at, dr)
    sv, dv, rv = ver.state, ver.directory, None
    if target:
        receipts, rv = store.write_next(receipts, "receipts")
        _, dv = store.write_next(apply_batch(dr, replayed, receipts), "directory")
        _, sv = store.write_next(state.fold_receipts(state.without_empty_creates(st, receipts), receipts, run_id), "sync_state")
        _, qv = store.write_next(queue.propagate_ids(queue.acknowledge(q, receipts), receipts), "queue")
    totals = receipts.agg(
        F.count_if(F.col("action") == "create").alias("created"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "delete").alias("deleted"),
        F.count(F.lit(1)).alias("processed"),
    ).first()
    new_ver = None
    if target:
        store.record_run(run_id, next_watermark, captured_n, totals["processed"], qv, sv, dv, rv)
        new_ver = Versions(run_id, next_watermark, qv, sv, dv)
    row = (
        int(captured_n),
        int(totals["created"]),
        int(totals["updated"]),
        int(totals["deleted"]),
        int(totals["processed"]),
        next_watermark,
    )
    return row, new_ver


def present_directory(store: SyncStore) -> DataFrame:
    ver = current(store)
    return _read(store, "directory", ver.directory, DIRECTORY_DDL)


def numbered_batches(q: DataFrame, batch_size: int, first_run: int, most_rows: int) -> DataFrame:
    """The first rows of the queue, whole batches of at most ``most_rows`` together, each with the ``run_id`` of its batch.

    Rows are counted by ranges of queue ids, so no task sees the whole queue.
    """
    parts = land(q.repartitionByRange("queue_id").withColumn("_part", F.spark_partition_id()), "queue-ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    at = F.row_number().over(Window.partitionBy("_part").orderBy("queue_id")) - 1
    placed = parts.withColumn("_own", at).join(F.broadcast(before), "_part").withColumn("_at", F.col("_own") + F.col("_before"))
    run_id = F.floor(F.col("_at") / F.lit(batch_size)).cast("bigint") + F.lit(first_run)
    whole = max(1, most_rows // batch_size) * batch_size
    return placed.where(F.col("_at") < whole).select(*q.columns, run_id.alias("run_id"))


def net_receipts(receipts: DataFrame, run_id: int) -> DataFrame:
    """One receipt per contact for what several batches did to it: create, update or delete."""
    at = lambda action: F.max(F.when(F.col("action") == action, F.col("queue_id")))
    last = receipts.where("action != 'noop'").groupBy("contact_id").agg(
        F.max_by(F.struct("queue_id", "action", "remote_id", "done_at"), "queue_id").alias("_l"),
        (at("create") > F.coalesce(at("delete"), F.lit(-(2**63)))).alias("_made"),
    )
    action = F.when((F.col("_l.action") == "update") & F.col("_made"), "create").otherwise(F.col("_l.action"))
    return last.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "_l.queue_id", "contact_id", action.alias("action"),
        F.lit(True).alias("ok"), "_l.remote_id", "_l.done_at",
    )


def drain(
    spark: SparkSession, store: SyncStore, batch_size: int | None = queue.DEFAULT_BATCH_SIZE, most_rows: int = ROWS_AT_ONCE
) -> DataFrame:
    """Run batches with no capture until the queue is empty; resumes from the last recorded run.

    Every write to a table target succeeds, so what a batch does follows from the rows before it
    and many batches are delivered by one job.  Each batch is a run of its own: ``receipts`` say
    which queue rows it took, ``directory_changes`` and ``state_changes`` what it left of every
    contact it touched.  The whole tables are written, and the runs recorded, after at most
    ``most_rows`` queue rows.
    """
    ver = current(store)
    while True:
        q = _read(store, "queue", ver.queue, schema_of("sync_queue"))
        if q.isEmpty():
            return present_directory(store)
        ver = _deliver_batches(store, ver, q, batch_size or most_rows, most_rows)


def _deliver_batches(store: SyncStore, ver: Versions, q: DataFrame, batch_size: int, most_rows: int) -> Versions:
    st = _read(store, "sync_state", ver.state, schema_of("sync_state"))
    dr = _read(store, "directory", ver.directory, DIRECTORY_DDL)
    replayed = land(queue.replay_queue(numbered_batches(q, batch_size, ver.run_id + 1, most_rows)), "replayed")
    done_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    receipts, rv = store.write_next(batch_receipts(replayed, F.col("run_id"), done_at, dr), "receipts")

    changes = last_changes(replayed, receipts, "run_id", "contact_id").withColumnRenamed("_rid", "remote_id")
    changes, _ = store.write_next(changes.withColumn("gone", F.col("action") == "delete").drop("action"), "directory_changes")
    store.write_next(changes.select("run_id", "contact_id", "remote_id", F.lit(done_at).cast("timestamp_ntz").alias("last_synced"), "gone"), "state_changes")

    runs = receipts.groupBy("run_id").agg(F.count(F.lit(1)).alias("processed"))
    last_run = runs.agg(F.max("run_id")).first()[0]
    _, dv = store.write_next(apply_batch(dr, replayed, receipts), "directory")
    net = net_receipts(receipts, last_run)
    kept = state.record_deletes(state.without_empty_creates(st, net), receipts)
    _, sv = store.write_next(state.fold_receipts(kept, net, last_run), "sync_state")
    _, qv = store.write_next(queue.propagate_ids(queue.acknowledge(q, receipts), receipts), "queue")
    store.record_runs(runs, ver.watermark, qv, sv, dv, rv)
    return Versions(last_run, ver.watermark, qv, sv, dv)
