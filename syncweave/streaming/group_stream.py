"""Continuous group sync from the change log read as a stream.

Every micro-batch captures the members that its log rows name, and works out drift and evictions
again against the state that earlier micro-batches left.  Each is one recorded run over stored
changes, so a micro-batch writes the captured contacts alone, and one that is replayed after a
stop finds its run recorded and is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.operators import capture
from syncweave.operators.entries import DIRECTORY_FIELDS, directory_fields
from syncweave.plans.change_store import ChangeStore
from syncweave.plans.schedule import deliver_captured, open_store
from syncweave.sources.tables import Sources, schema_of
from syncweave.streaming.common import landing_stream, start

CAPTURED = "contact_id BIGINT, evicted BOOLEAN, present BOOLEAN, " + ", ".join(f"{c} STRING" for c in DIRECTORY_FIELDS)


def sync_group_batch(
    store: ChangeStore, log_rows: DataFrame, batch_id: int, sources: Sources, group_ids: Iterable[int], entity_table: str
) -> None:
    """Capture and deliver one micro-batch; log rows count whatever their stamps."""
    if store.resume() > batch_id:
        return
    live = replace(sources, change_log=log_rows, sync_state=store.read("sync_state"))
    members, tombstones = capture.capture_group_parts(live, group_ids, None, None, entity_table)
    captured = members.withColumn("evicted", F.lit(False)).unionByName(tombstones.withColumn("evicted", F.lit(True)))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    n = deliver_captured(store, captured, batch_id + 1, now)
    rows = store.read("queue")
    present = ~F.col("is_deleted")
    fields = rows.select("contact_id", "evicted", present.alias("present"), *directory_fields(rows))
    store.change("captured", fields.select(
        "contact_id", "evicted", "present", *[F.when(F.col("present"), F.col(c)).alias(c) for c in DIRECTORY_FIELDS]
    ))
    store.record(batch_id + 1, as_of=now.isoformat(), **n)


def run_group_stream(
    spark: SparkSession,
    log_source: str,
    sources: Sources,
    root: str,
    checkpoint: str,
    group_ids: Iterable[int],
    entity_table: str = capture.CONTACT_TAG,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Drain the landed change log; returns one row per contact captured so far, as last captured.

    ``present`` says that the contact is in the directory now; its entry's fields are NULL otherwise.
    """
    store = open_store(spark, root, sources.sync_state, {"captured": CAPTURED})
    group_ids = list(group_ids)
    start(
        landing_stream(spark, log_source, schema_of("change_log"), max_files_per_trigger),
        lambda rows, batch_id: sync_group_batch(store, rows, batch_id, sources, group_ids, entity_table),
        checkpoint,
    ).awaitTermination()
    store.resume()
    return store.read("captured")
