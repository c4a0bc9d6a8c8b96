"""Delivery of queue actions to a remote directory, one receipt per row, in queue order per contact.

Rows are hash-partitioned by contact and sorted by queue id inside each partition, so one
task sees all of a contact's rows in order and can carry the id a create returns to that
contact's later rows.  The writer is opened lazily on a partition's first row.  Spark may
run a task twice, so the queue id is passed as an idempotency key and delivery is
at-least-once; receipts are written once and read back by the caller.

Per-contact order is a real sequential constraint: a contact's rows cannot be split across
tasks.  Everything else about the batch is parallel.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_DDL = (
    "run_id BIGINT, queue_id BIGINT, contact_id BIGINT, action STRING, ok BOOLEAN, remote_id STRING, "
    "error_xml STRING, done_at TIMESTAMP_NTZ"
)

#: What the receipt of a row says that an earlier failure of its contact held back.
NOT_SENT = "not sent: an earlier row of this contact failed"


@dataclass
class Request:
    """One remote operation; ``queue_id`` doubles as the idempotency key."""

    method: str
    url: str
    body: str | None
    queue_id: int
    contact_id: int


@dataclass
class Outcome:
    ok: bool
    remote_id: str | None = None
    error: str | None = None


class Writer:
    """The remote side of delivery.  ``send`` performs one request and reports its outcome."""

    def send(self, request: Request) -> Outcome:
        raise NotImplementedError

    def close(self) -> None:
        return None


class TableTargetWriter(Writer):
    """A target that accepts every write and issues ids the way the directory table does."""

    def send(self, request: Request) -> Outcome:
        if request.method == "POST":
            return Outcome(True, f"sw-{request.contact_id}-{request.queue_id}")
        return Outcome(True, None)


def _deliver_partition(
    batches: Iterator[pd.DataFrame], make_writer: Callable[[], Writer], run_id: int, base: str
) -> Iterator[pd.DataFrame]:
    writer: Writer | None = None
    current: dict[int, str | None] = {}
    stopped: set[int] = set()
    try:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if writer is None:
                    writer = make_writer()
                cid = int(row.contact_id)
                rid = current.get(cid, row.remote_id)
                action = row.action
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                if cid in stopped:
                    out.append((run_id, row.queue_id, cid, action, False, rid, NOT_SENT, now))
                    continue
                if action == "noop":
                    out.append((run_id, row.queue_id, cid, action, True, rid, None, now))
                    continue
                if action == "create":
                    method, url = "POST", f"{base}/full"
                elif action == "update":
                    method, url = "PUT", f"{base}/full/{rid}"
                else:
                    method, url = "DELETE", f"{base}/base/{rid}"
                body = row.entry_xml if action != "delete" else None
                try:
                    res = writer.send(Request(method, url, body, int(row.queue_id), cid))
                except Exception as exc:
                    res = Outcome(False, None, str(exc))
                if not res.ok:
                    stopped.add(cid)
                if res.ok and action == "create":
                    current[cid] = res.remote_id
                    rid = res.remote_id
                elif res.ok and action == "delete":
                    current[cid] = None
                out.append((run_id, row.queue_id, cid, action, res.ok, rid if res.ok else row.remote_id, res.error, now))
            yield pd.DataFrame(
                out, columns=["run_id", "queue_id", "contact_id", "action", "ok", "remote_id", "error_xml", "done_at"]
            )
    finally:
        if writer is not None:
            writer.close()


def deliver(
    actions: DataFrame,
    make_writer: Callable[[], Writer],
    run_id: int,
    base: str,
) -> DataFrame:
    """Receipts for queue rows carrying ``action``, ``remote_id`` and ``entry_xml``.

    A contact's rows go out in order up to its first failure.  Later ones are not sent; their
    receipts say so and are not ok, so they stay queued.
    """
    staged = (
        actions.select("queue_id", "contact_id", "remote_id", "action", "entry_xml")
        .repartition("contact_id")
        .sortWithinPartitions("contact_id", "queue_id")
    )
    return staged.mapInPandas(
        lambda it: _deliver_partition(it, make_writer, run_id, base), RECEIPT_DDL
    ).withColumn("done_at", F.col("done_at").cast("timestamp_ntz"))
