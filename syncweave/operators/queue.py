"""The sync queue: enqueue, refill gate, batches, and the replay that decides each row's action.

Delivering a queue decides rows one at a time, in order, against the directory as the
previous rows left it.  That sequential loop is stated here as set operations:

* ``replay_queue`` -- a row's entry exists if the contact's previous row was not a delete;
  for a contact's first row, if that row carries a present remote id.
* ``net_actions`` -- one action per contact: its last row judged against its first row's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present
from syncweave.operators.capture import QUEUE_COLUMNS, action_for
from syncweave.operators.sequence import DEFAULT_RANGE_BITS, with_previous
from syncweave.session import land

QUEUE_ALL_COLUMNS = ("queue_id", *QUEUE_COLUMNS)
DEFAULT_BATCH_SIZE = 50


def replay_queue(queue: DataFrame, range_bits: int = DEFAULT_RANGE_BITS) -> DataFrame:
    """Adds ``action`` to every queue row, given the same contact's earlier rows."""
    prev = with_previous(queue, "contact_id", "queue_id", ["is_deleted"], range_bits)
    exists = F.when(F.col("has_prev"), ~F.col("prev_is_deleted")).otherwise(is_present("remote_id"))
    return prev.withColumn("action", action_for(F.col("is_deleted"), exists)).drop("has_prev", "prev_is_deleted")


def replay_actions(queue: DataFrame, range_bits: int = DEFAULT_RANGE_BITS) -> DataFrame:
    return replay_queue(queue.select("queue_id", "contact_id", "remote_id", "is_deleted"), range_bits).select(
        "queue_id", "contact_id", "action"
    )


NET_COLUMNS = ("first_name", "last_name", "organization", "job_title", "email", "phone", "is_deleted")


def net_actions(queue: DataFrame, carry: tuple[str, ...] = NET_COLUMNS) -> DataFrame:
    """One action per contact: the last row (highest queue id) against the first row's remote id.

    ``min_by`` / ``max_by`` aggregate partially before the shuffle, so a hot contact is cheap.
    """
    carried = [c for c in QUEUE_COLUMNS if c not in ("contact_id",)]
    agg = queue.groupBy("contact_id").agg(
        F.min_by(F.col("remote_id"), F.col("queue_id")).alias("_first_remote"),
        F.min(F.col("queue_id")).alias("first_queue_id"),
        F.max_by(F.struct("queue_id", *carried), F.col("queue_id")).alias("_last"),
    )
    start = is_present("_first_remote")
    out = agg.select(
        "contact_id",
        F.col("_last.queue_id").alias("last_queue_id"),
        F.when(start, F.col("_first_remote")).alias("remote_id"),
        action_for(F.col("_last.is_deleted"), start).alias("action"),
        *[F.col(f"_last.{c}").alias(c) for c in carried if c != "remote_id"],
        "first_queue_id",
    )
    return out


def net_actions_report(queue: DataFrame) -> DataFrame:
    return net_actions(queue).select(
        "contact_id", "last_queue_id", "remote_id", "action", *NET_COLUMNS
    )


def next_batch(queue: DataFrame, batch_size: int | None = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The ``batch_size`` rows with the lowest queue ids; ``None`` takes the whole queue.

    An ordered limit runs as a top-k per partition followed by one small merge.
    """
    if batch_size is None:
        return queue
    return queue.orderBy("queue_id").limit(int(batch_size))


def queue_depth(queue: DataFrame) -> DataFrame:
    return queue.agg(F.count(F.lit(1)).alias("depth"))


def refill_gate(queue: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row: depth, threshold (3 x batch size) and whether capture runs (depth < threshold)."""
    threshold = F.lit(3 * int(batch_size)).cast("bigint")
    return queue_depth(queue).select(
        F.col("depth").cast("bigint").alias("depth"),
        threshold.alias("threshold"),
        (F.col("depth") < threshold).alias("capture"),
    )


def assign_queue_ids(queue: DataFrame, captured: DataFrame) -> tuple[DataFrame, int]:
    """Gives captured rows (one per contact) ids above every existing queue id, rising with contact id.

    ``id = max(existing) + 1 + (contact_id - min(captured contact_id))``: a few scalars reach
    the driver, and no global ``row_number`` funnels the rows through one task.  The rows are
    stored first, so the capture runs once.  Also returns how many rows were captured.
    """
    captured = land(captured, "captured")
    top = queue.agg(F.max("queue_id")).first()[0]
    low, high, n = captured.agg(F.min("contact_id"), F.max("contact_id"), F.count(F.lit(1))).first()
    if not n:
        return captured.select(F.lit(None).cast("bigint").alias("queue_id"), *QUEUE_COLUMNS).limit(0), 0
    offset = (top if top is not None else 0) + 1 - low
    if high + offset >= 2**63:
        raise OverflowError("queue ids would exceed BIGINT")
    return captured.select((F.col("contact_id") + F.lit(offset)).alias("queue_id"), *QUEUE_COLUMNS), int(n)


def enqueue_counted(queue: DataFrame, captured: DataFrame) -> tuple[DataFrame, int]:
    """The next queue, and the number of rows appended."""
    new_rows, n = assign_queue_ids(queue, captured)
    return queue.select(*QUEUE_ALL_COLUMNS).unionByName(new_rows), n


def enqueue(queue: DataFrame, captured: DataFrame) -> DataFrame:
    """The next queue: every existing row unchanged, plus the captured rows under new ids."""
    return enqueue_counted(queue, captured)[0]


def pair_outcomes(receipts: DataFrame) -> DataFrame:
    """One row per (run_id, queue_id): contact, whether any receipt succeeded, and the latest action.

    The action is the latest receipt's by ``done_at``; among tied receipts the alphabetically
    smallest.  All of it is a partial aggregate.
    """
    newest_first = F.struct(
        (-F.unix_micros(F.col("done_at").cast("timestamp"))).alias("t"), F.col("action").alias("a")
    )
    return receipts.groupBy("run_id", "queue_id").agg(
        F.first("contact_id").alias("contact_id"),
        F.bool_or("ok").alias("ok"),
        F.min(newest_first)["a"].alias("action"),
    )


def pending_after_failure(receipts: DataFrame, whole_batch: bool = False) -> DataFrame:
    """Pairs of a run that stay queued: per contact, the first failure and everything after it.

    With ``whole_batch`` the stricter rule applies: everything from the run's first failure on.
    """
    pairs = receipts.groupBy("run_id", "queue_id").agg(
        F.first("contact_id").alias("contact_id"), F.bool_or("ok").alias("ok")
    )
    keys = ["run_id"] if whole_batch else ["run_id", "contact_id"]
    first_fail = pairs.filter(~F.col("ok")).groupBy(*keys).agg(F.min("queue_id").alias("_first_fail"))
    return (
        pairs.join(first_fail, keys, "inner")
        .filter(F.col("queue_id") >= F.col("_first_fail"))
        .select("run_id", "queue_id", "contact_id", (~F.col("ok")).alias("failed"))
    )


def last_id_changes(receipts: DataFrame) -> DataFrame:
    """Per contact, its latest successful create or delete (highest done_at, then queue_id)."""
    ok = receipts.filter(F.col("ok") & F.col("action").isin("create", "delete"))
    return ok.groupBy("contact_id").agg(
        F.max_by(F.struct("action", "remote_id"), F.struct("done_at", "queue_id")).alias("_last")
    ).select("contact_id", F.col("_last.action").alias("_id_action"), F.col("_last.remote_id").alias("_new_id"))


def propagate_ids(queue: DataFrame, receipts: DataFrame) -> DataFrame:
    """After a create the contact's queue rows take the new id; after a delete, NULL (which wins)."""
    changes = last_id_changes(receipts)
    joined = queue.join(changes, "contact_id", "left")
    remote = (
        F.when(F.col("_id_action") == "create", F.col("_new_id"))
        .when(F.col("_id_action") == "delete", F.lit(None).cast("string"))
        .otherwise(F.col("remote_id"))
    )
    return joined.withColumn("remote_id", remote).select(*QUEUE_ALL_COLUMNS)


def acknowledge(queue: DataFrame, receipts: DataFrame) -> DataFrame:
    """Removes queue rows with a successful receipt in any run, noops included."""
    done = receipts.filter(F.col("ok")).select("queue_id").distinct()
    return queue.join(done, "queue_id", "left_anti")


def recover_interrupted_run(queue: DataFrame, receipts: DataFrame) -> DataFrame:
    """The remaining queue after a stop: acknowledged rows removed, new or cleared ids carried forward."""
    return propagate_ids(acknowledge(queue, receipts), receipts)
