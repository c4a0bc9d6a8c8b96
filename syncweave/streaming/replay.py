"""Queue replay across micro-batches with per-contact state.

State per contact is whether its directory entry exists and its last queue id.  It is a stored
table that each micro-batch joins and then changes for its own contacts alone.  Inside a
micro-batch rows look back by ranges of queue ids, so a contact that holds much of the queue is
spread over many tasks.  A row whose queue id is below the contact's last one is flagged as out
of order instead of being silently reordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncweave.functions.presence import is_present
from syncweave.operators.capture import action_for
from syncweave.operators.sequence import with_previous
from syncweave.plans.change_store import ChangeStore
from syncweave.sources.tables import schema_of
from syncweave.streaming.common import landing_stream, read_batches, start, write_batch

ACTION_DDL = "queue_id BIGINT, contact_id BIGINT, action STRING, error STRING"
STATE_DDL = "contact_id BIGINT, entry_exists BOOLEAN, last_queue_id BIGINT"


def decide_batch(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``ACTION_DDL`` rows of one micro-batch, with ``is_deleted``, given each contact's stored state."""
    known = rows.select("queue_id", "contact_id", "remote_id", "is_deleted").join(state, "contact_id", "left")
    late = F.col("queue_id") < F.col("last_queue_id")
    flagged = known.where(late).select(
        "queue_id", "contact_id", F.lit(None).cast("string").alias("action"), F.lit("out_of_order").alias("error"), "is_deleted"
    )
    ordered = with_previous(known.where(F.col("last_queue_id").isNull() | ~late), "contact_id", "queue_id", ["is_deleted"])
    before = F.when(F.col("has_prev"), ~F.col("prev_is_deleted")).otherwise(F.coalesce("entry_exists", is_present("remote_id")))
    return ordered.select(
        "queue_id", "contact_id", action_for(F.col("is_deleted"), before).alias("action"), F.lit(None).cast("string").alias("error"), "is_deleted"
    ).unionByName(flagged)


def replay_batch(store: ChangeStore, rows: DataFrame, batch_id: int, sink: str) -> None:
    """Append one micro-batch's actions and carry the state on; a batch that is done already is skipped."""
    if (store.resume() or 0) > batch_id:
        return
    decided_rows = store.replace("decided", decide_batch(rows, store.read("state")))
    write_batch(decided_rows.select("queue_id", "contact_id", "action", "error"), sink, batch_id)
    last = decided_rows.where("error IS NULL").groupBy("contact_id").agg(
        F.max_by(~F.col("is_deleted"), "queue_id").alias("entry_exists"), F.max("queue_id").alias("last_queue_id")
    )
    store.change("state", last)
    store.record(batch_id + 1)


def run_replay(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Drain the landed queue through the stream; returns every decided row (errors flagged)."""
    store = ChangeStore(spark, f"{sink}-state", {"state": STATE_DDL, "decided": f"{ACTION_DDL}, is_deleted BOOLEAN"})
    stream = landing_stream(spark, source, schema_of("sync_queue"), max_files_per_trigger)
    start(stream, lambda rows, batch_id: replay_batch(store, rows, batch_id, sink), checkpoint).awaitTermination()
    return read_batches(spark, sink, StructType.fromDDL(ACTION_DDL))


def decided(actions: DataFrame) -> DataFrame:
    """The actions alone; a row that came out of order ends the job, since its action is unknown."""
    late = F.raise_error(F.format_string("queue row %d came after a later row of its contact", "queue_id"))
    action = F.when(F.col("error").isNull(), F.col("action")).otherwise(late.cast("string"))
    return actions.select("queue_id", "contact_id", action.alias("action"))
