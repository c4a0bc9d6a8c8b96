"""A directory held as a table: the effect of the queue's actions on it.

The directory has one entry per contact.  Applying net actions is one full outer join on
``contact_id`` between the current snapshot and the actions, which yields the next snapshot;
snapshots are written under new paths, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present
from syncweave.operators.entries import DIRECTORY_FIELDS, directory_fields
from syncweave.operators.queue import net_actions

DIRECTORY_COLUMNS = ("contact_id", "remote_id", *DIRECTORY_FIELDS)


def standin_directory(sync_state: DataFrame) -> DataFrame:
    """One entry per state row with a present remote id, holding only contact id and remote id."""
    base = sync_state.filter(is_present("remote_id")).select("contact_id", "remote_id")
    return base.select(
        "contact_id", "remote_id", *[F.lit(None).cast("string").alias(c) for c in DIRECTORY_FIELDS]
    )


def new_remote_id(contact_id: Column, queue_id: Column) -> Column:
    """The id a table target issues for a create: derived from the contact and the creating row."""
    return F.concat(F.lit("sw-"), contact_id.cast("string"), F.lit("-"), queue_id.cast("string"))


def apply_actions(directory: DataFrame, actions: DataFrame) -> DataFrame:
    """Next directory from net actions (one per contact, with ``last_queue_id`` and queue fields).

    create: a new entry under a new id, replacing any; update: every field replaced, the entry
    keeping its id, or added under the action's id; delete: removed; noop: unchanged.
    """
    acts = actions.select(
        "contact_id",
        F.col("action").alias("_action"),
        F.col("remote_id").alias("_net_remote"),
        F.col("last_queue_id").alias("_qid"),
        *directory_fields(actions),
    )
    acts = acts.select(
        "contact_id", "_action", "_net_remote", "_qid", *[F.col(c).alias(f"_new_{c}") for c in DIRECTORY_FIELDS]
    )
    joined = directory.join(acts, "contact_id", "full_outer")
    act = F.col("_action")
    has_entry = F.col("remote_id").isNotNull()
    remote = (
        F.when(act == "create", new_remote_id(F.col("contact_id"), F.col("_qid")))
        .when(act == "update", F.coalesce(F.col("remote_id"), F.col("_net_remote")))
        .when(act == "delete", F.lit(None))
        .otherwise(F.col("remote_id"))
    )
    replaced = act.isin("create", "update")
    fields = [F.when(replaced, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in DIRECTORY_FIELDS]
    keep = F.when(act.isNull() | (act == "noop"), has_entry).otherwise(act != "delete")
    return joined.filter(keep).select("contact_id", remote.alias("remote_id"), *fields)


def apply_to_directory(directory: DataFrame, queue: DataFrame) -> DataFrame:
    """Apply the whole queue's net actions to a directory snapshot; the last action per contact wins."""
    return apply_actions(directory, net_actions(queue))
