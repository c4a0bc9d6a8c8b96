"""Versioned writes to landed entries: apply a change only when its entity tag matches.

Changes of one entry form a chain: each is judged against the tag that the one before it left, so
of two writers that read the same version the second one gets a conflict.  '*' matches any
existing entry and is the default for deletes; a weak tag ('W/...') sets no condition on an
update; any other tag must equal the current one.

The chain is followed on tags alone.  Titles and contents join only where a change won.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.operators.sequence import fold_in_order
from syncweave.session import land

# Executors may lack this package; the function that judges a change travels with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOMES_DDL = "change_id BIGINT, entry_id STRING, op STRING, outcome STRING, etag_before STRING, etag_after STRING"
LANDED = -(2**63)


def new_etag(entry_id: Column, title: Column, content: Column) -> Column:
    body = F.concat_ws("\u001f", entry_id, F.coalesce(title, F.lit("")), F.coalesce(content, F.lit("")))
    return F.concat(F.lit('"'), F.substring(F.sha2(body, 256), 1, 16), F.lit('"'))


def tag_matches(tag: str | None, current: str | None, op: str) -> bool:
    if tag is None or tag == "*" or (op == "update" and tag.startswith("W/")):
        return True
    return tag == current


def judge(state: tuple | None, change) -> tuple[tuple | None, tuple]:
    """One change against (tag,), the entry as earlier changes left it; None if there is no entry."""
    before = state[0] if state else None
    if change.op == "landed":
        outcome, state = "landed", (change.new_tag,)
    elif state is None:
        outcome = "missing"
    elif not tag_matches(change.if_match, before, change.op):
        outcome = "conflict"
    else:
        outcome, state = "applied", None if change.op == "delete" else (change.new_tag,)
    after = state[0] if state else None
    return state, (change.change_id, change.entry_id, change.op, outcome, before, after)


def merge_if_match(entries: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply (change_id, entry_id, op, if_match, title, content) in order; returns (next entries, outcomes).

    ``op`` is 'update' or 'delete'.  The outcome of a change is 'applied', 'conflict' or
    'missing', with the entry's tag before and after it.
    """
    steps = changes.select("change_id", "entry_id", "op", "if_match", new_etag(F.col("entry_id"), F.col("title"), F.col("content")).alias("new_tag"))
    named = changes.select("entry_id").distinct()
    landed = entries.join(named, "entry_id", "left_semi").select(
        F.lit(LANDED).cast("long").alias("change_id"), "entry_id", F.lit("landed").alias("op"),
        F.lit(None).cast("string").alias("if_match"), F.col("etag").alias("new_tag"),
    )
    done = land(fold_in_order(landed.unionByName(steps), ["entry_id"], "change_id", judge, OUTCOMES_DDL), "change-outcomes")
    last = done.where("outcome = 'applied'").groupBy("entry_id").agg(F.max_by(F.struct("change_id", "op", "etag_after"), "change_id").alias("won"))
    won = last.select("entry_id", "won.*").join(changes.select("change_id", F.col("title").alias("new_title"), F.col("content").alias("new_content")), "change_id")
    kept = entries.join(won.drop("change_id"), "entry_id", "left").where("op IS NULL OR op != 'delete'")
    changed = F.col("op").isNotNull()
    following = kept.withColumns({
        "title": F.when(changed, F.col("new_title")).otherwise(F.col("title")),
        "content": F.when(changed, F.col("new_content")).otherwise(F.col("content")),
        "etag": F.when(changed, F.col("etag_after")).otherwise(F.col("etag")),
    })
    return following.select(*entries.columns), done.where("op != 'landed'")
