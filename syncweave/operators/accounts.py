"""Ordered changes to directory accounts: users, nicknames, mailing lists and their recipients.

A nickname is accepted only if its user exists at that moment, and leaves with that user; a
recipient depends on its list in the same way.  So users and lists are replayed first.  Changes
that depend on them ride along and learn which life of their owner they found, and when that
life ends.  With this, nicknames and recipients are replayed on their own.

Creating what exists is rejected with code 1300, changing or removing what does not exist, or
adding to it, with 1301.  Passwords are never handled.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.operators.sequence import fold_in_order
from syncweave.session import land

# Executors may lack this package; the functions that replay changes travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTITY_EXISTS, ENTITY_DOES_NOT_EXIST = 1300, 1301
REASONS = {ENTITY_EXISTS: "EntityExists", ENTITY_DOES_NOT_EXIST: "EntityDoesNotExist"}
KEYS = ["entity", "domain", "name"]
LANDED = -(2**63)
OWNER_DDL = (
    "entity STRING, domain STRING, name STRING, change_id BIGINT, op STRING, code INT, born BIGINT, child STRING, "
    "given_name STRING, family_name STRING, suspended BOOLEAN"
)
CHILD_DDL = "entity STRING, domain STRING, name STRING, change_id BIGINT, op STRING, code INT, username STRING, died BIGINT"


@dataclass
class Accounts:
    """users (domain, username, given_name, family_name, suspended), nicknames (domain, nickname,
    username), lists (domain, list_name) and recipients (domain, list_name, recipient)."""

    users: DataFrame
    nicknames: DataFrame
    lists: DataFrame
    recipients: DataFrame


def replay_owner(state: dict | None, step) -> tuple[dict | None, tuple]:
    """One step of a user or list; ``state`` holds its present life, or is None while it does not exist.

    'ask' changes nothing: it tells a dependent change which life, if any, it found.
    """
    code, told = None, state
    if step.op == "ask":
        pass
    elif step.op in ("landed", "create"):
        if state is None:
            told = state = {"born": step.change_id, "given": step.given_name, "family": step.family_name, "suspended": bool(step.suspended)}
        else:
            code = ENTITY_EXISTS
    elif state is None:
        code = ENTITY_DOES_NOT_EXIST
    elif step.op == "delete":
        state = None
    elif step.op == "update":
        told = state = state | {"given": step.given_name or state["given"], "family": step.family_name or state["family"]}
    else:
        told = state = state | {"suspended": step.op == "suspend"}
    told = told or {"born": None, "given": None, "family": None, "suspended": None}
    return state, (
        step.entity, step.domain, step.name, step.change_id, step.op, code,
        told["born"], step.child, told["given"], told["family"], told["suspended"],
    )


def replay_child(state: tuple | None, step) -> tuple[tuple | None, tuple]:
    """One step of a nickname or recipient; ``state`` is (username, the change that ends its owner's life)."""
    if state and state[1] is not None and state[1] < step.change_id:
        state = None
    code = None
    if step.op == "landed":
        state = state or (step.username, step.died)
    elif step.op == "create":
        if step.born is None:
            code = ENTITY_DOES_NOT_EXIST
        elif state:
            code = ENTITY_EXISTS
        else:
            state = (step.username, step.died)
    elif state is None:
        code = ENTITY_DOES_NOT_EXIST
    else:
        state = None
    username, died = state or (None, None)
    return state, (step.entity, step.domain, step.name, step.change_id, step.op, code, username, died)


def apply_account_changes(accounts: Accounts, changes: DataFrame) -> tuple[Accounts, DataFrame]:
    """Replay changes (change_id, domain, entity, op, name, username, given_name, family_name) in order.

    A recipient's name is ``list/address``.  Returns the next accounts and one outcome per change:
    change_id, entity, op, domain, name, outcome ('applied' or 'rejected'), error_code and reason.
    """
    landed, text = F.lit(LANDED).cast("long").alias("change_id"), lambda name: F.lit(None).cast("string").alias(name)
    list_of = F.substring_index("name", "/", 1)
    blank = [text("given_name"), text("family_name"), F.lit(None).cast("boolean").alias("suspended")]
    children = changes.where("entity IN ('nickname', 'recipient')").select(*KEYS, "change_id", "op", "username").unionByName(
        accounts.nicknames.select(F.lit("nickname").alias("entity"), "domain", F.col("nickname").alias("name"), landed, F.lit("landed").alias("op"), "username")
    ).unionByName(
        accounts.recipients.select(
            F.lit("recipient").alias("entity"), "domain", F.concat_ws("/", "list_name", "recipient").alias("name"), landed, F.lit("landed").alias("op"), text("username")
        )
    )
    asks = children.where("op IN ('create', 'landed')").select(
        F.when(F.col("entity") == "nickname", "user").otherwise("list").alias("entity"), "domain",
        F.when(F.col("entity") == "nickname", F.col("username")).otherwise(list_of).alias("name"),
        F.greatest("change_id", F.lit(LANDED + 1)).alias("change_id"), F.lit("ask").alias("op"), *blank, F.col("name").alias("child"),
    )
    owners = accounts.users.select(
        F.lit("user").alias("entity"), "domain", F.col("username").alias("name"), landed, F.lit("landed").alias("op"),
        "given_name", "family_name", "suspended", text("child"),
    ).unionByName(accounts.lists.select(
        F.lit("list").alias("entity"), "domain", F.col("list_name").alias("name"), landed, F.lit("landed").alias("op"), *blank, text("child")
    )).unionByName(changes.where("entity IN ('user', 'list')").select(
        *KEYS, "change_id", "op", "given_name", "family_name", F.lit(False).alias("suspended"), text("child")
    )).unionByName(asks)
    lives = land(fold_in_order(owners, KEYS, "change_id", replay_owner, OWNER_DDL), "account-owners")

    ends = lives.where("op = 'delete' AND code IS NULL").select(*KEYS, "born", F.col("change_id").alias("died"))
    child_of = F.when(F.col("entity") == "user", "nickname").otherwise("recipient").alias("entity")
    found = lives.where("op = 'ask' AND born IS NOT NULL").join(ends, [*KEYS, "born"], "left").select(
        child_of, "domain", F.col("child").alias("name"), F.when(F.col("change_id") == LANDED + 1, LANDED).otherwise(F.col("change_id")).alias("change_id"), "born", "died"
    ).distinct()
    steps = children.join(found, [*KEYS, "change_id"], "left")
    kept = land(fold_in_order(steps, KEYS, "change_id", replay_child, CHILD_DDL), "account-children")

    alive = lives.where("op != 'ask' AND code IS NULL").groupBy(*KEYS).agg(
        F.max_by(F.struct("op", "given_name", "family_name", "suspended"), "change_id").alias("last")
    ).select(*KEYS, "last.*").where("op != 'delete'")
    left = kept.where("code IS NULL").groupBy(*KEYS).agg(F.max_by(F.struct("op", "username", "died"), "change_id").alias("last"))
    left = left.select(*KEYS, "last.*").where("op != 'delete' AND died IS NULL")
    following = Accounts(
        alive.where("entity = 'user'").select("domain", F.col("name").alias("username"), "given_name", "family_name", "suspended"),
        left.where("entity = 'nickname'").select("domain", F.col("name").alias("nickname"), "username"),
        alive.where("entity = 'list'").select("domain", F.col("name").alias("list_name")),
        left.where("entity = 'recipient'").select("domain", list_of.alias("list_name"), F.expr("substring(name, length(substring_index(name, '/', 1)) + 2)").alias("recipient")),
    )
    columns = [*KEYS, "change_id", "op", "code"]
    outcomes = lives.where("op NOT IN ('ask', 'landed')").select(columns).unionByName(kept.where("op != 'landed'").select(columns))
    reason = F.when(F.col("code") == ENTITY_EXISTS, REASONS[ENTITY_EXISTS]).when(F.col("code").isNotNull(), REASONS[ENTITY_DOES_NOT_EXIST])
    return following, outcomes.select(
        "change_id", "entity", "op", "domain", "name", F.when(F.col("code").isNull(), "applied").otherwise("rejected").alias("outcome"),
        F.col("code").alias("error_code"), reason.alias("reason"),
    )
