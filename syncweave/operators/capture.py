"""Change capture: which contacts must be (re)sent to the directory, as queue rows.

All-contacts mode takes Individuals with a contact change logged in ``(watermark, as_of]``.
Group mode takes Individuals in the listed groups that changed or *drifted* (their
directory presence contradicts their deletion flag), plus tombstones for synced contacts
that left every listed group.

Plan shape: the log is filtered at the scan (the time bounds and tag are pushed down) and
reduced to distinct ids with a map-side partial aggregate, so a contact that is saved
constantly costs one row per map task rather than one per save.  Children are reduced to
one primary row per contact (again a partial aggregate) *before* they are joined, so the
joins never fan out.  Every join is on ``contact_id``; Spark keeps that partitioning
between them, and AQE turns small sides into broadcasts from runtime sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present
from syncweave.sources.tables import Sources

DEFAULT_WATERMARK = dt.datetime(2000, 1, 1, 0, 0, 0)
CONTACT_TAG = "crm_contact"
INDIVIDUAL = "Individual"

QUEUE_COLUMNS = (
    "contact_id",
    "remote_id",
    "first_name",
    "last_name",
    "organization",
    "job_title",
    "email",
    "email_location_id",
    "email_is_primary",
    "phone",
    "phone_ext",
    "phone_type_id",
    "phone_location_id",
    "phone_is_primary",
    "is_deleted",
)


def _ts(value: dt.datetime | str | None) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def changed_since(
    change_log: DataFrame,
    entity_table: str = CONTACT_TAG,
    watermark: dt.datetime | str | None = DEFAULT_WATERMARK,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Distinct ids with a log row tagged ``entity_table`` strictly after the watermark and at or before ``as_of``."""
    cond = F.col("entity_table") == F.lit(entity_table)
    if watermark is not None:
        cond = cond & (F.col("modified_date") > _ts(watermark))
    if as_of is not None:
        cond = cond & (F.col("modified_date") <= _ts(as_of))
    return change_log.filter(cond).select(F.col("entity_id").alias("contact_id")).distinct()


def eligible_contacts(contacts: DataFrame, types: Iterable[str] = (INDIVIDUAL,)) -> DataFrame:
    """Contacts of the given types; soft-deleted rows are kept, as they become deletes."""
    return contacts.filter(F.col("contact_type").isin(*types))


def keep_changed(contacts: DataFrame, changed: DataFrame) -> DataFrame:
    return contacts.join(changed, "contact_id", "left_semi")


def flag_changed(contacts: DataFrame, changed: DataFrame) -> DataFrame:
    flags = changed.select("contact_id", F.lit(True).alias("changed"))
    return contacts.join(flags, "contact_id", "left").withColumn("changed", F.coalesce("changed", F.lit(False)))


def member_ids(group_members: DataFrame, group_ids: Iterable[int]) -> DataFrame:
    """Distinct contacts with a membership row in any listed group (repeated rows count once)."""
    return (
        group_members.filter(F.col("group_id").isin(*list(group_ids))).select("contact_id").distinct()
    )


def keep_members(contacts: DataFrame, group_members: DataFrame, group_ids: Iterable[int]) -> DataFrame:
    return contacts.join(member_ids(group_members, group_ids), "contact_id", "left_semi")


def one_per_contact(rows: DataFrame, tie_breaker: str, columns: Iterable[str]) -> DataFrame:
    """One row per contact: the one with the lowest ``tie_breaker``, taken whole.

    Written as ``min(struct)`` so that it aggregates partially before the shuffle; a hot
    contact sends one row per map task.
    """
    cols = [tie_breaker, *columns]
    return rows.groupBy("contact_id").agg(F.min(F.struct(*cols)).alias("_best")).select(
        "contact_id", *[F.col(f"_best.{c}").alias(c) for c in cols]
    )


def primary_emails(emails: DataFrame) -> DataFrame:
    return one_per_contact(emails.filter(F.col("is_primary")), "email_id", ("email", "location_type_id"))


def primary_phones(phones: DataFrame) -> DataFrame:
    return one_per_contact(
        phones.filter(F.col("is_primary")),
        "phone_id",
        ("phone", "phone_ext", "phone_type_id", "location_type_id"),
    )


def attach_primary_email(contacts: DataFrame, emails: DataFrame) -> DataFrame:
    """Adds the primary email (lowest ``email_id`` among primaries); NULLs without one."""
    best = primary_emails(emails).select(
        "contact_id",
        "email",
        F.col("location_type_id").alias("email_location_id"),
        F.lit(True).alias("email_is_primary"),
    )
    return contacts.join(best, "contact_id", "left")


def attach_primary_phone(contacts: DataFrame, phones: DataFrame) -> DataFrame:
    best = primary_phones(phones).select(
        "contact_id",
        "phone",
        "phone_ext",
        "phone_type_id",
        F.col("location_type_id").alias("phone_location_id"),
        F.lit(True).alias("phone_is_primary"),
    )
    return contacts.join(best, "contact_id", "left")


def attach_remote_id(contacts: DataFrame, sync_state: DataFrame) -> DataFrame:
    return contacts.join(sync_state.select("contact_id", "remote_id"), "contact_id", "left")


def to_queue_rows(enriched: DataFrame) -> DataFrame:
    """Project an enriched contact to the 15 queue columns other than the queue id."""
    renamed = enriched.withColumnRenamed("organization_name", "organization")
    return renamed.select(*QUEUE_COLUMNS)


def to_tombstones(evicted: DataFrame) -> DataFrame:
    """Contact id and remote id, every attribute NULL, deleted."""
    types = {
        "first_name": "string",
        "last_name": "string",
        "organization": "string",
        "job_title": "string",
        "email": "string",
        "email_location_id": "int",
        "email_is_primary": "boolean",
        "phone": "string",
        "phone_ext": "string",
        "phone_type_id": "int",
        "phone_location_id": "int",
        "phone_is_primary": "boolean",
    }
    cols = [F.col("contact_id"), F.col("remote_id")]
    cols += [F.lit(None).cast(t).alias(n) for n, t in types.items()]
    cols.append(F.lit(True).alias("is_deleted"))
    return evicted.select(*cols)


def enrich(contacts: DataFrame, sources: Sources, attach_state: bool = True) -> DataFrame:
    """Attach primary email, primary phone and (unless already there) remote id; project to queue columns."""
    out = attach_primary_email(contacts, sources.emails)
    out = attach_primary_phone(out, sources.phones)
    if attach_state:
        out = attach_remote_id(out, sources.sync_state)
    return to_queue_rows(out)


def capture_all(
    sources: Sources,
    watermark: dt.datetime | str | None = DEFAULT_WATERMARK,
    as_of: dt.datetime | str | None = None,
    entity_table: str = CONTACT_TAG,
) -> DataFrame:
    """Individuals with a contact change after the watermark, enriched, one queue row each."""
    changed = changed_since(sources.change_log, entity_table, watermark, as_of)
    base = keep_changed(eligible_contacts(sources.contacts), changed)
    return enrich(base, sources)


def find_drift(contacts: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Individuals live without a remote id ('missing') or soft-deleted with one ('stale').

    '' counts as an id here; only a missing state row or a NULL remote id means none.
    """
    joined = attach_remote_id(eligible_contacts(contacts).select("contact_id", "is_deleted"), sync_state)
    has_id = F.col("remote_id").isNotNull()
    drift = F.when(~F.col("is_deleted") & ~has_id, "missing").when(F.col("is_deleted") & has_id, "stale")
    return joined.select("contact_id", "remote_id", "is_deleted", drift.alias("drift")).filter(
        F.col("drift").isNotNull()
    )


def find_evicted(sync_state: DataFrame, group_members: DataFrame, group_ids: Iterable[int]) -> DataFrame:
    """Synced contacts (non-NULL remote id) with no membership in any listed group."""
    synced = sync_state.filter(F.col("remote_id").isNotNull()).select("contact_id", "remote_id")
    return synced.join(member_ids(group_members, group_ids), "contact_id", "left_anti")


def union_changes(changes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Member changes plus evictions.  The two sides hold disjoint contacts, so no distinct is needed."""
    return changes.unionByName(tombstones)


def capture_group_parts(
    sources: Sources,
    group_ids: Iterable[int],
    watermark: dt.datetime | str | None = DEFAULT_WATERMARK,
    as_of: dt.datetime | str | None = None,
    entity_table: str = CONTACT_TAG,
) -> tuple[DataFrame, DataFrame]:
    """Group-mode capture as (member rows, tombstone rows)."""
    group_ids = list(group_ids)
    changed = changed_since(sources.change_log, entity_table, watermark, as_of)
    members = keep_members(eligible_contacts(sources.contacts), sources.group_members, group_ids)
    flagged = attach_remote_id(flag_changed(members, changed), sources.sync_state)
    has_id = F.col("remote_id").isNotNull()
    drifted = (~F.col("is_deleted") & ~has_id) | (F.col("is_deleted") & has_id)
    picked = flagged.filter(F.col("changed") | drifted).drop("changed")
    member_rows = enrich(picked, sources, attach_state=False)
    tombstones = to_tombstones(find_evicted(sources.sync_state, sources.group_members, group_ids))
    return member_rows, tombstones


def capture_group(
    sources: Sources,
    group_ids: Iterable[int],
    watermark: dt.datetime | str | None = DEFAULT_WATERMARK,
    as_of: dt.datetime | str | None = None,
    entity_table: str = CONTACT_TAG,
) -> DataFrame:
    """Group members that changed or drifted, plus tombstones for synced non-members."""
    members, tombstones = capture_group_parts(sources, group_ids, watermark, as_of, entity_table)
    return union_changes(members, tombstones)


def classify_actions(rows: DataFrame, remote_id: str = "remote_id", deleted: str = "is_deleted") -> DataFrame:
    """Adds ``action``: create, update, delete or noop, from deletion and remote-id presence."""
    return rows.withColumn("action", action_for(F.col(deleted), is_present(remote_id)))


def action_for(deleted: Column, exists: Column) -> Column:
    return (
        F.when(~deleted & ~exists, "create")
        .when(~deleted & exists, "update")
        .when(deleted & exists, "delete")
        .otherwise("noop")
    )
