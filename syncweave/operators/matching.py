"""Compare contacts with the directory as its feeds show it, and match people by shared emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present
from syncweave.operators import capture
from syncweave.operators.components import connected_components
from syncweave.operators.entries import directory_fields
from syncweave.sources.feeds import trimmed
from syncweave.sources.tables import Sources

#: Fields of a contact's entry, and the column of the landed entry that shows each.
COMPARED = {
    "given_name": "given_name", "family_name": "family_name", "organization_name": "org_name", "email": "email", "phone_text": "phone",
}


def _clean(c: Column | str) -> Column:
    text = trimmed(F.col(c) if isinstance(c, str) else c)
    return F.when(text != "", text)


def _address(c: str) -> Column:
    text = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(text != "", text)


def live_people(contacts: DataFrame) -> DataFrame:
    return capture.eligible_contacts(contacts).where("NOT is_deleted")


def reconcile_directory(sources: Sources, entries: DataFrame) -> DataFrame:
    """What to create, update or delete so that the directory matches all contacts, whatever the log says.

    ``entries`` are landed contact entries; of several with one remote id the first by page and
    position counts.  A contact holds the entry of its stored remote id.  Returns contact_id,
    remote_id, action and differs (the fields that an update must mend).
    """
    shown = F.struct("page_url", "position", *[_clean(c).alias(f"now_{ours}") for ours, c in COMPARED.items()])
    landed = entries.where(F.col("remote_id").isNotNull()).groupBy("remote_id").agg(F.min(shown).alias("entry"))
    held = sources.sync_state.where(is_present("remote_id")).select("contact_id", "remote_id")

    people = capture.enrich(live_people(sources.contacts), sources)
    wanted = people.select("contact_id", F.when(is_present("remote_id"), F.col("remote_id")).alias("remote_id"), *directory_fields(people))
    pairs = wanted.join(landed, "remote_id", "left")
    differs = F.filter(
        F.array(*[F.when(~_clean(c).eqNullSafe(F.col(f"entry.now_{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull()
    )
    missing = F.col("entry").isNull()
    own = pairs.select(
        "contact_id", "remote_id", F.when(missing, "create").otherwise("update").alias("action"),
        F.when(missing, F.array().cast("array<string>")).otherwise(differs).alias("differs"),
    ).where((F.col("action") == "create") | (F.size("differs") > 0))

    alive = live_people(sources.contacts).select("contact_id", F.lit(True).alias("alive"))
    owners = held.join(alive, "contact_id", "left").groupBy("remote_id").agg(
        F.min("contact_id").alias("contact_id"), F.max("alive").alias("alive")
    )
    gone = owners.where("alive IS NULL").join(landed.select("remote_id"), "remote_id", "left_semi")
    return own.unionByName(gone.select(
        "contact_id", "remote_id", F.lit("delete").alias("action"), F.array().cast("array<string>").alias("differs")
    ))


def adopt_entries(sources: Sources, entries: DataFrame) -> DataFrame:
    """Match entries that no contact owns to contacts that were never synced, by email.

    Returns remote_id, outcome ('none', 'adopted' or 'ambiguous'), contact_id if adopted, and
    n_contacts that match.  Only a match that is the sole one on both sides is adopted.
    Entries with a single email are counted by it, without listing the contacts that share it.
    """
    known = sources.sync_state.select("remote_id").distinct()
    free = entries.where(F.col("remote_id").isNotNull()).join(known, "remote_id", "left_anti").select("remote_id", _address("email").alias("address"))
    ids = free.select("remote_id").distinct()
    entry_emails = free.where("address IS NOT NULL").distinct()
    synced = sources.sync_state.where(is_present("remote_id")).select("contact_id")
    people = live_people(sources.contacts).select("contact_id").join(synced, "contact_id", "left_anti")
    emails = sources.emails.select("contact_id", _address("email").alias("address")).where("address IS NOT NULL")
    emails = emails.join(people, "contact_id", "left_semi").distinct()

    by_address = emails.groupBy("address").agg(F.count(F.lit(1)).alias("n"), F.min("contact_id").alias("least"))
    numbered = entry_emails.join(entry_emails.groupBy("remote_id").agg((F.count(F.lit(1)) == 1).alias("single")), "remote_id")
    one = numbered.where("single").join(by_address, "address").select("remote_id", F.col("n").alias("n_contacts"), "least")
    several = numbered.where("NOT single").join(emails, "address").select("remote_id", "contact_id").distinct()
    several = several.groupBy("remote_id").agg(F.count(F.lit(1)).alias("n_contacts"), F.min("contact_id").alias("least"))
    matched = one.unionByName(several)

    # A contact matches one entry alone if the smallest and the largest over its emails are the same.
    ends = entry_emails.groupBy("address").agg(F.min("remote_id").alias("low"), F.max("remote_id").alias("high"))
    sole = emails.join(ends, "address").groupBy("contact_id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    sole = sole.where("low = high").select(F.col("contact_id").alias("least"), F.lit(True).alias("sole"))
    out = ids.join(matched, "remote_id", "left").join(sole, "least", "left")
    adopted = (F.col("n_contacts") == 1) & F.col("sole")
    return out.select(
        "remote_id",
        F.when(F.col("n_contacts").isNull(), "none").when(adopted, "adopted").otherwise("ambiguous").alias("outcome"),
        F.when(adopted, F.col("least")).alias("contact_id"),
        F.coalesce("n_contacts", F.lit(0)).alias("n_contacts"),
    )


def with_adopted(state: DataFrame, adoptions: DataFrame) -> DataFrame:
    """The next sync state: adopted contacts hold their entry's id and were never synced."""
    new = adoptions.where("outcome = 'adopted'").select("contact_id", "remote_id", F.lit(None).cast("timestamp_ntz").alias("last_synced"))
    return state.join(new.select("contact_id"), "contact_id", "left_anti").unionByName(new)


def duplicate_people(contacts: DataFrame, emails: DataFrame) -> DataFrame:
    """Groups of live Individuals linked by shared emails over any number of steps.

    Returns contact_id, group_id (the lowest contact_id) and people, for groups of two or more.
    Each email links its contacts to the lowest one, so a common email costs one link per contact.
    """
    shared = emails.select("contact_id", _address("email").alias("address")).where("address IS NOT NULL")
    shared = shared.join(live_people(contacts).select("contact_id"), "contact_id", "left_semi")
    lowest = shared.groupBy("address").agg(F.min("contact_id").alias("lowest"))
    linked = connected_components(shared.join(lowest, "address").select("lowest", "contact_id"), "lowest", "contact_id")
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("people"))
    return linked.join(sizes, "component").select(F.col("id").alias("contact_id"), F.col("component").alias("group_id"), "people")
