"""Jobs that compare contacts with the directory, mend what differs, and run or replay schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from syncweave.operators import feed_tables, history, mailing, matching
from syncweave.plans import schedule
from syncweave.plans.store import SyncStore
from syncweave.session import land, scratch_path
from syncweave.sources.tables import Sources, read_sources, read_table

RUN_TIMES = tuple(dt.datetime(year, 1, 1) for year in range(2020, 2028))


def _compared(spark: SparkSession, location: str) -> tuple[Sources, DataFrame]:
    """The sources, and the landed contact entries, parsed once."""
    entries = feed_tables.read_contact_feed(read_table(spark, location, "feed_pages"))
    return read_sources(spark, location), land(entries, "contact-entries")


def reconcile_directory_job(spark: SparkSession, location: str) -> DataFrame:
    """The repairs that make the directory match all contacts."""
    return matching.reconcile_directory(*_compared(spark, location))


def adopt_directory_entries_job(spark: SparkSession, location: str) -> DataFrame:
    """Entries without an owner, matched to contacts never synced; writes the next sync state."""
    sources, entries = _compared(spark, location)
    adoptions = land(matching.adopt_entries(sources, entries), "adoptions")
    SyncStore(spark, scratch_path(spark, "adopted")).write(matching.with_adopted(sources.sync_state, adoptions), "sync_state", 1)
    return adoptions


def duplicate_people_job(spark: SparkSession, location: str) -> DataFrame:
    """People entered more than once, by shared emails."""
    return matching.duplicate_people(read_table(spark, location, "contacts"), read_table(spark, location, "emails"))


def presence_history_job(spark: SparkSession, location: str) -> DataFrame:
    """When each contact stood in the directory."""
    return history.presence_history(read_table(spark, location, "sync_receipts"))


def delivery_delay_job(spark: SparkSession, location: str) -> DataFrame:
    """How long logged changes waited for delivery, per day."""
    tables = (read_table(spark, location, t) for t in ("change_log", "contacts", "sync_receipts"))
    return history.delivery_delay(*tables)


# The next delivery of each change by an inequality join, for one entity table.
DELIVERY_DELAY_SQL = """
WITH changes AS (
  SELECT log_id, entity_id, modified_date FROM change_log
  WHERE entity_table = 'crm_contact' AND entity_id IN (SELECT contact_id FROM contacts WHERE contact_type = 'Individual')
), waits AS (
  SELECT log_id, modified_date, min(done_at) AS done_at
  FROM changes LEFT JOIN (SELECT DISTINCT contact_id, done_at FROM sync_receipts WHERE ok) r
    ON r.contact_id = entity_id AND done_at >= modified_date
  GROUP BY ALL
)
SELECT CAST(modified_date AS DATE) AS day, count(*) AS changes, count(done_at) AS delivered,
       median(epoch(done_at) - epoch(modified_date)) AS median_seconds,
       max(epoch(done_at) - epoch(modified_date)) AS longest_seconds
FROM waits GROUP BY ALL
"""


def sync_schedule_job(spark: SparkSession, location: str) -> DataFrame:
    """A run at the start of every year, each going on from the state that the one before left."""
    return schedule.run_schedule(spark, read_sources(spark, location), scratch_path(spark, "schedule"), RUN_TIMES)


def sync_mailing_lists_job(spark: SparkSession, location: str) -> DataFrame:
    """The changes that make each mailing list hold its group's members; writes the next recipients."""
    contacts, emails, members = (read_table(spark, location, t) for t in ("contacts", "emails", "group_members"))
    recipients = feed_tables.directory_accounts(read_table(spark, location, "feed_pages"))[2]
    recipients = land(recipients.where("list_name IS NOT NULL"), "recipients")
    lists = mailing.lists_of_groups(recipients, members)
    changes = land(mailing.list_changes(contacts, emails, members, recipients, lists), "list-changes")
    SyncStore(spark, scratch_path(spark, "lists")).write(mailing.next_recipients(recipients, changes), "recipients", 1)
    return changes
