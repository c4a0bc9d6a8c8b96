"""Jobs over the contact store, each taking ``(spark, location)`` and returning a DataFrame.

``location`` is a folder holding the store's Parquet tables (``contacts.parquet`` and so on).
Each job uses the standard parameters below; the operators they call take any others.
SQL constants beside a job state the same result in plain SQL over the same tables, for
testing against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.operators import capture, directory, entries, queue, reports, state
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.tables import read_sources, read_table

WATERMARK = dt.datetime(2000, 1, 1)
AS_OF = dt.datetime(2027, 1, 1)
GROUPS = (1, 2)
BATCH_SIZE = 50

_PRIMARY_CTES = """
pe AS (SELECT contact_id, email, location_type_id FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY email_id) AS rn
         FROM emails WHERE is_primary) WHERE rn = 1),
pp AS (SELECT contact_id, phone, phone_ext, phone_type_id, location_type_id FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY phone_id) AS rn
         FROM phones WHERE is_primary) WHERE rn = 1),
changed AS (SELECT DISTINCT entity_id AS contact_id FROM change_log
            WHERE entity_table = 'crm_contact'
              AND modified_date > TIMESTAMP '2000-01-01 00:00:00'
              AND modified_date <= TIMESTAMP '2027-01-01 00:00:00')"""

_QUEUE_SELECT = """
SELECT c.contact_id, s.remote_id, c.first_name, c.last_name, c.organization_name AS organization, c.job_title,
       pe.email, pe.location_type_id AS email_location_id,
       CASE WHEN pe.contact_id IS NOT NULL THEN TRUE END AS email_is_primary,
       pp.phone, pp.phone_ext, pp.phone_type_id, pp.location_type_id AS phone_location_id,
       CASE WHEN pp.contact_id IS NOT NULL THEN TRUE END AS phone_is_primary,
       c.is_deleted"""

# Individuals with a contact change in (2000-01-01, 2027-01-01], enriched, one row each.
CAPTURE_ALL_SQL = f"""
WITH {_PRIMARY_CTES}
{_QUEUE_SELECT}
FROM contacts c
JOIN changed USING (contact_id)
LEFT JOIN pe ON pe.contact_id = c.contact_id
LEFT JOIN pp ON pp.contact_id = c.contact_id
LEFT JOIN sync_state s ON s.contact_id = c.contact_id
WHERE c.contact_type = 'Individual'
"""

# Group members (groups 1 and 2) that changed or drifted, plus tombstones for synced non-members.
CAPTURE_GROUP_SQL = f"""
WITH {_PRIMARY_CTES},
members AS (SELECT DISTINCT contact_id FROM group_members WHERE group_id IN (1, 2))
{_QUEUE_SELECT}, FALSE AS evicted
FROM contacts c
JOIN members m ON m.contact_id = c.contact_id
LEFT JOIN changed ch ON ch.contact_id = c.contact_id
LEFT JOIN pe ON pe.contact_id = c.contact_id
LEFT JOIN pp ON pp.contact_id = c.contact_id
LEFT JOIN sync_state s ON s.contact_id = c.contact_id
WHERE c.contact_type = 'Individual'
  AND (ch.contact_id IS NOT NULL
       OR (NOT c.is_deleted AND s.remote_id IS NULL)
       OR (c.is_deleted AND s.remote_id IS NOT NULL))
UNION ALL
SELECT s.contact_id, s.remote_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       TRUE, TRUE
FROM sync_state s
WHERE s.remote_id IS NOT NULL
  AND s.contact_id NOT IN (SELECT contact_id FROM members)
"""

_ACTION_CASE = """CASE WHEN NOT is_deleted AND NOT present THEN 'create'
            WHEN NOT is_deleted AND present THEN 'update'
            WHEN is_deleted AND present THEN 'delete' ELSE 'noop' END"""

SYNC_DRY_RUN_SQL = f"""
WITH cap AS ({CAPTURE_ALL_SQL}),
p AS (SELECT *, COALESCE(remote_id NOT IN ('', '0'), FALSE) AS present FROM cap)
SELECT contact_id, remote_id, is_deleted, {_ACTION_CASE} AS action FROM p
"""

SYNC_GROUP_DRY_RUN_SQL = f"""
WITH cap AS ({CAPTURE_GROUP_SQL}),
p AS (SELECT *, COALESCE(remote_id NOT IN ('', '0'), FALSE) AS present FROM cap)
SELECT contact_id, remote_id, is_deleted, evicted, {_ACTION_CASE} AS action FROM p
"""


def _sources(spark: SparkSession, location: str):
    return read_sources(spark, location)


def capture_all_job(spark: SparkSession, location: str) -> DataFrame:
    """Individuals changed since the default watermark, as queue rows."""
    return capture.capture_all(_sources(spark, location), WATERMARK, AS_OF)


def capture_group_job(spark: SparkSession, location: str) -> DataFrame:
    """Group-mode capture over groups 1 and 2."""
    return capture.capture_group(_sources(spark, location), GROUPS, WATERMARK, AS_OF)


def sync_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """Which contacts need a create, update, delete or nothing, without writing anything."""
    cap = capture.capture_all(_sources(spark, location), WATERMARK, AS_OF)
    return capture.classify_actions(cap).select("contact_id", "remote_id", "is_deleted", "action")


def sync_group_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """The group-mode plan: members' actions plus evictions, without writing anything."""
    members, tombstones = capture.capture_group_parts(_sources(spark, location), GROUPS, WATERMARK, AS_OF)
    rows = members.withColumn("evicted", F.lit(False)).unionByName(tombstones.withColumn("evicted", F.lit(True)))
    return capture.classify_actions(rows).select("contact_id", "remote_id", "is_deleted", "evicted", "action")


# Individuals live without a remote id ('missing') or deleted with one ('stale').
FIND_DRIFT_SQL = """
SELECT c.contact_id, s.remote_id, c.is_deleted,
       CASE WHEN NOT c.is_deleted THEN 'missing' ELSE 'stale' END AS drift
FROM contacts c LEFT JOIN sync_state s ON s.contact_id = c.contact_id
WHERE c.contact_type = 'Individual'
  AND ((NOT c.is_deleted AND s.remote_id IS NULL) OR (c.is_deleted AND s.remote_id IS NOT NULL))
"""


def find_drift_job(spark: SparkSession, location: str) -> DataFrame:
    return capture.find_drift(read_table(spark, location, "contacts"), read_table(spark, location, "sync_state"))


# Synced contacts in neither group 1 nor group 2.
FIND_EVICTED_SQL = """
SELECT contact_id, remote_id FROM sync_state
WHERE remote_id IS NOT NULL
  AND contact_id NOT IN (SELECT contact_id FROM group_members WHERE group_id IN (1, 2))
"""


def find_evicted_job(spark: SparkSession, location: str) -> DataFrame:
    return capture.find_evicted(
        read_table(spark, location, "sync_state"), read_table(spark, location, "group_members"), GROUPS
    )


# Lowest-id primary email and phone per contact, with primary counts.
PRIMARY_CONTACT_POINTS_SQL = """
WITH e AS (SELECT contact_id, MIN(email_id) AS email_id, COUNT(*) AS n FROM emails WHERE is_primary GROUP BY 1),
     p AS (SELECT contact_id, MIN(phone_id) AS phone_id, COUNT(*) AS n FROM phones WHERE is_primary GROUP BY 1)
SELECT c.contact_id, em.email_id, em.email, em.location_type_id AS email_location_id,
       ph.phone_id, ph.phone, ph.phone_ext, ph.phone_type_id, ph.location_type_id AS phone_location_id,
       COALESCE(e.n, 0) AS n_primary_emails, COALESCE(p.n, 0) AS n_primary_phones
FROM contacts c
LEFT JOIN e ON e.contact_id = c.contact_id LEFT JOIN emails em ON em.email_id = e.email_id
LEFT JOIN p ON p.contact_id = c.contact_id LEFT JOIN phones ph ON ph.phone_id = p.phone_id
"""


def primary_contact_points_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.primary_contact_points(
        read_table(spark, location, "contacts"),
        read_table(spark, location, "emails"),
        read_table(spark, location, "phones"),
    )


def validate_sources_job(spark: SparkSession, location: str) -> DataFrame:
    """Counts of rows that break keys or references.

    Offending rows go to a quarantine folder per source, and the clean rows are written as a
    store location of their own.  Capture reads that instead of the raw tables, and its queue
    rows are written beside it.
    """
    sources = _sources(spark, location)
    clean, rejected = reports.clean_sources(sources)
    root = scratch_path(spark, "validated")
    for name, bad in rejected.items():
        bad.write.mode("errorifexists").parquet(f"{root}/quarantine/{name}")
    for name in ("contacts", "change_log", "emails", "phones", "group_members", "sync_state"):
        getattr(clean, name).write.mode("errorifexists").parquet(f"{root}/clean/{name}.parquet")
    capture.capture_all(read_sources(spark, f"{root}/clean"), WATERMARK, AS_OF).write.parquet(f"{root}/captured")
    return reports.validate_sources(sources)


# Queue depth against three times the batch size of 50.
REFILL_GATE_SQL = """
SELECT COUNT(*) AS depth, CAST(150 AS BIGINT) AS threshold, COUNT(*) < 150 AS capture FROM sync_queue
"""


def refill_gate_job(spark: SparkSession, location: str) -> DataFrame:
    return queue.refill_gate(read_table(spark, location, "sync_queue"), BATCH_SIZE)


def enqueue_changes_job(spark: SparkSession, location: str) -> DataFrame:
    """The next queue after capture, written as a new queue version and read back."""
    current = read_table(spark, location, "sync_queue")
    captured = capture.capture_all(_sources(spark, location), WATERMARK, AS_OF)
    store = SyncStore(spark, scratch_path(spark, "enqueue"))
    return store.write(queue.enqueue(current, captured), "queue", 1)


# The 50 queue rows with the lowest ids.
NEXT_BATCH_SQL = "SELECT * FROM sync_queue ORDER BY queue_id LIMIT 50"


def next_batch_job(spark: SparkSession, location: str) -> DataFrame:
    return queue.next_batch(read_table(spark, location, "sync_queue"), BATCH_SIZE)


# The action of every queue row given the contact's previous row.
REPLAY_QUEUE_SQL = """
WITH q AS (
  SELECT queue_id, contact_id, is_deleted,
         COALESCE(remote_id NOT IN ('', '0'), FALSE) AS own_id,
         LAG(is_deleted) OVER (PARTITION BY contact_id ORDER BY queue_id) AS prev_deleted
  FROM sync_queue),
e AS (SELECT *, CASE WHEN prev_deleted IS NULL THEN own_id ELSE NOT prev_deleted END AS present FROM q)
SELECT queue_id, contact_id, """ + _ACTION_CASE + """ AS action FROM e
"""


def replay_queue_job(spark: SparkSession, location: str) -> DataFrame:
    return queue.replay_actions(read_table(spark, location, "sync_queue"))


# One net action per contact: the last row judged against the first row's remote id.
NET_ACTIONS_SQL = """
WITH o AS (SELECT contact_id, remote_id, queue_id,
                  ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY queue_id) AS rn,
                  MAX(queue_id) OVER (PARTITION BY contact_id) AS last_queue_id FROM sync_queue),
f AS (SELECT contact_id, remote_id AS first_remote, last_queue_id FROM o WHERE rn = 1),
l AS (SELECT q.*, f.first_remote, f.last_queue_id,
             COALESCE(f.first_remote NOT IN ('', '0'), FALSE) AS present
      FROM sync_queue q JOIN f ON f.contact_id = q.contact_id AND f.last_queue_id = q.queue_id)
SELECT contact_id, last_queue_id, CASE WHEN present THEN first_remote END AS remote_id,
       """ + _ACTION_CASE + """ AS action,
       first_name, last_name, organization, job_title, email, phone, is_deleted
FROM l
"""


def net_actions_job(spark: SparkSession, location: str) -> DataFrame:
    return queue.net_actions_report(read_table(spark, location, "sync_queue"))


def _replayed_queue(spark: SparkSession, location: str) -> DataFrame:
    return queue.replay_queue(read_table(spark, location, "sync_queue"))


def build_entries_job(spark: SparkSession, location: str) -> DataFrame:
    """Directory fields, labels, profile link, method and URL for every replayed queue row."""
    return entries.build_entries(_replayed_queue(spark, location))


def render_entries_job(spark: SparkSession, location: str) -> DataFrame:
    return entries.render_entries(_replayed_queue(spark, location))


def apply_to_directory_job(spark: SparkSession, location: str) -> DataFrame:
    """Net actions of the whole queue applied to the stand-in directory, written as the next snapshot."""
    current = directory.standin_directory(read_table(spark, location, "sync_state"))
    nxt = directory.apply_to_directory(current, read_table(spark, location, "sync_queue"))
    store = SyncStore(spark, scratch_path(spark, "directory"))
    return store.write(nxt, "directory", 1)


def fold_receipts_job(spark: SparkSession, location: str) -> DataFrame:
    """The latest run's successful receipts folded into sync_state, written as the next version."""
    nxt = state.fold_receipts(read_table(spark, location, "sync_state"), read_table(spark, location, "sync_receipts"))
    store = SyncStore(spark, scratch_path(spark, "state"))
    return store.write(nxt, "sync_state", 1)


# Pairs that stay queued: per (run, contact), the first failed queue id and later ones.
PENDING_AFTER_FAILURE_SQL = """
WITH p AS (SELECT run_id, queue_id, ANY_VALUE(contact_id) AS contact_id, BOOL_OR(ok) AS ok
           FROM sync_receipts GROUP BY run_id, queue_id),
f AS (SELECT run_id, contact_id, MIN(queue_id) AS first_fail FROM p WHERE NOT ok GROUP BY 1, 2)
SELECT p.run_id, p.queue_id, p.contact_id, NOT p.ok AS failed
FROM p JOIN f ON f.run_id = p.run_id AND f.contact_id = p.contact_id
WHERE p.queue_id >= f.first_fail
"""


def pending_after_failure_job(spark: SparkSession, location: str) -> DataFrame:
    return queue.pending_after_failure(read_table(spark, location, "sync_receipts"))


# Remaining queue: rows without a successful receipt, with ids carried from the last create/delete.
RECOVER_INTERRUPTED_RUN_SQL = """
WITH done AS (SELECT DISTINCT queue_id FROM sync_receipts WHERE ok),
last AS (SELECT contact_id, action, remote_id FROM (
           SELECT contact_id, action, remote_id,
                  ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY done_at DESC, queue_id DESC) AS rn
           FROM sync_receipts WHERE ok AND action IN ('create', 'delete')) WHERE rn = 1)
SELECT q.queue_id, q.contact_id,
       CASE WHEN l.action = 'create' THEN l.remote_id WHEN l.action = 'delete' THEN NULL ELSE q.remote_id END
         AS remote_id,
       q.first_name, q.last_name, q.organization, q.job_title, q.email, q.email_location_id, q.email_is_primary,
       q.phone, q.phone_ext, q.phone_type_id, q.phone_location_id, q.phone_is_primary, q.is_deleted
FROM sync_queue q LEFT JOIN last l ON l.contact_id = q.contact_id
WHERE q.queue_id NOT IN (SELECT queue_id FROM done)
"""


def recover_interrupted_run_job(spark: SparkSession, location: str) -> DataFrame:
    """The queue after a stop, written as the next queue version.

    Receipts of rows that were still queued, from whatever run, fold into the next sync state.
    """
    q = read_table(spark, location, "sync_queue")
    receipts = read_table(spark, location, "sync_receipts")
    store = SyncStore(spark, scratch_path(spark, "recover"))
    remaining = store.write(queue.recover_interrupted_run(q, receipts), "queue", 1)
    recovered = receipts.join(q.select("queue_id"), "queue_id", "left_semi").withColumn("run_id", F.lit(0).cast("long"))
    store.write(state.fold_receipts(read_table(spark, location, "sync_state"), recovered, 0), "sync_state", 1)
    return remaining


# Per run totals over (run_id, queue_id) pairs; the pair's action is its latest receipt's.
RUN_TOTALS_SQL = """
WITH p AS (SELECT run_id, queue_id, BOOL_OR(ok) AS ok,
                  arg_min(action, (-epoch_us(done_at), action)) AS action
           FROM sync_receipts GROUP BY run_id, queue_id),
t AS (SELECT run_id,
             COUNT(*) FILTER (WHERE ok AND action = 'create') AS created,
             COUNT(*) FILTER (WHERE ok AND action = 'update') AS updated,
             COUNT(*) FILTER (WHERE ok AND action = 'delete') AS deleted,
             COUNT(*) FILTER (WHERE ok) AS processed,
             COUNT(*) FILTER (WHERE NOT ok) AS failed
      FROM p GROUP BY run_id)
SELECT *, CASE WHEN processed = 0 THEN 'Nothing needed to be synchronized.'
               ELSE printf('%d contact(s) created. %d contact(s) updated. %d contact(s) deleted.',
                           created, updated, deleted) END AS message
FROM t
"""


def run_totals_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.run_totals(read_table(spark, location, "sync_receipts"))


# Status panel figures.
SYNC_STATUS_SQL = """
SELECT (SELECT MAX(done_at) FROM sync_receipts) AS last_sync,
       (SELECT COUNT(*) FROM sync_queue) AS queued,
       (SELECT COUNT(DISTINCT run_id) FROM sync_receipts) AS runs,
       (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, queue_id FROM sync_receipts WHERE ok)) AS processed_total
"""


def sync_status_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.sync_status(read_table(spark, location, "sync_queue"), read_table(spark, location, "sync_receipts"))


def audit_widths_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.audit_widths(read_table(spark, location, "sync_queue"))


# Synced contacts with logged contact changes after their last sync.
STALE_SYNC_STATE_SQL = """
SELECT s.contact_id, s.remote_id, s.last_synced, MAX(l.modified_date) AS last_change, COUNT(*) AS changes
FROM sync_state s JOIN change_log l ON l.entity_id = s.contact_id AND l.entity_table = 'crm_contact'
WHERE s.remote_id IS NOT NULL AND s.remote_id NOT IN ('', '0')
  AND (s.last_synced IS NULL OR l.modified_date > s.last_synced)
GROUP BY s.contact_id, s.remote_id, s.last_synced
"""


def stale_sync_state_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.stale_sync_state(read_table(spark, location, "sync_state"), read_table(spark, location, "change_log"))


# The 20 most changed contact ids.
HOT_CONTACTS_SQL = """
WITH c AS (SELECT entity_id AS contact_id, COUNT(*) AS changes FROM change_log
           WHERE entity_table = 'crm_contact' GROUP BY 1),
t AS (SELECT SUM(changes) AS total FROM c)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY changes DESC, c.contact_id) AS INTEGER) AS rank, c.contact_id, changes,
       changes / total AS share, k.contact_id IS NOT NULL AS known
FROM c CROSS JOIN t LEFT JOIN contacts k ON k.contact_id = c.contact_id
ORDER BY changes DESC, c.contact_id LIMIT 20
"""


def hot_contacts_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.hot_contacts(read_table(spark, location, "change_log"), read_table(spark, location, "contacts"))


def repeated_queue_contacts_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.repeated_queue_contacts(read_table(spark, location, "sync_queue"))


# Queued rows by the age of the capture that wrote them, at 2027-01-01.
SYNC_QUEUE_AGE_SQL = """
SELECT CASE WHEN captured_at IS NULL THEN 'unknown'
            WHEN captured_at > TIMESTAMP '2027-01-01' - INTERVAL 1 HOUR THEN '<1h'
            WHEN captured_at > TIMESTAMP '2027-01-01' - INTERVAL 24 HOUR THEN '1h-1d'
            WHEN captured_at > TIMESTAMP '2027-01-01' - INTERVAL 168 HOUR THEN '1d-7d'
            WHEN captured_at > TIMESTAMP '2027-01-01' - INTERVAL 720 HOUR THEN '7d-30d' ELSE '>=30d' END AS band,
       COUNT(*) AS n_rows, COUNT(DISTINCT contact_id) AS contacts, MIN(captured_at) AS oldest
FROM sync_queue q ASOF LEFT JOIN (
       SELECT first_queue_id, MAX(captured_at) AS captured_at FROM queue_captures GROUP BY ALL) c
  ON q.queue_id >= c.first_queue_id
GROUP BY ALL
"""


def sync_queue_age_job(spark: SparkSession, location: str) -> DataFrame:
    """How long rows have been waiting in the queue, to see a stuck queue before it blocks runs."""
    return reports.queue_age(read_table(spark, location, "sync_queue"), read_table(spark, location, "queue_captures"), AS_OF)


# Remote ids held by two or more state rows.
REMOTE_ID_CONFLICTS_SQL = """
SELECT remote_id, list_sort(list(contact_id)) AS contacts, COUNT(*) AS n
FROM sync_state WHERE remote_id IS NOT NULL AND remote_id <> ''
GROUP BY remote_id HAVING COUNT(*) >= 2
"""


def remote_id_conflicts_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.remote_id_conflicts(read_table(spark, location, "sync_state"))




def summarize_errors_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.summarize_errors(read_table(spark, location, "sync_receipts"))


def approx_changed_contacts_daily_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.changed_contacts_daily(read_table(spark, location, "change_log"))


def approx_hot_contacts_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.heavy_hitters(read_table(spark, location, "change_log"))


# Contacts holding at least 1% of all contact changes.
APPROX_HOT_CONTACTS_SQL = """
WITH c AS (SELECT entity_id AS contact_id, COUNT(*) AS n FROM change_log WHERE entity_table = 'crm_contact' GROUP BY 1)
SELECT contact_id, CAST(n AS DOUBLE) AS approx_changes FROM c WHERE n >= 0.01 * (SELECT SUM(n) FROM c)
"""


# Rows breaking keys or references, per (table, problem).
VALIDATE_SOURCES_SQL = """
WITH d AS (
  SELECT 'contacts' AS table_name, COUNT(*) AS n FROM contacts
   WHERE contact_id IN (SELECT contact_id FROM contacts GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'change_log', COUNT(*) FROM change_log
   WHERE log_id IN (SELECT log_id FROM change_log GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'emails', COUNT(*) FROM emails
   WHERE email_id IN (SELECT email_id FROM emails GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'phones', COUNT(*) FROM phones
   WHERE phone_id IN (SELECT phone_id FROM phones GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'sync_state', COUNT(*) FROM sync_state
   WHERE contact_id IN (SELECT contact_id FROM sync_state GROUP BY 1 HAVING COUNT(*) > 1)),
r AS (
  SELECT 'contacts' AS table_name, (SELECT COUNT(*) FROM contacts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM contacts)) AS n
  UNION ALL SELECT 'change_log', (SELECT COUNT(*) FROM change_log) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM change_log))
  UNION ALL SELECT 'emails', (SELECT COUNT(*) FROM emails) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emails))
  UNION ALL SELECT 'phones', (SELECT COUNT(*) FROM phones) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM phones))
  UNION ALL SELECT 'group_members', (SELECT COUNT(*) FROM group_members)
                                    - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM group_members))
  UNION ALL SELECT 'sync_state', (SELECT COUNT(*) FROM sync_state) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sync_state))),
o AS (
  SELECT 'emails' AS table_name, COUNT(*) AS n FROM emails WHERE contact_id NOT IN (SELECT contact_id FROM contacts)
  UNION ALL SELECT 'phones', COUNT(*) FROM phones WHERE contact_id NOT IN (SELECT contact_id FROM contacts)
  UNION ALL SELECT 'group_members', COUNT(*) FROM group_members WHERE contact_id NOT IN (SELECT contact_id FROM contacts)
  UNION ALL SELECT 'sync_state', COUNT(*) FROM sync_state WHERE contact_id NOT IN (SELECT contact_id FROM contacts))
SELECT table_name, 'duplicate_key' AS problem, CAST(n AS BIGINT) AS n_rows FROM d WHERE n > 0
UNION ALL SELECT table_name, 'repeated_row', CAST(n AS BIGINT) FROM r WHERE n > 0
UNION ALL SELECT table_name, 'orphan', CAST(n AS BIGINT) FROM o WHERE n > 0
"""

# Queue values longer than their declared widths.
AUDIT_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT queue_id, contact_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS value_length, {w} AS width "
    f"FROM sync_queue WHERE length({c}) > {w}"
    for c, w in reports.QUEUE_WIDTHS.items()
)


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('', '0'))"


_PHONE_WHERE = (
    "CASE WHEN phone_location_id = 1 THEN 'home' WHEN phone_location_id IN (2, 3, 5) THEN 'work' ELSE 'other' END"
)

# Directory fields of a queue-shaped row, in SQL.
ENTRY_FIELDS_SQL = f"""
CASE WHEN {_present_sql('first_name')} THEN first_name END AS given_name,
CASE WHEN {_present_sql('last_name')} THEN last_name END AS family_name,
CASE WHEN {_present_sql('organization')} THEN organization END AS organization_name,
CASE WHEN {_present_sql('job_title')} THEN job_title END AS job_title,
CASE WHEN {_present_sql('email')} THEN email END AS email,
CASE WHEN {_present_sql('email')} THEN
  CASE WHEN email_location_id = 1 THEN 'home' WHEN email_location_id = 2 THEN 'work' ELSE 'other' END END
  AS email_label,
CASE WHEN {_present_sql('phone')} THEN
  CASE WHEN {_present_sql('phone_ext')} THEN phone || ' x' || phone_ext ELSE phone END END AS phone_text,
CASE WHEN {_present_sql('phone')} THEN
  CASE WHEN phone_type_id = 1 THEN {_PHONE_WHERE}
       WHEN phone_type_id = 2 THEN 'mobile'
       WHEN phone_type_id = 3 THEN CASE {_PHONE_WHERE} WHEN 'home' THEN 'home_fax' WHEN 'work' THEN 'work_fax'
                                   ELSE 'fax' END
       WHEN phone_type_id = 4 THEN 'pager' ELSE 'other' END END AS phone_label"""

_ROOT = f"{entries.DEFAULT_FEED_BASE}/{entries.effective_scope(entries.DEFAULT_SCOPE)}"
_PROFILE_HEAD = entries.DEFAULT_PROFILE.partition("{cid}")[0]

# Fields, profile link, method and URL of every replayed queue row.
BUILD_ENTRIES_SQL = f"""
WITH q AS (
  SELECT *, LAG(is_deleted) OVER (PARTITION BY contact_id ORDER BY queue_id) AS prev_deleted FROM sync_queue),
e AS (SELECT *, CASE WHEN prev_deleted IS NULL THEN COALESCE({_present_sql('remote_id')}, FALSE)
                     ELSE NOT prev_deleted END AS present FROM q),
a AS (SELECT *, {_ACTION_CASE} AS action FROM e)
SELECT queue_id, contact_id, action, {ENTRY_FIELDS_SQL},
       '{_PROFILE_HEAD}' || CAST(contact_id AS VARCHAR) AS profile_url,
       CASE action WHEN 'create' THEN 'POST' WHEN 'update' THEN 'PUT' WHEN 'delete' THEN 'DELETE' END AS method,
       CASE WHEN action = 'create' THEN '{_ROOT}/full'
            WHEN action = 'update' AND {_present_sql('remote_id')} THEN '{_ROOT}/full/' || remote_id
            WHEN action = 'delete' AND {_present_sql('remote_id')} THEN '{_ROOT}/base/' || remote_id END AS url
FROM a
"""

# The stand-in directory after the whole queue's net actions.
APPLY_TO_DIRECTORY_SQL = f"""
WITH o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY queue_id) AS rn_first,
                     ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY queue_id DESC) AS rn_last FROM sync_queue),
f AS (SELECT contact_id, COALESCE({_present_sql('remote_id')}, FALSE) AS present,
             CASE WHEN {_present_sql('remote_id')} THEN remote_id END AS net_remote FROM o WHERE rn_first = 1),
l AS (SELECT o.*, f.present, f.net_remote FROM o JOIN f USING (contact_id) WHERE rn_last = 1),
n AS (SELECT contact_id, queue_id, net_remote, {_ACTION_CASE} AS action, {ENTRY_FIELDS_SQL} FROM l),
d AS (SELECT contact_id, remote_id FROM sync_state WHERE {_present_sql('remote_id')})
SELECT COALESCE(d.contact_id, n.contact_id) AS contact_id,
       CASE WHEN n.action = 'create' THEN 'sw-' || CAST(n.contact_id AS VARCHAR) || '-' || CAST(n.queue_id AS VARCHAR)
            WHEN n.action = 'update' THEN COALESCE(d.remote_id, n.net_remote) ELSE d.remote_id END AS remote_id,
       CASE WHEN n.action IN ('create', 'update') THEN n.given_name END AS given_name,
       CASE WHEN n.action IN ('create', 'update') THEN n.family_name END AS family_name,
       CASE WHEN n.action IN ('create', 'update') THEN n.organization_name END AS organization_name,
       CASE WHEN n.action IN ('create', 'update') THEN n.job_title END AS job_title,
       CASE WHEN n.action IN ('create', 'update') THEN n.email END AS email,
       CASE WHEN n.action IN ('create', 'update') THEN n.email_label END AS email_label,
       CASE WHEN n.action IN ('create', 'update') THEN n.phone_text END AS phone_text,
       CASE WHEN n.action IN ('create', 'update') THEN n.phone_label END AS phone_label
FROM d FULL OUTER JOIN n ON n.contact_id = d.contact_id
WHERE CASE WHEN n.action IS NULL OR n.action = 'noop' THEN d.contact_id IS NOT NULL ELSE n.action <> 'delete' END
  AND (n.action IN ('create', 'update') OR n.action IS NULL OR n.action = 'noop')
"""


def sync_coverage_job(spark: SparkSession, location: str) -> DataFrame:
    """How much of the contact store the directory covers, per contact type and deletion state."""
    return reports.sync_coverage(read_table(spark, location, "contacts"), read_table(spark, location, "sync_state"))


# Contacts per (type, deleted) with and without a present remote id.
SYNC_COVERAGE_SQL = f"""
SELECT c.contact_type, c.is_deleted, COUNT(*) AS contacts,
       COUNT(*) FILTER (WHERE s.contact_id IS NOT NULL) AS synced,
       COUNT(*) FILTER (WHERE s.contact_id IS NULL) AS unsynced
FROM contacts c
LEFT JOIN (SELECT DISTINCT contact_id FROM sync_state WHERE {_present_sql('remote_id')}) s
  ON s.contact_id = c.contact_id
GROUP BY 1, 2
"""


def run_durations_job(spark: SparkSession, location: str) -> DataFrame:
    """How long each run took to deliver, and its throughput."""
    return reports.run_durations(read_table(spark, location, "sync_receipts"))


# Per run: delivery window, rows and rows per second.
RUN_DURATIONS_SQL = """
WITH p AS (SELECT run_id, MIN(done_at) AS first_done, MAX(done_at) AS last_done, COUNT(DISTINCT queue_id) AS rows
           FROM sync_receipts GROUP BY run_id)
SELECT run_id, first_done, last_done, (epoch_us(last_done) - epoch_us(first_done)) / 1e6 AS seconds, rows,
       CASE WHEN last_done > first_done THEN rows / ((epoch_us(last_done) - epoch_us(first_done)) / 1e6) END
         AS rows_per_second
FROM p
"""


# The queue after capture: existing rows, then captured rows under ids above all existing ones.
ENQUEUE_CHANGES_SQL = f"""
WITH cap AS ({CAPTURE_ALL_SQL}),
o AS (SELECT (SELECT MAX(queue_id) FROM sync_queue) + 1 - (SELECT MIN(contact_id) FROM cap) AS off)
SELECT * FROM sync_queue
UNION ALL
SELECT cap.contact_id + o.off AS queue_id, cap.* FROM cap, o
"""


# Tagged rows and distinct contacts per calendar day.
APPROX_CHANGED_CONTACTS_DAILY_SQL = """
SELECT CAST(modified_date AS DATE) AS day, COUNT(*) AS n_rows, CAST(COUNT(DISTINCT entity_id) AS DOUBLE) AS approx_contacts
FROM change_log WHERE entity_table = 'crm_contact' GROUP BY 1
"""
