"""Operational reports over the store: run totals, status, widths, staleness, hot spots, conflicts,
child-row choice and source validation.

Counts are partial aggregates; exact top-k uses an ordered limit, which Spark runs as a
per-partition top-k and one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present
from syncweave.operators.capture import CONTACT_TAG
from syncweave.operators.queue import net_actions, pair_outcomes, replay_actions
from syncweave.operators.sequence import with_last_before
from syncweave.sources.feeds import attr, shred_documents
from syncweave.sources.tables import CHILD_TABLES, KEYS, Sources

AGE_BANDS = (("<1h", 1), ("1h-1d", 24), ("1d-7d", 7 * 24), ("7d-30d", 30 * 24))

NOTHING_TO_DO = "Nothing needed to be synchronized."


def summary_message(created: Column, updated: Column, deleted: Column, processed: Column) -> Column:
    return F.when(processed == 0, F.lit(NOTHING_TO_DO)).otherwise(
        F.format_string(
            "%d contact(s) created. %d contact(s) updated. %d contact(s) deleted.", created, updated, deleted
        )
    )


def run_totals(receipts: DataFrame) -> DataFrame:
    """Per run: created, updated, deleted, processed (noops included) and failed pairs, and a message."""
    pairs = pair_outcomes(receipts)
    ok = F.col("ok")
    totals = pairs.groupBy("run_id").agg(
        F.count_if(ok & (F.col("action") == "create")).alias("created"),
        F.count_if(ok & (F.col("action") == "update")).alias("updated"),
        F.count_if(ok & (F.col("action") == "delete")).alias("deleted"),
        F.count_if(ok).alias("processed"),
        F.count_if(~ok).alias("failed"),
    )
    return totals.withColumn(
        "message", summary_message(F.col("created"), F.col("updated"), F.col("deleted"), F.col("processed"))
    )


def sync_status(queue: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row: last delivery time, rows queued, runs so far, distinct successful (run, queue) pairs."""
    queued = queue.count()
    rec = receipts.agg(
        F.max("done_at").alias("last_sync"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("ok"), F.struct("run_id", "queue_id"))).alias("processed_total"),
    )
    return rec.select("last_sync", F.lit(queued).cast("bigint").alias("queued"), "runs", "processed_total")


# Declared widths of the queue's text columns, in characters.
QUEUE_WIDTHS = {
    "remote_id": 32,
    "first_name": 64,
    "last_name": 64,
    "organization": 128,
    "job_title": 255,
    "email": 64,
    "phone": 32,
    "phone_ext": 32,
}


def audit_widths(queue: DataFrame, widths: dict[str, int] = QUEUE_WIDTHS) -> DataFrame:
    """One row per (queue row, column) whose value is longer than the column's declared width."""
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.char_length(F.col(name)).cast("int").alias("value_length"),
                F.lit(width).alias("width"),
            )
            for name, width in widths.items()
        ]
    )
    over = F.filter(checks, lambda c: c["value_length"] > c["width"])
    return (
        queue.select("queue_id", "contact_id", F.explode(over).alias("c"))
        .select("queue_id", "contact_id", "c.column_name", "c.value_length", "c.width")
    )


def stale_sync_state(state: DataFrame, change_log: DataFrame, entity_table: str = CONTACT_TAG) -> DataFrame:
    """Synced contacts with logged changes after their last sync (all changes when never synced).

    The log is first counted by contact and day, which settles every day but that of the last
    sync.  Only changes on that day are compared one by one.
    """
    synced = state.filter(is_present("remote_id")).select("contact_id", "remote_id", "last_synced")
    log = change_log.filter(F.col("entity_table") == entity_table).select(
        F.col("entity_id").alias("contact_id"), "modified_date"
    )
    log, last_day = log.withColumn("day", F.to_date("modified_date")), F.to_date("last_synced")
    days = log.groupBy("contact_id", "day").agg(F.max("modified_date").alias("last"), F.count(F.lit(1)).alias("n"))
    whole = days.join(synced, "contact_id").filter(F.col("last_synced").isNull() | (F.col("day") > last_day))
    partly = log.join(synced.withColumn("day", last_day), ["contact_id", "day"]).filter(
        F.col("modified_date") > F.col("last_synced")
    )
    columns = ["contact_id", "remote_id", "last_synced", "last", "n"]
    single = partly.withColumnRenamed("modified_date", "last").withColumn("n", F.lit(1).cast("long"))
    return whole.select(*columns).union(single.select(*columns)).groupBy("contact_id", "remote_id", "last_synced").agg(
        F.max("last").alias("last_change"), F.sum("n").alias("changes")
    )


def change_counts(change_log: DataFrame, entity_table: str = CONTACT_TAG) -> DataFrame:
    return (
        change_log.filter(F.col("entity_table") == entity_table)
        .groupBy(F.col("entity_id").alias("contact_id"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def hot_contacts(
    change_log: DataFrame, contacts: DataFrame, entity_table: str = CONTACT_TAG, k: int = 20
) -> DataFrame:
    """The k ids with the most logged changes (ties by id), their share of all tagged rows, and whether known."""
    counts = change_counts(change_log, entity_table)
    total = counts.agg(F.sum("changes")).first()[0] or 0
    top = counts.orderBy(F.desc("changes"), F.asc("contact_id")).limit(k)
    known = contacts.select("contact_id", F.lit(True).alias("known"))
    ranked = top.withColumn("_total", F.lit(total)).join(known, "contact_id", "left")
    w = Window.orderBy(F.desc("changes"), F.asc("contact_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "contact_id",
        "changes",
        (F.col("changes") / F.col("_total")).alias("share"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def repeated_queue_contacts(queue: DataFrame) -> DataFrame:
    """Contacts with two or more queue rows: count, first and last ids, non-noop replays, net action."""
    replay = replay_actions(queue).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("queue_id").alias("first_queue_id"),
        F.max("queue_id").alias("last_queue_id"),
        F.count_if(F.col("action") != "noop").alias("replay_actions"),
    )
    repeated = replay.filter(F.col("n_rows") >= 2)
    net = net_actions(queue).select("contact_id", F.col("action").alias("net_action"))
    return repeated.join(net, "contact_id")


def remote_id_conflicts(state: DataFrame) -> DataFrame:
    """Remote ids (exact, non-NULL, non-empty) held by two or more state rows."""
    held = state.filter(F.col("remote_id").isNotNull() & (F.col("remote_id") != ""))
    return (
        held.groupBy("remote_id")
        .agg(F.sort_array(F.collect_list("contact_id")).alias("contacts"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def primary_contact_points(contacts: DataFrame, emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Per contact: the lowest-id primary email and phone, and how many primaries each has."""
    em = (
        emails.filter(F.col("is_primary"))
        .groupBy("contact_id")
        .agg(
            F.min(F.struct("email_id", "email", "location_type_id")).alias("_e"),
            F.count(F.lit(1)).alias("n_primary_emails"),
        )
    )
    ph = (
        phones.filter(F.col("is_primary"))
        .groupBy("contact_id")
        .agg(
            F.min(F.struct("phone_id", "phone", "phone_ext", "phone_type_id", "location_type_id")).alias("_p"),
            F.count(F.lit(1)).alias("n_primary_phones"),
        )
    )
    out = contacts.select("contact_id").join(em, "contact_id", "left").join(ph, "contact_id", "left")
    return out.select(
        "contact_id",
        F.col("_e.email_id").alias("email_id"),
        F.col("_e.email").alias("email"),
        F.col("_e.location_type_id").alias("email_location_id"),
        F.col("_p.phone_id").alias("phone_id"),
        F.col("_p.phone").alias("phone"),
        F.col("_p.phone_ext").alias("phone_ext"),
        F.col("_p.phone_type_id").alias("phone_type_id"),
        F.col("_p.location_type_id").alias("phone_location_id"),
        F.coalesce("n_primary_emails", F.lit(0)).alias("n_primary_emails"),
        F.coalesce("n_primary_phones", F.lit(0)).alias("n_primary_phones"),
    )


def validate_sources(sources: Sources) -> DataFrame:
    """Counts of rows that break keys or references, per (table, problem), only where non-zero."""
    parts = []
    tables = {
        "contacts": sources.contacts,
        "change_log": sources.change_log,
        "emails": sources.emails,
        "phones": sources.phones,
        "group_members": sources.group_members,
        "sync_state": sources.sync_state,
    }
    for name, df in tables.items():
        if name in KEYS:
            key = KEYS[name]
            dup = (
                df.groupBy(key)
                .agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .agg(F.sum("n").alias("n_rows"))
            )
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("problem"), "n_rows"))
        rep = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .agg(F.sum(F.col("n") - 1).alias("n_rows"))
        )
        parts.append(rep.select(F.lit(name).alias("table_name"), F.lit("repeated_row").alias("problem"), "n_rows"))
        if name in CHILD_TABLES:
            orphans = df.join(sources.contacts.select("contact_id"), "contact_id", "left_anti").agg(
                F.count(F.lit(1)).alias("n_rows")
            )
            parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("orphan").alias("problem"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_rows") > 0).select("table_name", "problem", F.col("n_rows").cast("bigint"))


def clean_sources(sources: Sources) -> tuple[Sources, dict[str, DataFrame]]:
    """Sources without offending rows, and the offending rows per table for a quarantine.

    A row is set aside when its key is duplicated or its contact is missing; exact repeats
    keep one copy.
    """
    kept: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    tables = {
        "contacts": sources.contacts,
        "change_log": sources.change_log,
        "emails": sources.emails,
        "phones": sources.phones,
        "group_members": sources.group_members,
        "sync_state": sources.sync_state,
    }
    live_ids = sources.contacts.select("contact_id").distinct()
    for name, df in tables.items():
        cols = df.columns
        good = df.distinct()
        bad = df.exceptAll(good)
        if name in KEYS:
            key = KEYS[name]
            dupes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key)
            bad = bad.unionByName(df.join(dupes, key, "left_semi"))
            good = good.join(dupes, key, "left_anti")
        if name in CHILD_TABLES:
            bad = bad.unionByName(df.join(live_ids, "contact_id", "left_anti"))
            good = good.join(live_ids, "contact_id", "left_semi")
        kept[name] = good.select(*cols)
        rejected[name] = bad.select(*cols)
    return Sources(**kept), rejected


def error_items(receipts: DataFrame) -> DataFrame:
    """One item per error element of each failed receipt's error document (exact copies once).

    Text that is not well-formed XML, or holds no error element, gives one 'unparsed' item.
    """
    failed = receipts.filter(~F.col("ok")).distinct()
    doc = shred_documents(F.col("error_xml"))
    staged = failed.select("run_id", "queue_id", doc.alias("_d"))
    errors = F.filter(F.col("_d.elements"), lambda e: e["local"] == F.lit("error"))
    unparsed = F.array(
        F.struct(
            F.lit(None).cast("int").alias("error_code"),
            F.lit("unparsed").alias("reason"),
            F.lit(None).cast("string").alias("invalid_input"),
        )
    )
    items = F.transform(
        errors,
        lambda e: F.struct(
            attr(e, "errorCode").try_cast("int").alias("error_code"),
            attr(e, "reason").alias("reason"),
            attr(e, "invalidInput").alias("invalid_input"),
        ),
    )
    chosen = F.when(F.coalesce(F.col("_d.ok"), F.lit(False)) & (F.size(errors) > 0), items).otherwise(unparsed)
    return staged.select("run_id", "queue_id", F.explode(chosen).alias("i")).select("run_id", "queue_id", "i.*")


def summarize_errors(receipts: DataFrame) -> DataFrame:
    """Per (error code, reason): receipts carrying it, items, and the smallest invalid input."""
    items = error_items(receipts)
    return items.groupBy("error_code", "reason").agg(
        F.count_distinct("run_id", "queue_id").alias("receipts"),
        F.count(F.lit(1)).alias("items"),
        F.min("invalid_input").alias("sample_input"),
    )


def changed_contacts_daily(change_log: DataFrame, entity_table: str = CONTACT_TAG) -> DataFrame:
    """Per day: tagged rows and distinct entities among them.

    The distinct count is exact, which keeps every day within any error bound (a sketch can
    miss by one on a day with a handful of ids): rows are first reduced to one per (day, id)
    with a partial aggregate, so a constantly saved contact costs one row per map task, and
    the per-day counts are a second aggregate over those pairs.
    """
    tagged = change_log.filter(F.col("entity_table") == entity_table)
    pairs = tagged.groupBy(F.to_date("modified_date").alias("day"), "entity_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("double").alias("approx_contacts"),
    )


def heavy_hitters(change_log: DataFrame, entity_table: str = CONTACT_TAG, share: float = 0.01) -> DataFrame:
    """Ids holding at least ``share`` of all tagged rows.

    Counts come from a partial aggregate (exact, so within any error bound); only the total
    reaches the driver, and the threshold filter runs on the executors.
    """
    counts = change_counts(change_log, entity_table)
    total = counts.agg(F.sum("changes")).first()[0] or 0
    return counts.filter(F.col("changes") >= F.lit(share * total)).select(
        "contact_id", F.col("changes").cast("double").alias("approx_changes")
    )


def sync_coverage(contacts: DataFrame, state: DataFrame) -> DataFrame:
    """Per (contact type, deleted): contacts, how many hold a present remote id, and how many do not."""
    ids = state.filter(is_present("remote_id")).select("contact_id", F.lit(True).alias("_synced"))
    joined = contacts.select("contact_id", "contact_type", "is_deleted").join(ids, "contact_id", "left")
    synced = F.coalesce(F.col("_synced"), F.lit(False))
    return joined.groupBy("contact_type", "is_deleted").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(synced).alias("synced"),
        F.count_if(~synced).alias("unsynced"),
    )


def run_durations(receipts: DataFrame) -> DataFrame:
    """Per run: first and last delivery time, seconds between them, distinct rows and rows per second."""
    per = receipts.groupBy("run_id").agg(
        F.min("done_at").alias("first_done"),
        F.max("done_at").alias("last_done"),
        F.count_distinct("queue_id").alias("rows"),
    )
    secs = (F.unix_micros(F.col("last_done").cast("timestamp")) - F.unix_micros(F.col("first_done").cast("timestamp"))) / 1e6
    return per.select(
        "run_id",
        "first_done",
        "last_done",
        secs.alias("seconds"),
        "rows",
        F.when(secs > 0, F.col("rows") / secs).alias("rows_per_second"),
    )


def queue_age(queue: DataFrame, captures: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows still queued per age band of their capture: band, n_rows, contacts, oldest.

    A row belongs to the capture with the highest ``first_queue_id`` not above its queue id.
    Both tables are laid on one line of ids, which is cut into ranges, so no task holds it all.
    """
    starts = captures.where("first_queue_id IS NOT NULL").groupBy("first_queue_id").agg(F.max("captured_at").alias("at"))
    line = starts.select(
        (F.col("first_queue_id") * 2).alias("place"), F.struct("at").alias("capture"), F.lit(None).cast("bigint").alias("contact_id")
    ).union(queue.select(F.col("queue_id") * 2 + 1, F.lit(None).cast("struct<at: timestamp_ntz>"), "contact_id"))
    placed = with_last_before(line.withColumn("one", F.lit(0)), "one", "place", "capture")
    rows = placed.where("capture IS NULL").select("contact_id", F.col("last_capture.at").alias("at"))
    band = F.when(F.col("at").isNull(), "unknown")
    for name, hours in AGE_BANDS:
        band = band.when(F.col("at") > F.lit(str(as_of - dt.timedelta(hours=hours))).cast("timestamp_ntz"), name)
    return rows.groupBy(band.otherwise(">=30d").alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("contact_id").alias("contacts"), F.min("at").alias("oldest")
    )
