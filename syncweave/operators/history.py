"""What past deliveries tell: when contacts stood in the directory, and how long changes waited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.operators.capture import CONTACT_TAG, eligible_contacts
from syncweave.operators.sequence import with_running


def _month(time: str):
    return F.date_trunc("month", time).cast("timestamp_ntz")


def presence_history(receipts: DataFrame) -> DataFrame:
    """Spans in which each contact had a directory entry, by its successful receipts.

    A create or update opens a span unless one is open; a delete closes it.  A contact whose
    first receipt is no create was there before, so its first span has no known start.  Returns
    contact_id, span_no, present_from, present_until (NULL while open) and deliveries.  Receipts
    are taken month by month, so a constantly synced contact is spread.
    """
    done = receipts.where("ok AND action IN ('create', 'update', 'delete')").distinct()
    steps = done.select("contact_id", "done_at", "queue_id", "run_id", "action")
    order = ["done_at", "queue_id", "run_id", "action"]
    steps = with_running(steps, "contact_id", _month("done_at"), order, "action")
    first, deleted = F.col("before_action").isNull(), F.col("action") == "delete"
    opens = first | ((F.col("before_action") == "delete") & ~deleted)
    steps = steps.withColumn("opens", opens.cast("int")).where(first | ~deleted | (F.col("before_action") != "delete"))
    steps = with_running(steps, "contact_id", _month("done_at"), order, "opens", total=True)
    spans = steps.groupBy("contact_id", (F.col("before_opens") + F.col("opens")).cast("int").alias("span_no")).agg(
        F.min(F.when((F.col("opens") == 1) & ((F.col("action") == "create") | ~first), F.col("done_at"))).alias("present_from"),
        F.max(F.when(deleted, F.col("done_at"))).alias("present_until"),
        F.count_if(~deleted).alias("deliveries"),
    )
    return spans


def delivery_delay(
    change_log: DataFrame, contacts: DataFrame, receipts: DataFrame, entity_table: str = CONTACT_TAG
) -> DataFrame:
    """How long logged changes of Individuals waited for the contact's next successful delivery, per day.

    Changes and deliveries of one contact at one moment count as one row with its number of
    changes.  Each row then looks ahead to the next delivery month by month, so the most edited
    contact is spread over many tasks.
    """
    people = eligible_contacts(contacts).select("contact_id")
    changes = change_log.where(F.col("entity_table") == entity_table).groupBy(
        F.col("entity_id").alias("contact_id"), F.col("modified_date").alias("at")
    ).agg(F.count(F.lit(1)).alias("n"))
    changes = changes.join(people, "contact_id", "left_semi")
    done = receipts.where("ok").select("contact_id", F.col("done_at").alias("at")).distinct()
    both = changes.withColumn("done", F.lit(None).cast("timestamp_ntz")).unionByName(
        done.select("contact_id", "at", F.lit(0).cast("long").alias("n"), F.col("at").alias("done"))
    )
    both = both.groupBy("contact_id", "at").agg(F.sum("n").alias("n"), F.max("done").alias("done"))
    ahead = _next_delivery(both).where("n > 0")
    wait = (F.unix_micros(F.col("next").cast("timestamp")) - F.unix_micros(F.col("at").cast("timestamp"))) / 1e6
    waits = ahead.select(F.to_date("at").alias("day"), "n", F.when(F.col("next").isNotNull(), wait).alias("wait"))
    found = waits.groupBy("day", "wait").agg(F.sum("n").alias("n"))
    return found.groupBy("day").agg(
        F.sum("n").alias("changes"),
        F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("delivered"),
        F.percentile("wait", 0.5, F.col("n")).alias("median_seconds"),
        F.max("wait").alias("longest_seconds"),
    )


def _next_delivery(rows: DataFrame) -> DataFrame:
    """Adds ``next``: the earliest ``done`` of the contact at or after ``at``."""
    staged = rows.withColumn("month", _month("at"))
    # Latest first: a frame that grows row by row is kept up to date, one that shrinks is summed anew for every row.
    inside = Window.partitionBy("contact_id", "month").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("contact_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = staged.groupBy("contact_id", "month").agg(F.min("done").alias("first"))
    months = months.select("contact_id", "month", F.min("first").over(later).alias("later"))
    own = staged.withColumn("own", F.min("done").over(inside)).join(months, ["contact_id", "month"])
    return own.withColumn("next", F.coalesce("own", "later"))
