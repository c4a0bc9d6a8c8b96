"""Calendar operators over landed events: window overlap, recurrence expansion and busy time.

Recurrences are expanded only inside the asked window: for each event the range of
occurrence numbers that can fall in ``[lo, hi)`` is computed first, so an endless rule
produces a bounded ``sequence`` and the explode stays proportional to the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


WINDOWS_DDL = "window_id STRING, lo TIMESTAMP, hi TIMESTAMP"


def _day(c: Column) -> Column:
    """The UTC day of a time, counted from 1970."""
    return F.floor(F.unix_micros(c) / DAY_MICROS)


def events_in_window(events: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, event) pairs where ``start_at < hi`` and ``end_at > lo`` (a NULL end equals the start, a NULL ``hi`` is open).

    An event overlaps a window if it starts inside it or is under way when it opens.  The first
    kind meets on the event's first day, which is one of the window's; the second on the window's
    first day, which is one of the event's.  So any number of windows takes one join by day, and
    each pair is found once.
    """
    found = events.select("event_id", "calendar_id", "status", "start_at", F.coalesce("end_at", "start_at").alias("end_at"))
    found = found.where("start_at IS NOT NULL")
    ends = found.agg(F.min(_day(F.col("start_at"))), F.max(_day(F.col("start_at")))).first()
    opens = windows.agg(F.min(_day(F.col("lo"))), F.max(_day(F.col("lo")))).first()
    if ends[0] is None or opens[0] is None:
        ends = opens = (0, 0)
    days = lambda first, last, bounds: F.explode(F.filter(
        F.sequence(F.greatest(first, F.lit(bounds[0])), F.greatest(F.least(last, F.lit(bounds[1])), first, F.lit(bounds[0]))), lambda d: d <= F.lit(bounds[1])
    ))
    last_day = F.coalesce(_day(F.col("hi")), F.lit(ends[1]))
    started = found.withColumn("day", _day(F.col("start_at"))).join(
        windows.select("*", days(_day(F.col("lo")), last_day, ends).alias("day")), "day"
    ).where("start_at >= lo")
    under_way = found.where("end_at > start_at").select("*", days(_day(F.col("start_at")), _day(F.col("end_at")), opens).alias("day")).join(
        windows.withColumn("day", _day(F.col("lo"))), "day"
    ).where("start_at < lo")
    overlaps = F.col("hi").isNull() | (F.col("start_at") < F.col("hi"))
    return started.unionByName(under_way).where(overlaps & (F.col("end_at") > F.col("lo"))).select(
        "window_id", "event_id", "calendar_id", "status"
    )


def future_window(as_of: dt.datetime, window_id: str = "future") -> tuple[str, dt.datetime, None]:
    """The 'future events' window: it opens at ``as_of`` and has no end."""
    return (window_id, as_of, None)


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def occurrences(events: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Every occurrence start in ``[lo, hi)`` of each row, before exceptions are removed."""
    lo_us = int(_to_utc(lo).timestamp() * 1_000_000)
    hi_us = int(_to_utc(hi).timestamp() * 1_000_000)
    start = F.col("start_at")
    freq = F.col("rule_freq")
    interval = F.greatest(F.coalesce(F.col("rule_interval"), F.lit(1)), F.lit(1)).cast("bigint")
    step_days = F.when(freq == "DAILY", interval).when(freq == "WEEKLY", interval * 7)
    step_us = step_days * F.lit(DAY_MICROS)
    s_us = _micros(start)

    # Candidate occurrence numbers for fixed-step rules.
    k_lo_fixed = F.greatest(F.lit(0).cast("bigint"), F.ceil((F.lit(lo_us) - s_us) / step_us).cast("bigint"))
    k_hi_fixed = F.floor((F.lit(hi_us) - s_us) / step_us).cast("bigint")
    # Monthly: steps of ``interval`` months between the start and the window ends, with slack.
    lo_months = F.floor((F.months_between(_ts(lo), start) - 1) / interval).cast("bigint")
    hi_months = F.ceil((F.months_between(_ts(hi), start) + 1) / interval).cast("bigint")
    k_lo_month = F.greatest(F.lit(0).cast("bigint"), lo_months)
    k_lo = F.when(freq == "MONTHLY", k_lo_month).otherwise(k_lo_fixed)
    k_hi = F.when(freq == "MONTHLY", hi_months).otherwise(k_hi_fixed)
    k_hi = F.when(F.col("rule_count").isNotNull(), F.least(k_hi, F.col("rule_count").cast("bigint") - 1)).otherwise(
        k_hi
    )

    recurring = events.filter(freq.isin("DAILY", "WEEKLY", "MONTHLY"))
    ks = recurring.select(
        "*",
        F.explode(
            F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<bigint>"))
        ).alias("_k"),
    )
    k = F.col("_k")
    first_day = F.floor(s_us / DAY_MICROS)
    month_day = F.unix_date(F.add_months(F.date_from_unix_date(first_day.cast("int")), (k * interval).cast("int")))
    occ = F.when(
        freq == "MONTHLY", F.timestamp_micros(month_day * F.lit(DAY_MICROS) + s_us - first_day * DAY_MICROS)
    ).otherwise(F.timestamp_micros(s_us + k * step_us))
    rec = ks.withColumn("occurrence_start", occ).filter(
        F.col("rule_until").isNull() | (F.col("occurrence_start") <= F.col("rule_until"))
    )
    single = events.filter(freq.isNull() | ~freq.isin("DAILY", "WEEKLY", "MONTHLY")).filter(
        ~(F.col("original_event_id").isNotNull() & (F.col("status") == "canceled"))
    ).withColumn("occurrence_start", F.col("start_at"))
    both = rec.drop("_k").unionByName(single)
    return both.filter((F.col("occurrence_start") >= _ts(lo)) & (F.col("occurrence_start") < _ts(hi)))


def _to_utc(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def expand_recurrences(
    events: DataFrame, lo: dt.datetime, hi: dt.datetime, exceptions: DataFrame | None = None
) -> DataFrame:
    """One row per occurrence in ``[lo, hi)``, without occurrences that an exception row replaces."""
    exceptions = events if exceptions is None else exceptions
    occ = occurrences(events, lo, hi)
    replaced = exceptions.filter(F.col("original_event_id").isNotNull()).select(
        F.col("original_event_id").alias("event_id"), F.col("original_start_at").alias("occurrence_start")
    ).distinct()
    kept = occ.join(replaced, ["event_id", "occurrence_start"], "left_anti")
    duration_us = F.coalesce(_micros(F.col("end_at")) - _micros(F.col("start_at")), F.lit(0))
    return kept.select(
        "event_id",
        "calendar_id",
        "occurrence_start",
        F.timestamp_micros(_micros(F.col("occurrence_start")) + duration_us).alias("occurrence_end"),
    )


def calendar_busy_time(events: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Busy minutes per (calendar, UTC day): the union of opaque, non-cancelled, timed occurrences."""
    busy_rows = events.filter(
        (F.col("transparency") == "opaque") & (F.col("status") != "canceled") & ~F.col("all_day")
    )
    occ = expand_recurrences(busy_rows, lo, hi, exceptions=events).filter(
        F.col("occurrence_end") > F.col("occurrence_start")
    )
    start, end = _micros(F.col("occurrence_start")), _micros(F.col("occurrence_end"))
    per_day = occ.select(
        "calendar_id", start.alias("start"), end.alias("end"),
        F.explode(F.sequence(F.floor(start / DAY_MICROS), F.floor((end - 1) / DAY_MICROS))).alias("number"),
    )
    clipped = per_day.select(
        "calendar_id",
        F.date_from_unix_date(F.col("number").cast("int")).alias("day"),
        F.greatest(F.col("start"), F.col("number") * DAY_MICROS).alias("s"),
        F.least(F.col("end"), (F.col("number") + 1) * DAY_MICROS).alias("e"),
    ).filter(F.col("e") > F.col("s"))
    # Merge overlapping intervals: a new island starts when an interval begins after every earlier end.
    w = Window.partitionBy("calendar_id", "day").orderBy("s", "e")
    seen = clipped.withColumn(
        "_reach", F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    islands = seen.withColumn(
        "_island",
        F.sum(F.when(F.col("_reach").isNull() | (F.col("s") > F.col("_reach")), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    merged = islands.groupBy("calendar_id", "day", "_island").agg(
        F.min("s").alias("_s"), F.max("e").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    return merged.groupBy("calendar_id", "day").agg(
        (F.sum(F.col("_e") - F.col("_s")) / 60_000_000.0).alias("busy_minutes"),
        F.sum("_n").cast("bigint").alias("occurrences"),
    )
