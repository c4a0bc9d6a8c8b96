"""Calendar expansion and busy time against Python loops; sheet snapshots; media flattening; URL verdicts."""

import calendar as pycal
import datetime as dt

from pyspark.sql import functions as F

from syncweave.functions.urls import url_parts, url_verdict
from syncweave.operators import calendar, files, media
from syncweave.plans import landed_jobs
from syncweave.sources.tables import read_table, schema_of

UTC = dt.timezone.utc
LO = dt.datetime(2024, 1, 1, tzinfo=UTC)
HI = dt.datetime(2024, 4, 1, tzinfo=UTC)


def add_months(t, k):
    m = t.month - 1 + k
    y, m = t.year + m // 12, m % 12 + 1
    return t.replace(year=y, month=m, day=min(t.day, pycal.monthrange(y, m)[1]))


def brute_occurrences(rows, lo, hi):
    lo, hi = lo.replace(tzinfo=None), hi.replace(tzinfo=None)
    removed = {(r.original_event_id, r.original_start_at) for r in rows if r.original_event_id is not None}
    out = set()
    for r in rows:
        dur = (r.end_at - r.start_at) if r.end_at else dt.timedelta(0)
        if r.rule_freq is None:
            if r.original_event_id is not None and r.status == "canceled":
                continue
            starts = [r.start_at]
        else:
            step = max(r.rule_interval or 1, 1)
            starts, k = [], 0
            while True:
                if r.rule_count is not None and k >= r.rule_count:
                    break
                if r.rule_freq == "MONTHLY":
                    s = add_months(r.start_at, k * step)
                else:
                    s = r.start_at + dt.timedelta(days=k * step * (7 if r.rule_freq == "WEEKLY" else 1))
                if (r.rule_until is not None and s > r.rule_until) or s >= hi:
                    break
                starts.append(s)
                k += 1
        for s in starts:
            if lo <= s < hi and (r.event_id, s) not in removed:
                out.add((r.event_id, s, s + dur))
    return out


def test_expand_recurrences_matches_loop(spark, scale_dir):
    events = read_table(spark, scale_dir, "calendar_events")
    rows = events.collect()
    got = {
        (r.event_id, r.occurrence_start, r.occurrence_end)
        for r in calendar.expand_recurrences(events, LO, HI).collect()
    }
    assert got == brute_occurrences(rows, LO, HI)


def test_monthly_clamps_to_month_end(spark):
    row = ("e1", "c1", None, None, dt.datetime(2024, 1, 31, 9, tzinfo=UTC), dt.datetime(2024, 1, 31, 10, tzinfo=UTC),
           False, "confirmed", "default", "opaque", None, "MONTHLY", 1, 4, None, None, None, None, [], None)
    df = spark.createDataFrame([row], schema_of("calendar_events")).withColumn("updated", F.current_timestamp())
    got = [r.occurrence_start.day for r in calendar.expand_recurrences(df, LO, dt.datetime(2025, 1, 1, tzinfo=UTC))
           .orderBy("occurrence_start").collect()]
    assert got == [31, 29, 31, 30]


def test_busy_time_counts_overlap_once(spark):
    def ev(eid, s, e, transp="opaque", status="confirmed"):
        return (eid, "cal", None, None, s, e, False, status, "default", transp, None, None, None, None, None, None,
                None, None, [], None)

    def t(h, m=0, d=2):
        return dt.datetime(2024, 1, d, h, m, tzinfo=UTC)

    rows = [
        ev("a", t(9), t(11)),
        ev("b", t(10), t(12)),
        ev("c", t(23), t(1, d=3)),
        ev("d", t(13), t(14), transp="transparent"),
        ev("e", t(15), t(16), status="canceled"),
    ]
    df = spark.createDataFrame(rows, schema_of("calendar_events")).withColumn("updated", F.current_timestamp())
    got = {str(r.day): (r.busy_minutes, r.occurrences) for r in calendar.calendar_busy_time(df, LO, HI).collect()}
    assert got == {"2024-01-02": (240.0, 3), "2024-01-03": (60.0, 1)}


def test_flatten_media_rules(spark):
    df = spark.createDataFrame(
        [("v1", "video", "a, b,  c ,d", " 12.5   -3 "), ("v2", "video", "", "1 2 3"), ("v3", "video", None, "x y"),
         ("c1", "comment", "a", None)],
        "entry_id STRING, kind STRING, keywords STRING, geo STRING",
    )
    df = df.select(
        "*",
        F.array().cast("array<struct<term:string,scheme:string,label:string>>").alias("categories"),
        F.array().cast("array<struct<rel:string,href:string,type:string,hreflang:string,title:string,length:bigint>>")
        .alias("links"),
        *[F.lit(None).cast(t).alias(n) for n, t in (("view_count", "bigint"), ("rating_average", "double"),
                                                    ("rating_count", "bigint"), ("duration_seconds", "int"),
                                                    ("privacy", "string"), ("is_draft", "boolean"))],
    )
    got = {r.entry_id: r for r in media.flatten_media(df).collect()}
    assert set(got) == {"v1", "v2", "v3"}
    assert got["v1"].tags == ["a", "b", "c ", "d"] and (got["v1"].lat, got["v1"].lon) == (12.5, -3.0)
    assert got["v2"].tags == [] and got["v2"].lat is None
    assert got["v3"].tags == [] and got["v3"].lon is None


def test_url_verdicts(spark):
    cases = {
        "ftp://example.com/": "bad_scheme",
        "HTTP://Example.COM:8080/a?b=1": "dns",
        "https://example.com:0/": "bad_port",
        "https://example.com:70000/": "bad_port",
        "http://192.168.1.1/": "ip",
        "http://[::1]/": "ip",
        "http://xn--bcher-kva.example/": "unchecked",
        "http://bücher.de/": "unchecked",
        "http://intranet/": "local",
        "http://ab--cd.com/": "local",
        "http://example.zzz/": "local",
        "http://-bad-.com/": "bad_host",
        "http:///path": "bad_host",
    }
    df = spark.createDataFrame([(k,) for k in cases], "href STRING")
    parts = url_parts(F.col("href"))
    got = {r.href: r.v for r in df.select("href", url_verdict(parts).alias("v")).collect()}
    assert got == cases
    row = df.filter(F.col("href").startswith("HTTP")).select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row.scheme, row.host, row.port, row.path, row.query) == ("HTTP", "example.com", "8080", "/a", "b=1")


def test_catalog_extensions(spark):
    df = spark.createDataFrame([("a.tar.gz",), ("x.v1/notes",), ("report.Doc",), ("README",)], "path STRING")
    got = {r.path: (r.extension, r.mime) for r in files.catalog_paths(df).collect()}
    assert got == {
        "a.tar.gz": ("GZ", None),
        "x.v1/notes": ("V1/NOTES", None),
        "report.Doc": ("DOC", "application/msword"),
        "README": ("README", None),
    }


def test_thousands_of_windows_equal_plain_overlaps(spark, scale_dir):
    import datetime as dt
    import random

    rng, day = random.Random(3), dt.timedelta(days=1)
    events = read_table(spark, scale_dir, "calendar_events")
    rows = [(r.event_id, r.start_at, r.end_at or r.start_at) for r in events.collect()]
    edges = [t for r in rows[:200] for t in r[1:]]
    windows = []
    for i in range(2000):
        lo = rng.choice(edges) + rng.choice([0, 0, -1, 3]) * day
        windows.append((str(i), lo, None if i % 500 == 0 else lo + rng.choice([0, 0.1, 1, 9]) * day))
    want = {(w, e) for w, lo, hi in windows for e, start, end in rows if (hi is None or start < hi) and end > lo}
    zone = spark.conf.get("spark.sql.session.timeZone")
    table = spark.createDataFrame(windows, calendar.WINDOWS_DDL)
    found = [(r.window_id, r.event_id) for r in calendar.events_in_window(events, table).collect()]
    assert len(found) == len(want) and set(found) == want
    assert calendar.events_in_window(events, table.limit(0)).count() == 0

    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)
    busy = lambda: sorted((r.calendar_id, str(r.day), r.busy_minutes, r.occurrences) for r in calendar.calendar_busy_time(events, lo, hi).collect())
    here = busy()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert busy() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_entries_near_a_point(spark, scale_dir):
    """Distances on a sphere, worked out one by one."""
    import math

    entries = media.flatten_media(read_table(spark, scale_dir, "media_entries"))
    want = {}
    for r in entries.where("lat IS NOT NULL AND lon IS NOT NULL").select("entry_id", "lat", "lon").collect():
        a, b, c, d = map(math.radians, (48.0, 10.0, r.lat, r.lon))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        km = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))
        if -90 <= r.lat <= 90 and km <= 2500:
            want[r.entry_id] = km
    found = {r.entry_id: r.distance_km for r in landed_jobs.filter_near_job(spark, scale_dir).collect()}
    assert found.keys() == want.keys() and all(abs(found[i] - want[i]) < 1e-6 for i in want)
