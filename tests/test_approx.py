"""Approximate reports checked against exact answers computed with pandas."""

import math

from pyspark.sql import functions as F

from syncweave.operators import media, reports
from syncweave.sources.tables import read_table


def test_daily_distinct_within_five_percent(spark, scale_dir):
    log = read_table(spark, scale_dir, "change_log")
    got = {r.day: (r.n_rows, r.approx_contacts) for r in reports.changed_contacts_daily(log).collect()}
    exact = (
        log.filter(F.col("entity_table") == "crm_contact")
        .groupBy(F.to_date("modified_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("entity_id").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        n, approx = got[r.day]
        assert n == r.n and abs(approx - r.d) <= 0.05 * r.d


def test_view_quantiles_within_rank_bound(spark, scale_dir):
    entries = read_table(spark, scale_dir, "media_entries")
    got = {r.category: r for r in media.view_quantiles(entries).collect()}
    pdf = media.flatten_media(entries).select("category", "view_count").filter("view_count IS NOT NULL").toPandas()
    for cat, group in pdf.groupby(pdf["category"].fillna("\u0000")):
        key = None if cat == "\u0000" else cat
        values = sorted(group["view_count"])
        row = got[key]
        assert row.videos == len(values)
        slack = max(1, 0.01 * len(values))
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            r = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - r) for k in ranks) <= slack


def test_heavy_hitters_are_complete_and_exact(spark, scale_dir):
    log = read_table(spark, scale_dir, "change_log")
    got = {r.contact_id: r.approx_changes for r in reports.heavy_hitters(log, share=0.01).collect()}
    counts = log.filter(F.col("entity_table") == "crm_contact").groupBy("entity_id").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert got[r.entity_id] == r["count"]
        elif r["count"] < 0.005 * total:
            assert r.entity_id not in got


def test_top_tags_are_exact_counts(spark, scale_dir):
    entries = read_table(spark, scale_dir, "media_entries")
    flat = media.flatten_media(entries).select("entry_id", "tags").toPandas()
    counts = {}
    for tags in flat["tags"]:
        for t in set(tags):
            counts[t] = counts.get(t, 0) + 1
    got = {r.tag: r.approx_videos for r in media.top_tags(entries, 100).collect()}
    assert all(counts[t] == c for t, c in got.items())
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert all(t in got for t, c in counts.items() if c > kth)
