"""Table operators over landed media entries: flattening, filters, search, paging, top lists,
child relations and engagement.

The remote service evaluated these as request parameters; here they are filters, joins and
ordered limits over a table, so Catalyst pushes column bounds to the scan and prunes the
nested columns a query does not touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.session import land

EARTH_RADIUS_KM = 6371.0
CATEGORY_SCHEME_SUFFIX = "/categories.cat"
DEVELOPER_TAG_SCHEME_SUFFIX = "/developertags.cat"
PERIOD_DAYS = {"today": 1, "this_week": 7, "this_month": 30}
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def tags(keywords: Column) -> Column:
    """Keywords split at each comma and the spaces after it; NULL or '' gives an empty array."""
    return F.when(
        keywords.isNull() | (keywords == ""), F.array().cast("array<string>")
    ).otherwise(F.split(keywords, ", *"))


def first_term(categories: Column, suffix: str) -> Column:
    return F.get(F.filter(categories, lambda c: c["scheme"].endswith(suffix)), 0)["term"]


def category(categories: Column | None = None) -> Column:
    """Term of the first category whose scheme ends with '/categories.cat'."""
    return first_term(F.col("categories") if categories is None else categories, CATEGORY_SCHEME_SUFFIX)


def first_href(links: Column, rel: str) -> Column:
    return F.get(F.filter(links, lambda l: l["rel"] == F.lit(rel)), 0)["href"]


def position(geo: Column) -> tuple[Column, Column]:
    """Latitude and longitude from '"lat lon"' text when it holds exactly two decimals."""
    trimmed = F.regexp_replace(geo, r"^\s+|\s+$", "")
    parts = F.split(trimmed, r"\s+")
    ok = (F.size(parts) == 2) & F.get(parts, 0).rlike(DECIMAL) & F.get(parts, 1).rlike(DECIMAL)
    ok = F.coalesce(ok & (trimmed != ""), F.lit(False))
    return (
        F.when(ok, F.get(parts, 0).cast("double")),
        F.when(ok, F.get(parts, 1).cast("double")),
    )


def flatten_media(entries: DataFrame) -> DataFrame:
    """One flat row per video entry."""
    lat, lon = position(F.col("geo"))
    return entries.filter(F.col("kind") == "video").select(
        "entry_id",
        tags(F.col("keywords")).alias("tags"),
        category().alias("category"),
        F.transform(
            F.filter("categories", lambda c: c["scheme"].endswith(DEVELOPER_TAG_SCHEME_SUFFIX)), lambda c: c["term"]
        ).alias("developer_tags"),
        first_href(F.col("links"), "alternate").alias("alternate_url"),
        lat.alias("lat"),
        lon.alias("lon"),
        "view_count",
        "rating_average",
        "rating_count",
        "duration_seconds",
        (F.col("privacy") == "private").alias("is_private"),
        "is_draft",
    )


def _period_bounds(period: str, as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    return as_of - dt.timedelta(days=PERIOD_DAYS[period]), as_of


def time_range(
    column: str,
    lo: dt.datetime | None = None,
    hi: dt.datetime | None = None,
    period: str | None = None,
    as_of: dt.datetime | None = None,
) -> Column:
    """``lo <= column < hi`` (a missing bound is open), or a named period counted back from ``as_of``."""
    if period is not None:
        lo, hi = _period_bounds(period, as_of)
    cond = F.col(column).isNotNull()
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & (F.col(column) < F.lit(hi).cast("timestamp"))
    return cond


def filter_time_range(entries: DataFrame, column: str = "updated", **bounds) -> DataFrame:
    if column not in ("updated", "published"):
        raise ValueError("column must be 'updated' or 'published'")
    return entries.filter(time_range(column, **bounds)).select("entry_id", "kind", F.col(column).alias("t"))


def search_entries(entries: DataFrame, q: str = "", title: str | None = None, exact: bool = False) -> DataFrame:
    """Every term of ``q`` in the title or the content, ignoring case; optional title match."""
    t = F.lower(F.coalesce(F.col("title"), F.lit("")))
    c = F.lower(F.coalesce(F.col("content"), F.lit("")))
    cond = F.lit(True)
    for term in q.split():
        needle = F.lower(F.lit(term))
        cond = cond & (t.contains(needle) | c.contains(needle))
    if title is not None:
        wanted = F.lower(F.lit(title))
        cond = cond & ((t == wanted) if exact else t.contains(wanted))
    return entries.filter(cond).select("entry_id", "title")


def filter_facets(
    entries: DataFrame,
    author: Iterable[str] | None = None,
    category_terms: Iterable[str] | None = None,
    tag: Iterable[str] | None = None,
    kind: Iterable[str] | None = None,
    privacy: Iterable[str] | None = None,
    content_rating: Iterable[str] | None = None,
) -> DataFrame:
    """Entries passing every given facet: membership on authors, categories, tags and plain columns."""
    cond = F.lit(True)
    if author is not None:
        names = F.array(*[F.lit(a) for a in author]).cast("array<string>")
        cond = cond & F.exists("authors", lambda a: F.array_contains(names, a["name"]))
    if category_terms is not None:
        terms = F.array(*[F.lit(a) for a in category_terms]).cast("array<string>")
        cond = cond & F.exists("categories", lambda c: F.array_contains(terms, c["term"]))
    if tag is not None:
        wanted = F.array(*[F.lit(a.lower()) for a in tag]).cast("array<string>")
        cond = cond & F.exists(tags(F.col("keywords")), lambda x: F.array_contains(wanted, F.lower(x)))
    for name, values in (("kind", kind), ("privacy", privacy), ("content_rating", content_rating)):
        if values is not None:
            cond = cond & F.coalesce(F.col(name).isin(*list(values)), F.lit(False))
    return entries.filter(F.coalesce(cond, F.lit(False))).select("entry_id", "kind")


def haversine_km(lat1: Column, lon1: Column, lat2: float, lon2: float) -> Column:
    p1, p2 = F.radians(lat1), F.radians(F.lit(lat2))
    dphi = p2 - p1
    dlmb = F.radians(F.lit(lon2)) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def filter_near(entries: DataFrame, lat0: float, lon0: float, radius_km: float) -> DataFrame:
    """Video entries within ``radius_km`` of a point, by haversine distance; a latitude band prunes first."""
    flat = flatten_media(entries).select("entry_id", "lat", "lon")
    band = radius_km / (EARTH_RADIUS_KM * 3.141592653589793 / 180.0)
    near = flat.filter(
        F.col("lat").between(-90.0, 90.0) & F.col("lat").between(lat0 - band - 1e-9, lat0 + band + 1e-9)
    )
    dist = haversine_km(F.col("lat"), F.col("lon"), lat0, lon0)
    return near.select("entry_id", dist.alias("distance_km")).filter(F.col("distance_km") <= radius_km)


def child_entries(entries: DataFrame, relation: str) -> DataFrame:
    """Children of kind ``relation`` whose parent is in the table, with the parent's kind and sibling count.

    What is known of each parent is stored first.  The children then meet it in one join of two
    shuffles, where the rows of a parent with very many children are split over tasks.
    """
    children = entries.filter(F.col("kind") == relation).select(
        "parent_id", F.col("entry_id").alias("child_id"), F.col("published").alias("child_published")
    )
    parents = entries.select(F.col("entry_id").alias("parent_id"), F.col("kind").alias("parent_kind"))
    siblings = children.groupBy("parent_id").agg(F.count(F.lit(1)).alias("n_siblings"))
    known = land(siblings.join(parents, "parent_id"), "parents")
    return children.join(known, "parent_id").select(
        "parent_id", "parent_kind", "child_id", "child_published", "n_siblings"
    )


def _order(column: str, descending: bool) -> list[Column]:
    c = F.col(column)
    return [c.desc_nulls_last() if descending else c.asc_nulls_last(), F.col("entry_id").asc()]


def page_entries(
    entries: DataFrame, order: str = "published", descending: bool = False, start_index: int = 1, max_results: int = 25
) -> DataFrame:
    """One page of entries sorted by ``order`` (NULLs last, ties by id), positions from ``start_index``."""
    if start_index < 1 or max_results < 1:
        raise ValueError("start_index and max_results must be at least 1")
    keys = _order(order, descending)
    page = entries.select("entry_id", order).orderBy(*keys).offset(start_index - 1).limit(max_results)
    w = Window.orderBy(*keys)
    return page.select((F.row_number().over(w) + (start_index - 1)).cast("bigint").alias("position"), "entry_id")


def top_entries(
    entries: DataFrame,
    metric: str = "view_count",
    k: int = 10,
    period: str | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """The k videos with the highest ``metric`` (ties by id), optionally published within a period."""
    if metric not in ("view_count", "rating_average"):
        raise ValueError("metric must be 'view_count' or 'rating_average'")
    rows = entries.filter((F.col("kind") == "video") & F.col(metric).isNotNull())
    if period is not None:
        rows = rows.filter(time_range("published", period=period, as_of=as_of))
    top = rows.select("entry_id", F.col(metric).cast("double").alias("value")).orderBy(
        F.col("value").desc(), "entry_id"
    ).limit(k)
    w = Window.orderBy(F.col("value").desc(), F.col("entry_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entry_id", "value")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based positions in a total order without a single-partition window.

    The rows are range-partitioned by the order and sorted within partitions; each
    partition's count (one small row per partition) gives its starting offset.
    """
    spark = df.sparkSession
    # Stored once: a second evaluation of the sampled range partitioning could cut elsewhere.
    staged = land(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "ranked")
    w = Window.partitionBy("_pid").orderBy(*order)
    staged = staged.withColumn("_local", F.row_number().over(w))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    if not offsets:
        return staged.drop("_pid", "_local").withColumn(name, F.lit(None).cast("bigint"))
    offs = spark.createDataFrame(offsets, "_pid INT, _offset BIGINT")
    return (
        staged.join(F.broadcast(offs), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def page_groups(
    entries: DataFrame, group_start: int = 1, group_count: int = 10, item_start: int = 1, item_count: int = 5
) -> DataFrame:
    """Pages over first-author groups (by name) and over each group's newest entries."""
    rows = entries.filter(F.size("authors") > 0).select(
        "entry_id", "published", F.get(F.col("authors"), 0)["name"].alias("group_value")
    ).filter(F.col("group_value").isNotNull())
    groups = rows.select("group_value").distinct()
    ranked = global_rank(groups, [F.col("group_value").asc()], "group_rank")
    kept = ranked.filter(F.col("group_rank").between(group_start, group_start + group_count - 1))
    w = Window.partitionBy("group_value").orderBy(F.col("published").desc(), F.col("entry_id").asc())
    last_item = item_start + item_count - 1
    items = rows.withColumn("item_rank", F.row_number().over(w).cast("bigint")).filter(
        F.col("item_rank") <= last_item
    ).filter(F.col("item_rank") >= item_start)
    return items.join(kept, "group_value").select("group_value", "group_rank", "item_rank", "entry_id")


def engagement_by_category(entries: DataFrame) -> DataFrame:
    """Per (category, UTC year of publication): videos, views, rated, weighted rating and drafts."""
    videos = entries.filter(F.col("kind") == "video").select(
        category().alias("category"),
        F.year(F.col("published")).alias("year"),
        "view_count",
        "rating_average",
        "rating_count",
        "is_draft",
    )
    weighted = F.col("rating_average").isNotNull() & F.col("rating_count").isNotNull() & (F.col("rating_count") > 0)
    agg = videos.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"),
        F.count("rating_average").alias("rated"),
        F.sum(F.when(weighted, F.col("rating_average") * F.col("rating_count"))).alias("_wsum"),
        F.sum(F.when(weighted, F.col("rating_count"))).alias("_wn"),
        F.count_if(F.col("is_draft")).alias("drafts"),
    )
    return agg.select(
        "category",
        F.col("year").cast("int").alias("year"),
        "videos",
        "views",
        "rated",
        (F.col("_wsum") / F.col("_wn")).alias("avg_rating"),
        "drafts",
    )


STANDARD_RELATIONS = ("edit", "next", "previous", "license", "self", "alternate")


def extract_links(entries: DataFrame) -> DataFrame:
    """The first link of each standard relation per entry, and the number of links."""
    return entries.select(
        "entry_id",
        *[first_href(F.col("links"), r).alias(f"{r}_href") for r in STANDARD_RELATIONS],
        F.size("links").cast("int").alias("n_links"),
    )


def top_tags(entries: DataFrame, k: int = 100) -> DataFrame:
    """Tags by the number of videos carrying them (a tag repeated in one entry counts once).

    Counts are exact: a partial aggregate per tag before the shuffle, then a top-k.
    """
    per_entry = flatten_media(entries).select("entry_id", F.explode(F.array_distinct("tags")).alias("tag"))
    counts = per_entry.groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("approx_videos"))
    return counts.orderBy(F.desc("approx_videos"), F.asc("tag")).limit(k)


def view_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of view counts per category (NULL category kept)."""
    videos = entries.filter((F.col("kind") == "video") & F.col("view_count").isNotNull()).select(
        category().alias("category"), "view_count"
    )
    agg = videos.groupBy("category").agg(
        F.count(F.lit(1)).alias("videos"),
        F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "category",
        "videos",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )
