"""Jobs over landed media, calendar and sheet tables, each taking ``(spark, location)``.

Each job applies one operator with the standard parameters below.  SQL constants state
the same results in plain SQL over the same tables, for testing against another engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.urls import GENERIC_TLDS, country_domains
from syncweave.operators import calendar, files, media, sheets
from syncweave.plans.store import SyncStore
from syncweave.session import scratch_path
from syncweave.sources.tables import read_table

UTC = dt.timezone.utc
RANGE_LO = dt.datetime(2024, 1, 1, tzinfo=UTC)
RANGE_HI = dt.datetime(2025, 1, 1, tzinfo=UTC)
AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)
WINDOW_LO = dt.datetime(2024, 1, 1, tzinfo=UTC)
WINDOW_HI = dt.datetime(2024, 4, 1, tzinfo=UTC)
SEARCH_TERMS = "el or"
SEARCH_TITLE = "a"
NEAR = (48.0, 10.0, 2500.0)
CHILD_RELATION = "comment"
PAGE = ("published", True, 11, 25)
TOP_K = 10
GROUP_PAGE = (1, 2**62, 1, 3)  # every group
SHEET_FILTER = ("amount", "number", ">", 100)


def _media(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "media_entries")


def flatten_media_job(spark: SparkSession, location: str) -> DataFrame:
    return media.flatten_media(_media(spark, location))


# Entries updated in 2024 (UTC).
FILTER_TIME_RANGE_SQL = """
SELECT entry_id, kind, updated AS t FROM media_entries
WHERE updated >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND updated < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


def filter_time_range_job(spark: SparkSession, location: str) -> DataFrame:
    return media.filter_time_range(_media(spark, location), "updated", lo=RANGE_LO, hi=RANGE_HI)


# Entries holding both terms 'el' and 'or' in the title or content, with 'a' in the title.
SEARCH_ENTRIES_SQL = """
SELECT entry_id, title FROM media_entries
WHERE (contains(lower(coalesce(title, '')), 'el') OR contains(lower(coalesce(content, '')), 'el'))
  AND (contains(lower(coalesce(title, '')), 'or') OR contains(lower(coalesce(content, '')), 'or'))
  AND contains(lower(coalesce(title, '')), 'a')
"""


def search_entries_job(spark: SparkSession, location: str) -> DataFrame:
    return media.search_entries(_media(spark, location), SEARCH_TERMS, SEARCH_TITLE, exact=False)


# Videos and comments that are public or unlisted.
FILTER_FACETS_SQL = """
SELECT entry_id, kind FROM media_entries
WHERE kind IN ('video', 'comment') AND privacy IN ('public', 'unlisted')
"""


def filter_facets_job(spark: SparkSession, location: str) -> DataFrame:
    return media.filter_facets(_media(spark, location), kind=("video", "comment"), privacy=("public", "unlisted"))


def filter_near_job(spark: SparkSession, location: str) -> DataFrame:
    lat0, lon0, radius = NEAR
    return media.filter_near(_media(spark, location), lat0, lon0, radius)


# Comments whose parent entry is in the table, with sibling counts.
CHILD_ENTRIES_SQL = """
WITH c AS (SELECT parent_id, entry_id AS child_id, published AS child_published FROM media_entries
           WHERE kind = 'comment'),
n AS (SELECT parent_id, COUNT(*) AS n_siblings FROM c GROUP BY 1)
SELECT c.parent_id, p.kind AS parent_kind, c.child_id, c.child_published, n.n_siblings
FROM c JOIN media_entries p ON p.entry_id = c.parent_id JOIN n ON n.parent_id = c.parent_id
"""


def child_entries_job(spark: SparkSession, location: str) -> DataFrame:
    return media.child_entries(_media(spark, location), CHILD_RELATION)


# Positions 11 to 35 by publication time, newest first.
PAGE_ENTRIES_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY published DESC NULLS LAST, entry_id) AS BIGINT) AS position, entry_id
  FROM media_entries) WHERE position BETWEEN 11 AND 35
"""


def page_entries_job(spark: SparkSession, location: str) -> DataFrame:
    order, desc, start, count = PAGE
    return media.page_entries(_media(spark, location), order, desc, start, count)


# The ten most viewed videos.
TOP_ENTRIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY view_count DESC, entry_id) AS INTEGER) AS rank, entry_id,
       CAST(view_count AS DOUBLE) AS value
FROM media_entries WHERE kind = 'video' AND view_count IS NOT NULL
ORDER BY view_count DESC, entry_id LIMIT 10
"""


def top_entries_job(spark: SparkSession, location: str) -> DataFrame:
    return media.top_entries(_media(spark, location), "view_count", TOP_K)


# Every first-author group, capped at its three newest entries.
PAGE_GROUPS_SQL = """
WITH r AS (SELECT entry_id, published, authors[1].name AS group_value FROM media_entries
           WHERE len(authors) > 0 AND authors[1].name IS NOT NULL),
g AS (SELECT group_value, CAST(ROW_NUMBER() OVER (ORDER BY group_value) AS BIGINT) AS group_rank
      FROM (SELECT DISTINCT group_value FROM r)),
i AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY group_value ORDER BY published DESC, entry_id) AS BIGINT)
              AS item_rank FROM r)
SELECT i.group_value, g.group_rank, i.item_rank, i.entry_id FROM i JOIN g USING (group_value)
WHERE i.item_rank <= 3
"""


def page_groups_job(spark: SparkSession, location: str) -> DataFrame:
    gs, gn, is_, in_ = GROUP_PAGE
    return media.page_groups(_media(spark, location), gs, gn, is_, in_)


_CATEGORY = "list_filter(categories, lambda c: suffix(c.scheme, '/categories.cat'))[1].term"

# Videos per (category, year of publication): counts, views, weighted rating, drafts.
ENGAGEMENT_BY_CATEGORY_SQL = f"""
SELECT {_CATEGORY} AS category, CAST(year(published) AS INTEGER) AS year,
       COUNT(*) AS videos, CAST(COALESCE(SUM(view_count), 0) AS BIGINT) AS views,
       COUNT(rating_average) AS rated,
       SUM(CASE WHEN rating_count > 0 AND rating_average IS NOT NULL THEN rating_average * rating_count END)
         / SUM(CASE WHEN rating_count > 0 AND rating_average IS NOT NULL THEN rating_count END) AS avg_rating,
       COUNT(*) FILTER (WHERE is_draft) AS drafts
FROM media_entries WHERE kind = 'video' GROUP BY 1, 2
"""


def engagement_by_category_job(spark: SparkSession, location: str) -> DataFrame:
    return media.engagement_by_category(_media(spark, location))


def _first_href(rel: str) -> str:
    return f"list_filter(links, lambda l: l.rel = '{rel}')[1].href AS {rel}_href"


# The first link of each standard relation per entry.
EXTRACT_LINKS_SQL = f"""
SELECT entry_id, {', '.join(_first_href(r) for r in media.STANDARD_RELATIONS)},
       CAST(len(links) AS INTEGER) AS n_links
FROM media_entries
"""


def extract_links_job(spark: SparkSession, location: str) -> DataFrame:
    return media.extract_links(_media(spark, location))


_MIME_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in files.MIME_TYPES.items())

# Upload manifest of distinct source files.
CATALOG_FILES_SQL = f"""
WITH p AS (SELECT DISTINCT source_file AS path FROM media_entries WHERE source_file IS NOT NULL),
e AS (SELECT path, upper(CASE WHEN strpos(path, '.') > 0 THEN regexp_extract(path, '\\.([^.]*)$', 1)
                              ELSE path END) AS extension FROM p)
SELECT path, path AS title, extension, CASE extension {_MIME_CASE} END AS mime FROM e
"""


def catalog_files_job(spark: SparkSession, location: str) -> DataFrame:
    return files.catalog_files(_media(spark, location))


def audit_urls_job(spark: SparkSession, location: str) -> DataFrame:
    return files.audit_urls(_media(spark, location), [*GENERIC_TLDS, *country_domains(spark)])


def approx_top_tags_job(spark: SparkSession, location: str) -> DataFrame:
    return media.top_tags(_media(spark, location), 100)


def approx_view_quantiles_job(spark: SparkSession, location: str) -> DataFrame:
    return media.view_quantiles(_media(spark, location))


def _events(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "calendar_events")


WINDOWS = (("q1-2024", WINDOW_LO, WINDOW_HI), calendar.future_window(AS_OF))

# Events overlapping the first quarter of 2024, and events ending after 2026-06-01.
EVENTS_IN_WINDOW_SQL = """
SELECT 'q1-2024' AS window_id, event_id, calendar_id, status FROM calendar_events
WHERE start_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND COALESCE(end_at, start_at) > TIMESTAMPTZ '2024-01-01 00:00:00+00'
UNION ALL
SELECT 'future', event_id, calendar_id, status FROM calendar_events
WHERE COALESCE(end_at, start_at) > TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""


def events_in_window_job(spark: SparkSession, location: str) -> DataFrame:
    return calendar.events_in_window(_events(spark, location), spark.createDataFrame(WINDOWS, calendar.WINDOWS_DDL))


def expand_recurrences_job(spark: SparkSession, location: str) -> DataFrame:
    return calendar.expand_recurrences(_events(spark, location), WINDOW_LO, WINDOW_HI)


def calendar_busy_time_job(spark: SparkSession, location: str) -> DataFrame:
    return calendar.calendar_busy_time(_events(spark, location), WINDOW_LO, WINDOW_HI)


def _snapshot(spark: SparkSession, location: str) -> DataFrame:
    return sheets.apply_sheet_edits(read_table(spark, location, "sheet_cells"))


# The latest edit of every cell, without cleared cells.
APPLY_SHEET_EDITS_SQL = """
SELECT sheet_id, row_no, col_no, input_value, numeric_value, display_value, edited, edit_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sheet_id, row_no, col_no ORDER BY edited DESC, edit_id DESC) AS rn
  FROM sheet_cells) WHERE rn = 1 AND input_value IS NOT NULL
"""


def apply_sheet_edits_job(spark: SparkSession, location: str) -> DataFrame:
    """The sheet snapshot, written as a table and read back."""
    store = SyncStore(spark, scratch_path(spark, "sheets"))
    return store.write(_snapshot(spark, location), "sheet_snapshot", 1)


def first_sheet(snapshot: DataFrame) -> str | None:
    return snapshot.agg(F.min("sheet_id")).first()[0]


def select_cells_job(spark: SparkSession, location: str) -> DataFrame:
    """Range A1:F30 of the first sheet (by id), with empty cells filled in."""
    snap = _snapshot(spark, location)
    return sheets.select_cells(snap, first_sheet(snap), a1_range="A1:F30", include_empty=True)


def filter_sheet_rows_job(spark: SparkSession, location: str) -> DataFrame:
    name, kind, op, lit = SHEET_FILTER
    return sheets.filter_sheet_rows(_snapshot(spark, location), name, kind, op, lit)
