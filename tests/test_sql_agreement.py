"""Each job against the same result stated in SQL and run by DuckDB over the same tables."""

import os

import pytest

from compare import diff
from syncweave.plans import contact_jobs as cj
from syncweave.plans import landed_jobs as lj
from syncweave.plans import sync_jobs as sj

CASES = [
    (cj.sync_dry_run, cj.SYNC_DRY_RUN_SQL),
    (cj.sync_group_dry_run, cj.SYNC_GROUP_DRY_RUN_SQL),
    (cj.capture_all_job, cj.CAPTURE_ALL_SQL),
    (cj.capture_group_job, cj.CAPTURE_GROUP_SQL),
    (cj.find_drift_job, cj.FIND_DRIFT_SQL),
    (cj.find_evicted_job, cj.FIND_EVICTED_SQL),
    (cj.primary_contact_points_job, cj.PRIMARY_CONTACT_POINTS_SQL),
    (cj.validate_sources_job, cj.VALIDATE_SOURCES_SQL),
    (cj.refill_gate_job, cj.REFILL_GATE_SQL),
    (cj.enqueue_changes_job, cj.ENQUEUE_CHANGES_SQL),
    (cj.next_batch_job, cj.NEXT_BATCH_SQL),
    (cj.replay_queue_job, cj.REPLAY_QUEUE_SQL),
    (cj.net_actions_job, cj.NET_ACTIONS_SQL),
    (cj.pending_after_failure_job, cj.PENDING_AFTER_FAILURE_SQL),
    (cj.recover_interrupted_run_job, cj.RECOVER_INTERRUPTED_RUN_SQL),
    (cj.run_totals_job, cj.RUN_TOTALS_SQL),
    (cj.sync_status_job, cj.SYNC_STATUS_SQL),
    (cj.audit_widths_job, cj.AUDIT_WIDTHS_SQL),
    (cj.stale_sync_state_job, cj.STALE_SYNC_STATE_SQL),
    (cj.sync_queue_age_job, cj.SYNC_QUEUE_AGE_SQL),
    (cj.hot_contacts_job, cj.HOT_CONTACTS_SQL),
    (cj.remote_id_conflicts_job, cj.REMOTE_ID_CONFLICTS_SQL),
    (cj.approx_hot_contacts_job, cj.APPROX_HOT_CONTACTS_SQL),
    (cj.approx_changed_contacts_daily_job, cj.APPROX_CHANGED_CONTACTS_DAILY_SQL),
    (cj.build_entries_job, cj.BUILD_ENTRIES_SQL),
    (cj.sync_coverage_job, cj.SYNC_COVERAGE_SQL),
    (cj.run_durations_job, cj.RUN_DURATIONS_SQL),
    (cj.apply_to_directory_job, cj.APPLY_TO_DIRECTORY_SQL),
    (sj.initial_backfill_job, sj.INITIAL_BACKFILL_SQL),
    (sj.sync_run_job, sj.SYNC_RUN_SQL),
    (lj.filter_time_range_job, lj.FILTER_TIME_RANGE_SQL),
    (lj.search_entries_job, lj.SEARCH_ENTRIES_SQL),
    (lj.filter_facets_job, lj.FILTER_FACETS_SQL),
    (lj.child_entries_job, lj.CHILD_ENTRIES_SQL),
    (lj.page_entries_job, lj.PAGE_ENTRIES_SQL),
    (lj.top_entries_job, lj.TOP_ENTRIES_SQL),
    (lj.page_groups_job, lj.PAGE_GROUPS_SQL),
    (lj.engagement_by_category_job, lj.ENGAGEMENT_BY_CATEGORY_SQL),
    (lj.extract_links_job, lj.EXTRACT_LINKS_SQL),
    (lj.catalog_files_job, lj.CATALOG_FILES_SQL),
    (lj.events_in_window_job, lj.EVENTS_IN_WINDOW_SQL),
    (lj.apply_sheet_edits_job, lj.APPLY_SHEET_EDITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    location = os.path.join(data_root, scale)
    if not os.path.isdir(location):
        pytest.skip(f"no {scale} tables")
    assert diff(job(spark, location), sql, location) is None
