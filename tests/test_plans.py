"""Plan checks: filters reach the scan, no cartesian products, no single-partition windows."""

import os

from syncweave.plans import contact_jobs, landed_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_filter_is_pushed_to_the_scan(spark, small):
    text = plan(contact_jobs.sync_dry_run(spark, small))
    assert "PushedFilters: [IsNotNull(entity_table), IsNotNull(modified_date), EqualTo(entity_table,crm_contact)" in text
    assert "EqualTo(entity_table,crm_contact), GreaterTha" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_column_pruning_on_contacts(spark, small):
    text = plan(contact_jobs.find_drift_job(spark, small))
    assert "ReadSchema: struct<contact_id:bigint,contact_type:string,is_deleted:boolean>" in text


def test_replay_window_is_partitioned(spark, small):
    text = plan(contact_jobs.replay_queue_job(spark, small))
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text


def test_no_cross_products_in_landed_jobs(spark, small):
    for job in (landed_jobs.events_in_window_job, landed_jobs.child_entries_job, landed_jobs.page_groups_job):
        text = plan(job(spark, small))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__
    assert os.path.isdir(small)
