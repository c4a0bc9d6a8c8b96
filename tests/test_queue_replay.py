"""Queue replay, net actions and their laws."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncweave.operators import queue
from syncweave.operators.directory import apply_to_directory, standin_directory
from syncweave.sources.tables import read_table, schema_of
from syncweave.streaming import replay


def queue_df(spark, rows):
    """rows: (queue_id, contact_id, remote_id, is_deleted)."""
    full = [(q, c, r, "g", "f", None, None, None, None, None, None, None, None, None, None, d) for q, c, r, d in rows]
    return spark.createDataFrame(full, schema_of("sync_queue"))


def sequential(rows):
    """Rows processed one at a time in queue order, as the scheduled job does with batch size one."""
    exists, out = {}, {}
    for q, c, r, d in sorted(rows):
        if c not in exists:
            exists[c] = r not in (None, "", "0")
        e = exists[c]
        out[q] = ("update" if e else "create") if not d else ("delete" if e else "noop")
        exists[c] = not d
    return out


def test_hand_cases(spark):
    rows = [
        (1, 1, None, False), (2, 1, None, False),
        (3, 2, None, True),
        (4, 3, None, False), (5, 3, None, True),
        (6, 4, "r", True), (7, 4, "r", True),
        (8, 5, "r", True), (9, 5, None, False),
    ]
    got = {r.queue_id: r.action for r in queue.replay_actions(queue_df(spark, rows)).collect()}
    assert got == {1: "create", 2: "update", 3: "noop", 4: "create", 5: "delete", 6: "delete", 7: "noop",
                   8: "delete", 9: "create"}


row_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from([None, "", "0", "r", "s"]), st.booleans()), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(row_strategy, st.integers(0, 5))
def test_replay_equals_sequential(spark, items, bits):
    ids = random.Random(len(items)).sample(range(1, 500), len(items))
    rows = [(q, c, r, d) for q, (c, r, d) in zip(ids, items)]
    got = {r.queue_id: r.action for r in queue.replay_actions(queue_df(spark, rows), range_bits=bits).collect()}
    assert got == sequential(rows)


def test_net_actions_delete_then_upsert_is_update(spark):
    rows = [(1, 1, "r", True), (2, 1, None, False), (3, 2, None, False), (4, 2, None, True)]
    got = {r.contact_id: (r.action, r.remote_id, r.last_queue_id) for r in queue.net_actions(queue_df(spark, rows)).collect()}
    assert got == {1: ("update", "r", 2), 2: ("noop", None, 4)}


def test_next_batch_and_gate(spark):
    q = queue_df(spark, [(i, i % 3, None, False) for i in range(149, 0, -1)])
    assert [r.queue_id for r in queue.next_batch(q, 5).collect()] == [1, 2, 3, 4, 5]
    assert queue.refill_gate(q, 50).first().capture is True
    q150 = queue_df(spark, [(i, 1, None, False) for i in range(150)])
    assert queue.refill_gate(q150, 50).first().capture is False


def test_enqueue_ids_rise_with_contact(spark):
    q = queue_df(spark, [(100, 1, None, False), (7, 2, None, False)])
    captured = queue_df(spark, [(0, 5, None, False), (0, 3, None, False), (0, 9, None, False)]).drop("queue_id")
    nxt = queue.enqueue(q, captured).collect()
    assert len(nxt) == 5
    new = sorted((r.contact_id, r.queue_id) for r in nxt if r.queue_id not in (100, 7))
    assert [c for c, _ in new] == [3, 5, 9]
    ids = [i for _, i in new]
    assert ids == sorted(ids) and min(ids) > 100 and len(set(ids)) == 3


def test_directory_matches_sequential_application(spark):
    rows = [(1, 1, "r1", False), (2, 1, None, True), (3, 2, None, False), (4, 3, "r3", True), (5, 4, None, True)]
    state = spark.createDataFrame([(1, "r1", None), (3, "r3", None), (6, "r6", None)], schema_of("sync_state"))
    nxt = apply_to_directory(standin_directory(state), queue_df(spark, rows))
    got = {r.contact_id: r.remote_id for r in nxt.collect()}
    assert set(got) == {2, 6} and got[6] == "r6" and got[2] is not None


def test_pending_after_failure(spark):
    receipts = spark.createDataFrame(
        [
            (1, 10, 1, "create", True, None, None, None),
            (1, 11, 1, "update", False, None, "x", None),
            (1, 12, 1, "update", True, None, None, None),
            (1, 13, 2, "update", True, None, None, None),
            (1, 14, 2, "update", False, None, "x", None),
            (1, 14, 2, "update", True, None, None, None),
        ],
        schema_of("sync_receipts"),
    ).withColumn("done_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    per_contact = {(r.queue_id, r.failed) for r in queue.pending_after_failure(receipts).collect()}
    assert per_contact == {(11, True), (12, False)}
    whole = {r.queue_id for r in queue.pending_after_failure(receipts, whole_batch=True).collect()}
    assert whole == {11, 12, 13, 14}


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_replay_equals_the_whole_queue(spark, scale_dir, tmp_path, parts):
    whole = read_table(spark, scale_dir, "sync_queue")
    cuts = whole.approxQuantile("queue_id", [i / parts for i in range(parts + 1)], 0.0)
    source = str(tmp_path / "queue")
    for low, high in zip([-1, *cuts[1:-1]], [*cuts[1:-1], 2**62]):
        whole.where(f"queue_id > {low} AND queue_id <= {high}").coalesce(1).write.mode("append").parquet(source)
        found = replay.run_replay(spark, source, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    rows = lambda df: sorted(map(tuple, df.select("queue_id", "contact_id", "action").collect()))
    assert rows(replay.decided(found)) == rows(queue.replay_actions(whole))
