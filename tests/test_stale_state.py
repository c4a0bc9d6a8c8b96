"""Changes since the last sync, counted by day first, against a plain loop."""

import datetime as dt
import random

from syncweave.operators import reports
from syncweave.operators.capture import CONTACT_TAG


def test_stale_state_equals_a_loop(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 2, 28, 22)
    moment = lambda: None if rng.random() < 0.1 else start + dt.timedelta(hours=rng.randint(0, 60))
    # Contact 1 has most of the changes.
    log = [(CONTACT_TAG if rng.random() < 0.9 else "other", rng.choice([1, 1, 1, *range(2, 12)]), moment()) for _ in range(600)]
    state = [(i, None if i == 5 else f"r{i}", moment()) for i in range(1, 15)] + [(3, "r3", None)]
    want = {}
    for contact, remote, synced in state:
        seen = [m for tag, i, m in log if tag == CONTACT_TAG and i == contact and (synced is None or m is not None and m > synced)]
        if remote and seen:
            want[contact, synced] = (max((m for m in seen if m), default=None), len(seen))
    found = reports.stale_sync_state(
        spark.createDataFrame(state, "contact_id BIGINT, remote_id STRING, last_synced TIMESTAMP"),
        spark.createDataFrame(log, "entity_table STRING, entity_id BIGINT, modified_date TIMESTAMP"),
    ).collect()
    assert {(r.contact_id, r.last_synced): (r.last_change, r.changes) for r in found} == want
    assert len(found) == len(want)
