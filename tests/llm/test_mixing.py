"""Mixing against targets shared out by a plain loop, and rates against the balancing condition."""

import math
import random
import re
from collections import defaultdict

import pytest

from syncweave.llm import mixing

DDL = "doc_id BIGINT, text STRING, source STRING, size STRING, part INT"


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Targets by repeated sharing: full sources stop, the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        left, open_ = sum(sizes.values()) - sum(full.values()), [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def check(spark, rows):
    table = spark.createDataFrame([(*r, "other", 5) for r in rows], DDL).repartition(3)
    found = mixing.mix_sources(table).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    source, sizes = {i: s for i, _, s in rows}, defaultdict(int)
    for _, text, s in rows:
        sizes[s] += words(text)
    targets, taken = plain_targets(sizes), defaultdict(int)
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((i, words(t)) for i, t, _ in rows)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    return found, source


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    text = lambda: " ".join(["w"] * min(9000, int(rng.lognormvariate(5, 1.5))))
    names = ["a"] * 300 + ["b", "c", "Z", "é", None, "", "d"] * 20 + ["tiny"]
    rows = [(i, text(), s) for i, s in enumerate(names)]
    rows += [(10_000 + i, "x\ty\x0bz \x85", "a") for i in range(500)] + [(20_000, None, "b"), (20_001, "", "no words")]
    found, source = check(spark, rows)
    again = mixing.mix_sources(spark.createDataFrame([(*r, "", 1) for r in reversed(rows)], DDL)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))

    factors, cut, far = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in found:
        if r["size"] and 0 < r.rate < 3:
            factors[source[r.doc_id]].add(round(math.log(r.rate) / r["size"], 9))
        cut[source[r.doc_id]] += bool(r["size"] and r.taken % r["size"])
        far[source[r.doc_id]] += bool(r["size"] and abs(r.taken / r["size"] - r.rate) >= 2)
    assert all(len(f) == 1 for f in factors.values())
    assert max(cut.values()) <= 2 and max(far.values()) <= 2


@pytest.mark.parametrize("rows", [
    [], [(1, None, None)], [(1, "one", "a")], [(1, "a b c", "a"), (2, "d", "b")], [(1, "a b", "s"), (1, "a b", "s"), (2, "c " * 50, None)],
])
def test_small_tables(spark, rows):
    check(spark, rows)


def test_no_python_workers(spark):
    plan = mixing.mix_sources(spark.createDataFrame([(1, "a b", "s", "", 1)], DDL))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
