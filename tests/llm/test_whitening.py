"""Whitening against plain integer loops and numpy's covariance."""

import math

import numpy as np
import pytest

from syncweave.llm import whitening

DDL = "vec_id BIGINT, embedding ARRAY<FLOAT>, x STRING, component INT"


def table(spark, rows):
    """Rows with two more columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "other", 9) for i, v in rows], DDL)


def test_whitening_equals_plain_loops(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [math.inf] + [0.0] * 5), (2004, [1.0]), (2005, [])]
    found = whitening.whiten(table(spark, rows + odd)).collect()

    steps = {i: tuple(math.floor(256 * c) for c in v) for i, v in rows}
    fit = sorted(set(steps.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    v = np.cov(np.array(fit, dtype=float).T, bias=True)
    values, axes = np.linalg.eigh(v)
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        x = steps[r.vec_id]
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        e = values[-r.component]
        want = (np.array(x) - np.array(sums) / n) @ axes[:, -r.component] / math.sqrt(e)
        assert signs.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert r.explained == pytest.approx(e / np.trace(v), rel=1e-9)
        assert r.identity_error < 1e-9


def test_entries_too_large_for_64_bits_stay_exact(spark):
    rows = [(1, [2.0**36, 1.0]), (2, [-(2.0**36), 2.0]), (3, [0.0, 7.0])]
    found = whitening.whiten(table(spark, rows)).collect()
    steps = {i: [int(256 * c) for c in v] for i, v in rows}
    sums = [sum(c) for c in zip(*steps.values())]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(x, sums)) for i, x in steps.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten(table(spark, rows)).count() == 0
