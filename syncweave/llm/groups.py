"""Walk sorted rows group by group inside ``mapInPandas``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def groups_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield the rows of one key at a time from batches sorted by ``keys``.

    A group may span batches; only the group at hand is held.  Callers keep groups small by
    the way they deal out rows.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        cols = [batch[k].to_numpy() for k in keys]
        new = np.zeros(len(batch), dtype=bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        cuts = np.flatnonzero(new)
        if held and any(held[-1][k].iat[-1] != c[0] for k, c in zip(keys, cols)):
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        start = 0
        for cut in cuts:
            part = batch.iloc[start:cut]
            yield pd.concat([*held, part]) if held else part
            held, start = [], cut
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
