"""Skew-safe "previous row" lookups along an ordered key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task, and a
contact that is queued constantly could hold a third of a queue.  Here the order column is
cut into fixed-width ranges: the lag runs per (key, range), which spreads a hot key over many
tasks, and only the first row of each range looks further back, through a small per-range
summary whose own window has one row per range.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_RANGE_BITS = 20


def with_previous(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    range_bits: int = DEFAULT_RANGE_BITS,
) -> DataFrame:
    """Adds ``has_prev`` and ``prev_<c>`` for each column: the values of the row with the
    next-lower ``order`` value within the same ``key`` (``order`` is an integer, unique per key)."""
    rng = F.shiftright(F.col(order), range_bits)
    staged = df.withColumn("_rng", rng)
    w = Window.partitionBy(key, "_rng").orderBy(order)
    staged = staged.withColumn("_prev_order", F.lag(order).over(w))
    for c in columns:
        staged = staged.withColumn(f"_lag_{c}", F.lag(c).over(w))

    # Last row of every (key, range), then the previous range's last row for each range.
    summary = df.withColumn("_rng", rng).groupBy(key, "_rng").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_last")
    )
    ws = Window.partitionBy(key).orderBy("_rng")
    summary = summary.select(
        key,
        "_rng",
        F.lag("_last").over(ws).alias("_before"),
    )
    joined = staged.join(summary, [key, "_rng"], "left")
    first_in_range = F.col("_prev_order").isNull()
    out = joined.withColumn(
        "has_prev", ~first_in_range | F.col("_before").isNotNull()
    )
    for c in columns:
        out = out.withColumn(
            f"prev_{c}", F.when(first_in_range, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    return out.drop("_rng", "_prev_order", "_before", *[f"_lag_{c}" for c in columns])


def with_last_before(
    df: DataFrame,
    key: str,
    order: str,
    column: str,
    range_bits: int = DEFAULT_RANGE_BITS,
) -> DataFrame:
    """Adds ``last_<column>``: the most recent non-NULL ``column`` among the key's earlier rows.

    Same cut as ``with_previous``: a running ``last`` per (key, range), and for what lies in
    earlier ranges a window over one summary row per (key, range).
    """
    rng = F.shiftright(F.col(order), range_bits)
    staged = df.withColumn("_rng", rng)
    w = (
        Window.partitionBy(key, "_rng")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumn("_in_range", F.last(column, ignorenulls=True).over(w))
    ranges = df.withColumn("_rng", rng).groupBy(key, "_rng").agg(
        F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(order))).alias("_range_last")
    )
    ws = Window.partitionBy(key).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(key, "_rng", F.last("_range_last", ignorenulls=True).over(ws).alias("_earlier"))
    out = staged.join(ranges, [key, "_rng"], "left")
    return out.withColumn(f"last_{column}", F.coalesce(F.col("_in_range"), F.col("_earlier"))).drop(
        "_rng", "_in_range", "_earlier"
    )


def with_running(
    df: DataFrame, key: str, span: Column, order: Sequence[str], column: str, total: bool = False
) -> DataFrame:
    """Adds ``before_<column>``: the previous row's value, or with ``total`` the sum of all earlier rows' values.

    Rows of one key follow each other by ``order``, which may hold several columns; ``span`` cuts
    that order into pieces, each handled on its own.  The previous value must not be NULL.
    """
    staged = df.withColumn("_span", span)
    inside = Window.partitionBy(key, "_span").orderBy(*order)
    earlier = Window.partitionBy(key).orderBy("_span")
    if total:
        pieces = staged.groupBy(key, "_span").agg(F.sum(column).alias("_piece"))
        carried = F.coalesce(F.sum("_piece").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        own = F.coalesce(F.sum(column).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        value = F.col("_own") + F.col("_carried")
    else:
        pieces = staged.groupBy(key, "_span").agg(F.max_by(column, F.struct(*order)).alias("_piece"))
        carried, own = F.lag("_piece").over(earlier), F.lag(column).over(inside)
        value = F.coalesce("_own", "_carried")
    pieces = pieces.select(key, "_span", carried.alias("_carried"))
    joined = staged.withColumn("_own", own).join(pieces, [key, "_span"])
    return joined.withColumn(f"before_{column}", value).drop("_span", "_own", "_carried")


def fold_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    step: Callable[[object, object], tuple[object, tuple]],
    schema: str,
    last: Callable[[object], tuple | None] | None = None,
) -> DataFrame:
    """Take each key's rows one by one in order; what happens to a row may depend on all before it.

    ``step(state, row)`` returns the next state and the values of ``schema`` for the row; the
    state of a key's first row is None.  With ``last``, one row of ``schema`` comes out per key,
    made of its final state, instead of one per row.  A task holds one state and one batch of rows,
    however many rows a key has; a key's rows cannot be split, since each waits for the one before.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            out = []
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                at = tuple(getattr(row, k) for k in keys)
                if at != key:
                    if last is not None and key is not None:
                        out.append(last(state))
                    key, state = at, None
                state, values = step(state, row)
                if last is None:
                    out.append(values)
            yield pd.DataFrame(out, columns=names)
        if last is not None and key is not None:
            yield pd.DataFrame([last(state)], columns=names)

    return rows.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(run, schema)
