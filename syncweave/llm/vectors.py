"""Nearest neighbours through randomly rotated one-bit codes.

A vector's offset from the mean is rotated at random and kept as one sign bit per dimension,
its length, and how well the signs fit it.  From these the inner product with a query is
estimated, with an error bound that holds with high probability.  Only vectors whose smallest
possible distance is within the k-th largest possible one are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.llm.groups import groups_of
from syncweave.session import land

#: Vectors and queries that meet in one task.
PART, QUERIES = 4096, 2048
#: Width of the error bound in standard deviations of the estimate.
BOUND = 4.0
INDEX_DDL = "vec_id BIGINT, embedding ARRAY<DOUBLE>, code BINARY, radius DOUBLE, fit DOUBLE"


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without rows that are NULL, zero, not finite, or of another length than most."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = v.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = v.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return v.where(F.size("embedding") == (usual.dims if usual else 0))


def mean_vector(vectors: DataFrame) -> np.ndarray:
    """The mean over all rows; tasks send one partial sum each."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = 0.0, 0
        for batch in batches:
            if len(batch):
                total, n = total + np.stack(batch["embedding"]).sum(axis=0), n + len(batch)
        if n:
            yield pd.DataFrame({"at": np.arange(len(total)), "total": total, "n": n})

    parts = vectors.select("embedding").mapInPandas(add, "at INT, total DOUBLE, n BIGINT")
    rows = parts.groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("at").collect()
    return np.array([r["mean"] for r in rows])


def encode(offsets: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length and fit (inner product of the unit offset with its code) of each row."""
    radius = np.linalg.norm(offsets, axis=1)
    turned = offsets @ turn / np.where(radius > 0, radius, 1)[:, None]
    fit = np.abs(turned).sum(axis=1) / np.sqrt(offsets.shape[1])
    return np.packbits(turned > 0, axis=1), radius, np.where(fit > 0, fit, 1)


def build_index(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    """Add the code and its correction numbers to every vector."""
    turn = rotation(len(mean))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bits, radius, fit = encode(np.stack(batch["embedding"]) - mean, turn)
                yield batch.assign(code=[b.tobytes() for b in bits], radius=radius, fit=fit)

    return vectors.mapInPandas(run, INDEX_DDL)


def search_part(index: pd.DataFrame, queries: pd.DataFrame, mean: np.ndarray, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of one part of the index for each query; codes decide which vectors are measured."""
    dims = len(mean)
    ids, stored = index["vec_id"].to_numpy(), np.stack(index["embedding"])
    packed = np.frombuffer(b"".join(index["code"]), dtype=np.uint8).reshape(len(index), -1)
    signs = np.unpackbits(packed, axis=1, count=dims).astype(np.float32) * 2 - 1
    radius, fit = index["radius"].to_numpy(), index["fit"].to_numpy()
    slack = BOUND * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(dims - 1, 1))
    out = []
    for query_id, q in zip(queries["vec_id"].to_numpy(), queries["embedding"]):
        offset = q - mean
        far = np.linalg.norm(offset)
        aligned = signs @ (offset @ turn / (far or 1)).astype(np.float32) / np.sqrt(dims) / fit
        middle, error = far**2 + radius**2 - 2 * far * radius * aligned, 2 * far * radius * slack + 1e-6 * (far**2 + radius**2)
        others = ids != query_id
        highest = (middle + error)[others]
        if not len(highest):
            continue
        limit = np.partition(highest, k - 1)[k - 1] if len(highest) > k else np.inf
        at = np.flatnonzero(others & (middle - error <= limit))
        score = np.sqrt(((stored[at] - q) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], score))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of every row that ``is_query`` picks.

    Distance is Euclidean in double precision on the original vectors; ties go to the smaller
    vec_id.  Queries meet the index block by block, so memory stays the same at any size.
    An empty table gives an empty result.
    """
    good = land(usable(vectors), "vectors")
    mean = mean_vector(good)
    turn = rotation(len(mean)) if len(mean) else None
    index = land(build_index(good, mean), "codes")
    n, asked = index.count(), index.where(is_query).count()
    parts, blocks = max(1, -(-n // PART)), max(1, -(-asked // QUERIES))
    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = index.withColumns({"part": part.cast("int"), "side": F.lit(1)}).withColumn("block", every(blocks))
    queries = index.where(is_query).withColumns({"block": block.cast("int"), "side": F.lit(0)}).withColumn("part", every(parts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, ["part", "block"]):
            wanted, held = rows[rows["side"] == 0], rows[rows["side"] == 1]
            if len(wanted) and len(held):
                yield search_part(held, wanted, mean, turn, k)

    tasks = stored.unionByName(queries).repartition("part", "block").sortWithinPartitions("part", "block")
    found = tasks.mapInPandas(run, "query_id BIGINT, vec_id BIGINT, score DOUBLE").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
