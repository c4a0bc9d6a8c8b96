"""Exact duplicates through an extendible-hash index kept as files on the shared folder.

A text's key is a 64-bit hash.  The directory holds, for each prefix of the key, the bucket
that owns it.  It starts with one bucket and doubles while a bucket holds more than
``capacity`` entries: only that bucket is split by one more bit, the others keep several
directory cells.  Tasks own runs of buckets, read their entries in key order, chain different
texts under one key by comparing bytes, and write the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.session import land

INDEX_DDL = "bucket INT, key BIGINT, link INT, digest STRING, keep_id BIGINT, group_size BIGINT"


def normalised(docs: DataFrame) -> DataFrame:
    """(doc_id, body, key, digest); runs of ASCII white space become one space, NULL counts as empty."""
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", body.alias("body")).select(
        "doc_id", "body", F.xxhash64("body").alias("key"), F.sha2(F.encode("body", "utf-8"), 256).alias("digest")
    )


def directory(cells: dict[int, int], capacity: int, max_depth: int) -> list[int]:
    """The bucket of each of the 2**max_depth finest cells, from entries per cell.

    A bucket is the span of cells that share its prefix.  Splitting ends when every bucket is
    within capacity or down to one cell.  Buckets are numbered in key order.
    """
    sums = [0]
    for cell in range(1 << max_depth):
        sums.append(sums[-1] + cells.get(cell, 0))
    out, bucket, open_ = [], 0, [(0, 1 << max_depth)]
    while open_:
        low, high = open_.pop()
        if sums[high] - sums[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            open_ += [(middle, high), (low, middle)]
        else:
            out += [bucket] * (high - low)
            bucket += 1
    return out


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One entry per different text of a batch, so that a text stored many times travels seldom."""
    for batch in batches:
        batch["doc_id"] = batch["doc_id"].astype("string").astype("Int64")
        seen = batch.groupby("body", sort=False, dropna=False)
        first = ~batch["body"].duplicated()
        out = batch[first].copy()
        out["keep_id"] = seen["doc_id"].min().astype("string").array
        out["copies"] = seen.size().to_numpy()
        yield out[["key", "digest", "body", "keep_id", "copies"]]


def _own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chain the texts of each key and add up their copies; rows come in key order."""
    key, chain = None, []

    def done() -> list[tuple]:
        return [(bucket, k, link, digest, low, n) for link, (bucket, k, digest, _, low, n) in enumerate(chain)]

    columns = ["bucket", "key", "link", "digest", "keep_id", "group_size"]
    for batch in batches:
        out = []
        for bucket, k, digest, body, low, n in batch[["bucket", "key", "digest", "body", "keep_id", "copies"]].itertuples(index=False):
            if k != key:
                out += done()
                key, chain = k, []
            low = None if pd.isna(low) else int(low)
            for entry in chain:
                if entry[3] == body:
                    entry[4] = low if entry[4] is None else entry[4] if low is None else min(entry[4], low)
                    entry[5] += n
                    break
            else:
                chain.append([bucket, k, digest, body, low, n])
        yield pd.DataFrame(out, columns=columns, dtype=object).astype({"keep_id": "Int64"})
    yield pd.DataFrame(done(), columns=columns, dtype=object).astype({"keep_id": "Int64"})


def build_index(texts: DataFrame, keys: DataFrame, capacity: int = 50_000) -> DataFrame:
    """The index of ``normalised`` texts, read back from the shared folder; one row per different text.

    ``keys`` holds at least the ``key`` column of the same rows.
    """
    # Cells hold half a bucket on average, and keys spread evenly.
    depth = max(1, (2 * keys.count() // capacity).bit_length())
    cell = F.shiftrightunsigned("key", 64 - depth).cast("int")
    counted = keys.groupBy("key").agg(F.lit(1).alias("n")).groupBy(cell.alias("cell")).agg(F.sum("n").alias("n"))
    cells = {r.cell: r.n for r in counted.collect()}
    spark = texts.sparkSession
    table = spark.createDataFrame(list(enumerate(directory(cells, capacity, depth))), "cell INT, bucket INT")
    # Ids pass as text: pandas turns whole numbers with a NULL among them into floats, which would round large ids.
    sent = texts.withColumn("doc_id", F.col("doc_id").cast("string"))
    entries = sent.mapInPandas(_combine, "key BIGINT, digest STRING, body STRING, keep_id STRING, copies BIGINT")
    placed = entries.withColumn("cell", cell).join(F.broadcast(table), "cell").drop("cell")
    owned = placed.repartition("bucket").sortWithinPartitions("bucket", "key")
    return land(owned.mapInPandas(_own, INDEX_DDL), "text-index")


def exact_copies(docs: DataFrame, capacity: int = 50_000) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` (doc_id, text).

    Texts are equal when identical after ``normalised``.  ``keep_id`` is the smallest doc_id
    of the group.  Rows that share both id and text are all marked kept.  A NULL doc_id is
    never kept unless the whole group has none.
    """
    texts = normalised(docs)
    keys = land(texts.select("doc_id", "key", "digest"), "text-keys")
    index = build_index(texts, keys, capacity).select("key", "digest", "keep_id", "group_size")
    return keys.join(index, ["key", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
