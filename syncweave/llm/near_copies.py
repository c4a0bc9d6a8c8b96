"""Near-copy groups of documents through an inverted join of MinHash coordinates.

A signature keeps, for each of 40 hash functions, the smallest value over the text's
shingles; two texts agree in a coordinate as often as their sets overlap.  Every
(coordinate, value) pair that two different sets share gets a posting list.  A pair of texts
that agrees in at least ``least`` coordinates must meet in the rarest of them, so each text
is only posted under its rarest shared pairs (the prefix) and a text with fewer than
``least`` shared pairs is skipped.  Texts that meet form candidate clusters.  Inside a
cluster, agreeing coordinates are counted and pairs above the threshold are confirmed on the
full shingle sets, passing over pairs that are connected already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.operators.components import connected_components
from syncweave.llm.columns import map_rows
from syncweave.llm.groups import groups_of
from syncweave.llm.shingles import mix, shingle_set
from syncweave.session import land

COORDINATES = 40
#: Texts whose sets overlap by 0.8 agree in 32 of 40 coordinates on average and in fewer than 20
#: about once in 150,000 pairs.
LEAST = 20
#: Shingles that one task holds of one side of a comparison (8 bytes each).
BLOCK = 2_000_000

_seeds = np.random.default_rng(20).integers(1, 2**63, size=(2, COORDINATES), dtype=np.uint64)
_MULTIPLY, _ADD = _seeds[0] | np.uint64(1), _seeds[1]
_COORDINATE = np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at : at + 4096, None] * _MULTIPLY + _ADD).min(axis=0))
    return low


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, content, tokens): set size, digest of the set, a 64-bit hash of each (coordinate, value) pair."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, digests, tokens = [], [], []
            for text in batch["text"]:
                s = shingle_set(text, width)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                tokens.append(mix(signature(s) ^ _COORDINATE).view(np.int64) if len(s) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "content": digests, "tokens": tokens})

    return map_rows(
        docs.select("doc_id", "text"), sign, "doc_id BIGINT, n_shingles BIGINT, content BINARY, tokens ARRAY<BIGINT>"
    )


def prefix_postings(sets: DataFrame, least: int) -> DataFrame:
    """(token, doc_id): each document under its rarest shared tokens, enough for any partner to be met."""
    posted = sets.select("doc_id", F.explode("tokens").alias("token"))
    shared = posted.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    own = posted.join(shared, "token").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("own"))
    keep = F.slice("own", F.lit(1), F.size("own") - least + 1)
    return own.where(F.size("own") >= least).select("doc_id", F.explode(keep).alias("t")).select("doc_id", "t.token")


class _Side:
    """Documents of one block: ids, labels, signatures and shingle sets laid end to end."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["doc_id"].to_numpy()
        self.labels = rows["label"].to_numpy().copy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.flat = np.concatenate(sets)
        self.signs = np.stack([signature(s) for s in sets])

    def shingles(self, i: int) -> np.ndarray:
        return self.flat[self.starts[i] : self.starts[i] + self.sizes[i]]


def confirmed_links(left: _Side, right: _Side, least: int, percent: int) -> list[tuple[int, int]]:
    """Links between the sides that connect documents not yet connected.

    A pair already joined through other links is passed over, which leaves the components as
    they are.
    """
    links = []
    for i in range(len(left.ids)):
        open_ = right.labels != left.labels[i]
        small, large = np.minimum(right.sizes, left.sizes[i]), np.maximum(right.sizes, left.sizes[i])
        open_ &= 100 * small >= percent * large
        at = np.flatnonzero(open_)
        at = at[(right.signs[at] == left.signs[i]).sum(axis=1) >= least]
        if not len(at):
            continue
        own = left.shingles(i)
        if len(at) * 8 < len(right.ids):
            common = np.array([np.isin(right.shingles(j), own, assume_unique=True).sum() for j in at])
        else:
            found = np.minimum(np.searchsorted(own, right.flat), len(own) - 1)
            common = np.add.reduceat((own[found] == right.flat).astype(np.int64), right.starts)[at]
        union = left.sizes[i] + right.sizes[at] - common
        for j in at[100 * common >= percent * union]:
            old, new = right.labels[j], left.labels[i]
            if old != new:
                links.append((int(left.ids[i]), int(right.ids[j])))
                for side in {id(left): left, id(right): right}.values():
                    side.labels[side.labels == old] = new
    return links


def _compare(tasks: DataFrame, keys: list[str], least: int, percent: int) -> DataFrame:
    """Run ``confirmed_links`` for every task; ``side`` 0 is compared with side 1, or with itself if there is none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, keys):
            one, two = rows[rows["side"] == 0], rows[rows["side"] == 1]
            if len(one) and (len(two) or len(one) > 1):
                left = _Side(one)
                found = confirmed_links(left, _Side(two) if len(two) else left, least, percent)
                if found:
                    yield pd.DataFrame(found, columns=["a", "b"])

    columns = [*keys, "side", "doc_id", "label", "shingles"]
    dealt = tasks.select(*columns).repartition(*keys).sortWithinPartitions(*keys, "side")
    return dealt.mapInPandas(run, "a BIGINT, b BIGINT")


def near_copy_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, least: int = LEAST, block: int = BLOCK
) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Two documents are linked when 100 * |A & B| >= percent * |A | B| over their sets of
    ``width``-word shingles; ``component_id`` is the smallest doc_id reachable over links.
    Documents without words (NULL, empty or blank text) are linked with nothing.  Rows with
    a NULL doc_id come back with a NULL component.  Equal sets count once in all joins, so a
    text stored many times adds no pairs.
    """
    signed = land(signatures(docs, width), "signatures")
    named = signed.where("content IS NOT NULL AND doc_id IS NOT NULL")
    # Stored, so that joins on the content read both sides from a shuffle and a text with many copies is split.
    heads = land(named.groupBy("content").agg(F.min("doc_id").alias("head")), "heads")
    sets = named.join(heads.select(F.col("head").alias("doc_id"), "content"), ["doc_id", "content"]).dropDuplicates(["content"])
    posts = land(prefix_postings(sets, least), "postings")
    first = posts.groupBy("token").agg(F.min("doc_id").alias("first"))
    clusters = land(connected_components(posts.join(first, "token"), "doc_id", "first"), "clusters")

    weight = clusters.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id").groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks")
    )
    placed = clusters.join(weight, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(t, width).tobytes() for t in batch["text"]]
            yield batch.drop(columns="text")

    members = land(
        docs.select("doc_id", "text").join(placed, "doc_id").mapInPandas(
            hashed, "doc_id BIGINT, cluster BIGINT, blocks INT, block INT, shingles BINARY"
        ).dropDuplicates(["doc_id", "shingles"]),
        "members",
    )
    inner = _compare(members.withColumns({"side": F.lit(0), "label": F.col("doc_id")}), ["cluster", "block"], least, percent)
    links = land(inner, "links")
    wide = members.where("blocks > 1")
    if not wide.isEmpty():
        links = links.union(land(_across_blocks(wide, links, least, percent), "links"))

    same = named.join(heads, "content").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    found = connected_components(links.union(same), "a", "b")
    out = signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _across_blocks(wide: DataFrame, links: DataFrame, least: int, percent: int) -> DataFrame:
    """Links between blocks of clusters too large for one task.

    After the blocks' own links most of a cluster hangs together.  Only documents outside its
    largest component can still connect anything, so each of those is compared with every
    block, and the connected bulk is never compared with itself.
    """
    known = connected_components(links, "a", "b").withColumnRenamed("id", "doc_id")
    labelled = land(
        wide.join(known, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id")).drop("component"), "labelled"
    )
    sizes = labelled.groupBy("cluster", "label").count()
    main = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    rest = labelled.join(main, "cluster").where("label != main").drop("main")
    active = rest.select("cluster", F.col("block").alias("from")).distinct()
    ones = rest.withColumns({"from": F.col("block"), "to": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "side": F.lit(0)})
    others = labelled.join(active, "cluster").withColumns({"to": F.col("block"), "side": F.lit(1)})
    columns = ["cluster", "from", "to", "side", "doc_id", "label", "shingles"]
    return _compare(ones.select(*columns).union(others.select(*columns)), ["cluster", "from", "to"], least, percent)
