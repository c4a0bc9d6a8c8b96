"""The prefix trie of a set of conversations, to see what serving or training could share.

Identical conversations collapse into one weighted sequence first, so a conversation that was
logged a million times costs as much as one.  Only the sequences that are left lay out their
prefixes.  A sequence that is a proper prefix of another is no leaf, which an anti-join finds;
all else is sums of weights over equal prefixes.

A prefix is known by sums of 32-bit hashes, one per turn and place, so that long
conversations can be summed in pieces.  Four such sums make 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.session import land

WORD = r"[^\x20\x09-\x0D]+"
#: Turn numbers, and places, that one task sums in a row.
SPAN_BITS = 12
#: Conversation ids in one piece of a list of ends.
END_BITS = 16
#: Parts into which the sequences through one node are split.
PARTS = 1024
SUMS = ("p0", "p1", "p2", "p3")
ROOT = "root"


def running_sums(rows: DataFrame, order: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Replace ``columns`` by their running sums over each conversation in the order of ``order``.

    The first column of ``order`` is an integer, NULL first.  Its values are cut into spans that
    are summed apart and shifted by the spans before, so a very long conversation is split.
    """
    first = F.col(order[0])
    rows = rows.withColumn("span", F.struct(first.isNotNull().alias("known"), F.shiftright(F.coalesce(first, F.lit(0)), SPAN_BITS).alias("at")))
    inside = Window.partitionBy("conv_id", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("conv_id", "span").agg(*[F.sum(c).alias(f"{c}_span") for c in columns])
    spans = spans.select("conv_id", "span", *[F.coalesce(F.sum(f"{c}_span").over(before), F.lit(0)).alias(f"{c}_before") for c in columns])
    summed = rows.withColumns({c: F.sum(c).over(inside) for c in columns}).join(spans, ["conv_id", "span"])
    return summed.withColumns({c: F.col(c) + F.col(f"{c}_before") for c in columns}).select(*rows.drop("span").columns)


def numbered(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``place``, a turn's number in its conversation from 1, by turn (NULL first) and then ``ties``."""
    return running_sums(turns.withColumn("place", F.lit(1).cast("long")), ["turn", *ties], ("place",))


def prefix_key(sums: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", *sums))


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, words, total): each turn's prefix, its own words and those up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    token = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    short = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", token.alias("token"), words.alias("words"))
    placed = land(numbered(land(short, "turns"), "token"), "placed-turns").withColumn("total", F.col("words"))
    parts = {p: F.shiftrightunsigned(F.xxhash64("place", F.lit(i), "token"), 32) for i, p in enumerate(SUMS)}
    summed = running_sums(placed.withColumns(parts), ["place"], (*SUMS, "total"))
    return summed.select("conv_id", F.col("place").alias("depth"), prefix_key([F.col(p) for p in SUMS]).alias("node"), "words", "total")


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of all conversation ids that end at a node, joined by commas.

    Ids are joined in pieces of bounded length, which then pass through one running digest.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", END_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"], batch["ids"]):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInPandas(run, "node STRING, ends_sha256 STRING")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different sequence of first turns, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name more, which
    have no turns.  Returns conv_id (the smallest that starts so), depth, parent_conv_id (the
    parent's conv_id), n_convs, n_children, n_leaves (below it or itself), saved_tokens (words that
    are spared below it or in it if every prefix is kept once) and ends_sha256 (digest of the ids
    of conversations that end there).

    A NULL role or text counts as empty.  Repeated rows are turns of their own; turns with the
    same number follow in the order of their digests.  Rows without conv_id are left out.  An
    empty table gives no rows.
    """
    laid = land(prefixes(turns), "prefixes")
    everyone = laid.select("conv_id") if conversations is None else laid.select("conv_id").union(conversations.select("conv_id"))
    last = laid.groupBy("conv_id").agg(F.max_by(F.struct("depth", "node", "total"), "depth").alias("last"))
    whole = everyone.where(F.col("conv_id").isNotNull()).distinct().join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", F.lit(ROOT)).alias("node"),
        F.coalesce("last.depth", F.lit(0)).alias("length"), F.coalesce("last.total", F.lit(0)).alias("all_words"),
    )
    whole = land(whole, "whole-conversations")
    sequences = land(whole.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
        F.first("length").alias("length"), F.first("all_words").alias("all_words"),
    ), "sequences")

    kept = sequences.select("conv_id", "weight", "length", "all_words")
    tops = kept.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("total"))
    paths = land(laid.unionByName(tops).join(kept, "conv_id"), "paths")
    inner = paths.where("depth < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A node belongs to the smallest sequence through it, so that its words and its place as a child count once.
    # Common nodes are split into parts by sequence.
    paths = paths.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)))
    first = paths.groupBy("node", "part").agg(F.min("conv_id").alias("first"))
    first = first.withColumn("first", F.min("first").over(Window.partitionBy("node")))
    owned = land(paths.join(first, ["node", "part"]).withColumn("own", F.col("first") == F.col("conv_id")), "owned-paths")
    own_words = owned.where("own").groupBy("conv_id").agg(F.sum("words").alias("own_words"))
    above = owned.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_conv_id"))
    below = owned.select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("own").cast("long").alias("child"))
    steps = owned.join(above, ["conv_id", "depth"], "left").join(below, ["conv_id", "depth"], "left")
    steps = steps.join(own_words, "conv_id", "left").join(leaves, "conv_id", "left")
    rest = F.col("all_words") - F.col("total") + F.col("words")
    nodes = steps.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("child"), F.lit(0)).alias("n_children"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * rest - F.least(rest, F.coalesce("own_words", F.lit(0)))).alias("saved_tokens"),
    )
    return nodes.join(end_digests(whole), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
