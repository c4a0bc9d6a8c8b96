"""Deal documents into shards of near-equal bytes through a fixed set of virtual slots.

Every record hashes into one of ``SLOTS`` slots for good.  A slot map says which shard holds
a slot.  The map is planned from bytes per slot, stored under a new version, and edited when
shards are added or drift apart, so that few slots, and with them few records, move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_DDL = "version INT, virtual_slot INT, shard INT"


def virtual_slot(doc_id: Column, checksum: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; the checksum spreads rows that share an id."""
    return F.pmod(F.xxhash64(doc_id, checksum), F.lit(slots)).cast("int")


def plan_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A shard for every slot: the largest slot left goes to the shard with the fewest bytes."""
    heap = [(0, s) for s in range(shards)]
    out = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (size + slot_bytes.get(slot, 0), shard))
    return out


def rebalance(current: list[int], slot_bytes: dict[int, int], shards: int, slack: float = 0.01) -> list[int]:
    """Edit a map for new slot sizes or more shards, moving slots only off shards above the mean.

    Each move takes the largest slot that fits between the fullest and the emptiest shard;
    it ends when no shard is more than ``slack`` above the mean or no move narrows the gap.
    """
    out, totals = list(current), [0] * shards
    for slot, shard in enumerate(out):
        totals[shard] += slot_bytes.get(slot, 0)
    mean = sum(totals) / shards
    while True:
        full, empty = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[empty]
        fits = [s for s, shard in enumerate(out) if shard == full and 0 < slot_bytes.get(s, 0) < gap]
        if totals[full] <= mean * (1 + slack) or not fits:
            return out
        slot = min(fits, key=lambda s: (abs(gap / 2 - slot_bytes[s]), s))
        out[slot] = empty
        totals[full] -= slot_bytes[slot]
        totals[empty] += slot_bytes[slot]


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Write one version of the map; versions that exist are never overwritten."""
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_DDL).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(virtual_slot, shard) of one version; as many rows as there are slots."""
    return spark.read.schema(MAP_DDL).parquet(f"{path}/version={version}").select("virtual_slot", "shard")


def slot_sizes(records: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, n): one row per slot in use, at most ``SLOTS``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))


def place(records: DataFrame, shard_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place``, the record's gapless number in its shard.

    Records are numbered inside their virtual slot and shifted by the slots before it in the
    shard, so no task handles more than one slot's records at a time.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = shard_map.join(sizes, "virtual_slot").withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "checksum", "size")
    numbered = records.withColumn("nth", F.row_number().over(inside) - 1)
    return numbered.join(F.broadcast(starts.select("virtual_slot", "shard", "start")), "virtual_slot").select(
        *records.columns, "shard", (F.col("start") + F.col("nth")).cast("long").alias("place")
    )
