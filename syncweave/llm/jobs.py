"""Jobs over the text tables of one folder: ``documents``, ``pages``, ``embeddings``, ``labels``.

Each takes (spark, location), reads its whole table and returns one DataFrame.  Tokenizer
files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm import bpe, exact_copies, html_text, lines, mixing, near_copies, packing, passages, quality, shards, vectors, whitening
from syncweave.session import land, scratch_path

SHARDS = 24


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_text_job(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return html_text.main_text(read(spark, location, "pages"))


def near_copies_job(spark: SparkSession, location: str) -> DataFrame:
    """The near-copy group of every document over shingles of four words: doc_id, n_shingles, component_id, kept."""
    found = near_copies.near_copy_groups(read(spark, location, "documents"), width=4, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages that earlier documents hold: doc_id, text, removed (character ranges)."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def similar_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document without near-copies of earlier lines: doc_id, text, dropped (line numbers from 0)."""
    return lines.remove_similar_lines(read(spark, location, "documents").select("doc_id", "text"))


def packed_sequences_job(spark: SparkSession, location: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, location, "documents"), tokenizer("byte_bpe_50k.json"))


def exact_copies_job(spark: SparkSession, location: str) -> DataFrame:
    """The group of equal texts of every document: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_copies.exact_copies(read(spark, location, "documents"))


def nearest_vectors_job(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest rows of every embedding whose vec_id is divisible by 100."""
    return vectors.nearest(read(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def shards_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shard of 24 with near-equal bytes, and its place there.

    A record takes its text's UTF-8 bytes and eight more.  ``law`` names what holds between
    shards; ``grown_shard`` is NULL, since adding a shard edits the stored map by slot sizes.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    docs = read(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("checksum")
    )
    records = land(docs.withColumn("virtual_slot", shards.virtual_slot(F.col("doc_id"), F.col("checksum"))), "records")
    sizes = land(shards.slot_sizes(records), "slot-sizes")
    path = scratch_path(spark, "slot-map")
    shards.store_map(spark, path, 0, shards.plan_map({r.virtual_slot: r.bytes for r in sizes.collect()}, SHARDS))
    placed = shards.place(records, shards.load_map(spark, path, 0), sizes)
    return placed.select(
        "doc_id", "size", F.col("checksum").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def encoded_documents_job(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(read(spark, location, "documents"), tokenizer("word_bpe_49k.json"))


def clean_documents_job(spark: SparkSession, location: str) -> DataFrame:
    """The documents drawn as clean: doc_id, log_weight, score."""
    drawn = quality.select_documents(read(spark, location, "documents"), read(spark, location, "labels"))
    return drawn.drop("row")


def whitened_vectors_job(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding on the four leading components, whitened.

    ``deviation`` is NULL where the exact number, kept in ``exact_deviation``, exceeds 64 bits.
    """
    white = whitening.whiten(read(spark, location, "embeddings"), components=4)
    return white.withColumnRenamed("deviation", "exact_deviation").select(
        "vec_id", "component", "n", F.col("exact_deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error", "exact_deviation",
    )


def mixed_sources_job(spark: SparkSession, location: str) -> DataFrame:
    """The words to take from every document, with sources weighing 1, 2, 3 in turn and no document taken over three times."""
    return mixing.mix_sources(read(spark, location, "documents"), weights=(1, 2, 3), most=3)
