"""Feed pages turned into entry rows as they land; bad pages go to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.operators.feed_tables import ENTRY_COLUMNS, entry_rows
from syncweave.sources.feeds import kind_of, shred
from syncweave.sources.tables import schema_of
from syncweave.streaming.common import landing_stream, read_batches, start, write_batch


def ingest_batch(pages: DataFrame, kind: str, entries_root: str, quarantine_root: str, batch_id: int) -> None:
    shredded = shred(pages.filter(kind_of(F.col("page_url")) == kind)).filter(F.col("kind") == kind)
    shredded = shredded.persist()
    good = shredded.filter(F.col("status") == "ok")
    write_batch(entry_rows(good).select(*ENTRY_COLUMNS), entries_root, batch_id)
    bad = shredded.filter(F.col("status") != "ok").select(
        "page_url", "fetched_at", "kind", F.col("status").alias("reason"),
        F.char_length("xml").cast("int").alias("xml_length"), "xml",
    )
    write_batch(bad, quarantine_root, batch_id)
    shredded.unpersist()


def run_feed_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, kind: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Drain landed pages of one kind through the stream; returns the entry rows written."""
    entries_root, quarantine_root = f"{sink}/entries", f"{sink}/quarantine"
    stream = landing_stream(spark, source, schema_of("feed_pages"), max_files_per_trigger)
    start(
        stream, lambda df, bid: ingest_batch(df, kind, entries_root, quarantine_root, bid), checkpoint
    ).awaitTermination()
    probe = entry_rows(shred(spark.createDataFrame([], schema_of("feed_pages")))).select(*ENTRY_COLUMNS)
    return read_batches(spark, entries_root, probe.schema)
