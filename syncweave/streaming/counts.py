"""Streaming counts: daily change counts per entity table, and the run status from receipts.

Both keep their state in Spark's state store through a native streaming aggregation in
update mode, and append each micro-batch's updated groups under the batch id.  Counts only
grow, so the current value of a group is the largest one written for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncweave.sources.tables import schema_of
from syncweave.streaming.common import landing_stream, read_batches, start, write_batch

TRIPLE_DDL = "day DATE, entity_table STRING, entity_id BIGINT, n BIGINT"
PAIR_DDL = "run_id BIGINT, queue_id BIGINT, ok BOOLEAN, last_done TIMESTAMP_NTZ"
STATUS_DDL = "runs BIGINT, processed_total BIGINT, failed_total BIGINT, last_sync TIMESTAMP_NTZ"


def change_count_stream(log_stream: DataFrame) -> DataFrame:
    """Rows per (day, entity table, entity) so far; the state keeps every day, late rows included."""
    return (
        log_stream.select(F.to_date("modified_date").alias("day"), "entity_table", "entity_id")
        .groupBy("day", "entity_table", "entity_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def change_counts_from(triples: DataFrame) -> DataFrame:
    current = triples.groupBy("day", "entity_table", "entity_id").agg(F.max("n").alias("n"))
    return current.groupBy("day", "entity_table").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("distinct_entities")
    )


def run_change_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Drain the landed change log through the stream and return the daily counts."""
    stream = landing_stream(spark, source, schema_of("change_log"), max_files_per_trigger)
    q = start(change_count_stream(stream), lambda df, bid: write_batch(df, sink, bid), checkpoint, "update")
    q.awaitTermination()
    return change_counts_from(read_batches(spark, sink, StructType.fromDDL(TRIPLE_DDL)))


def pair_stream(receipts_stream: DataFrame) -> DataFrame:
    """Per (run, queue row): whether any receipt succeeded, and the latest delivery time."""
    return receipts_stream.groupBy("run_id", "queue_id").agg(
        F.bool_or("ok").alias("ok"), F.max("done_at").alias("last_done")
    )


def status_from(pairs: DataFrame) -> DataFrame:
    current = pairs.groupBy("run_id", "queue_id").agg(F.bool_or("ok").alias("ok"), F.max("last_done").alias("t"))
    return current.agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("ok")).alias("processed_total"),
        F.count_if(~F.col("ok")).alias("failed_total"),
        F.max("t").alias("last_sync"),
    )


def run_status(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Drain landed receipts through the stream, refreshing the status row after every micro-batch."""
    pairs_root = f"{sink}/pairs"
    status_root = f"{sink}/status"
    schema = StructType.fromDDL(PAIR_DDL)

    def process(df: DataFrame, batch_id: int) -> None:
        write_batch(df, pairs_root, batch_id)
        write_batch(status_from(read_batches(spark, pairs_root, schema)), status_root, batch_id)

    stream = landing_stream(spark, source, schema_of("sync_receipts"), max_files_per_trigger)
    start(pair_stream(stream), process, checkpoint, "update").awaitTermination()
    return status_from(read_batches(spark, pairs_root, schema))
