"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landing_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """A stream over Parquet files landing in ``folder``, at most ``max_files_per_trigger`` per batch; None takes all."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_attempts(spark: SparkSession, root: str) -> list[str]:
    """The first completed attempt folder of every batch under ``root``, in batch order."""
    hroot, fs = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for batch in sorted(fs.listStatus(hroot), key=lambda st: st.getPath().getName()):
        if not batch.getPath().getName().startswith("batch="):
            continue
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(_fs(spark, a.getPath().toString() + "/_SUCCESS")[0])
        )
        if done:
            out.append(done[0])
    return out


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows once.

    A replayed batch whose earlier attempt completed is skipped (its rows are the same, since
    the offsets are); an attempt that did not complete is left alone and a new one written.
    Readers take one completed attempt per batch, so nothing is counted twice.
    """
    spark = df.sparkSession
    folder = batch_folder(root, batch_id)
    hfolder, fs = _fs(spark, folder)
    if fs.exists(hfolder):
        for attempt in fs.listStatus(hfolder):
            if fs.exists(_fs(spark, attempt.getPath().toString() + "/_SUCCESS")[0]):
                return
    df.write.mode("errorifexists").parquet(os.path.join(folder, f"attempt={uuid.uuid4().hex}"))


def start(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` drains what has landed, then stops."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """One completed attempt of every batch written under ``root``."""
    paths = finished_attempts(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())
