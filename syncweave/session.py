"""Session helpers: a local session for tests and tools, and the shared scratch location.

Jobs that must cut lineage or land intermediate tables write under the folder named by
``spark.checkpoint.dir`` on the session, which a cluster points at shared storage.  Only a
local session built here sets that folder itself, and only when it is unset.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark deletes a query's shuffle files when it ends, not when its plan is collected as garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Sizes up to which Spark copies one side of a join to every executor, as planned and as found while it runs.
BROADCAST_CONFS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


def local_session(cores: int = 8, app: str = "syncweave", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .config(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="syncweave-ckpt-"))
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, as the URI it was set with.

    Only a local master may go without one: it gets a fresh temporary folder.  Elsewhere
    executors could not read each other's files there, so the job stops with a message.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
        if not current:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
            current = tempfile.mkdtemp(prefix="syncweave-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's checkpoint location for one job's tables."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared scratch folder and return the stored rows.

    Later reads start from the files, so a lost executor costs a re-read and not the work
    above, and an expensive plan used twice runs once.  What the plan shuffled is deleted as
    soon as the rows are stored.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Joins that run inside shuffle both sides, so that no table passes the driver.

    For steps that repeat: each broadcast is small, but every repetition collects it again.
    """
    before = {name: spark.conf.get(name, None) for name in BROADCAST_CONFS}
    for name in BROADCAST_CONFS:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    ``DataFrame.checkpoint`` runs its plan once to count and once to write unless the plan
    is cached, so the rows are cached for the duration of the write and released after.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
