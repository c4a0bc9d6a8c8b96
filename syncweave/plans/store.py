"""A versioned table store for the sync pipeline: queue, sync state, directory, receipts and runs.

Plain Parquet has no ``MERGE``, so every write lands under a new version folder and the
``runs`` table, appended last, says which versions are current.  A reader never sees a
half-written version, and a writer never overwrites a path that a reader may be using.
One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUNS_DDL = (
    "run_id BIGINT, watermark TIMESTAMP_NTZ, captured BIGINT, processed BIGINT, queue_version BIGINT, "
    "state_version BIGINT, directory_version BIGINT, receipts_version BIGINT, finished_at TIMESTAMP_NTZ"
)


def runs_schema() -> StructType:
    return StructType.fromDDL(RUNS_DDL)


def advance_watermark(
    current: dt.datetime | None, as_of: dt.datetime | None, captured: bool
) -> dt.datetime | None:
    """The next watermark: ``as_of`` when capture ran (even if it found nothing), else unchanged.

    Capture takes ``(watermark, as_of]``, so storing ``as_of`` loses nothing logged during
    the run and repeats nothing already taken.
    """
    return as_of if captured else current


@dataclass
class SyncStore:
    """Tables of one sync target under ``root`` (a shared, durable folder)."""

    spark: SparkSession
    root: str

    def path(self, table: str, version: int) -> str:
        return os.path.join(self.root, table, f"v={version:012d}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def runs(self) -> DataFrame:
        p = os.path.join(self.root, "runs")
        if not self._exists(p):
            return self.spark.createDataFrame([], runs_schema())
        return self.spark.read.schema(runs_schema()).parquet(p)

    def last_run(self):
        """The latest recorded run as a Row, or None (one row reaches the driver)."""
        return self.runs().orderBy(F.desc("run_id")).limit(1).first()

    def write(self, df: DataFrame, table: str, version: int) -> DataFrame:
        """Write a new version of a table and return it read back from storage (lineage cut)."""
        p = self.path(table, version)
        df.write.mode("errorifexists").parquet(p)
        return self.spark.read.schema(df.schema).parquet(p)

    def versions(self, table: str) -> list[int]:
        """Version numbers present on storage for a table, recorded in a run or not."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, table))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                found.append(int(name[2:]))
        return sorted(found)

    def write_next(self, df: DataFrame, table: str) -> tuple[DataFrame, int]:
        """Write under the next unused version number and return the data read back and the number.

        A run that stopped half-way may have left versions that no run recorded; they are
        skipped, never overwritten, and readers never see them since they follow ``runs``.
        """
        present = self.versions(table)
        version = present[-1] + 1 if present else 0
        return self.write(df, table, version), version

    def read(self, table: str, version: int, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table, version))

    def has(self, table: str, version: int) -> bool:
        return self._exists(self.path(table, version))

    def record_run(
        self,
        run_id: int,
        watermark: dt.datetime | None,
        captured: int,
        processed: int,
        queue_version: int,
        state_version: int,
        directory_version: int,
        receipts_version: int | None = None,
    ) -> None:
        """Append the run's row last: until it lands, the previous versions stay current."""
        row = [
            (
                run_id,
                watermark,
                captured,
                processed,
                queue_version,
                state_version,
                directory_version,
                receipts_version,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0),
            )
        ]
        self.spark.createDataFrame(row, runs_schema()).coalesce(1).write.mode("append").parquet(
            os.path.join(self.root, "runs")
        )

    def record_runs(
        self,
        runs: DataFrame,
        watermark: dt.datetime | None,
        queue_version: int,
        state_version: int,
        directory_version: int,
        receipts_version: int,
    ) -> None:
        """Append a row for each of ``runs`` (run_id, processed), which were delivered together."""
        versions = (queue_version, state_version, directory_version, receipts_version)
        names = ("queue_version", "state_version", "directory_version", "receipts_version")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        facts = {n: F.lit(v) for n, v in zip(names, versions)} | {"watermark": F.lit(watermark), "captured": F.lit(0), "finished_at": F.lit(now)}
        rows = runs.withColumns(facts)
        rows.select([F.col(f.name).cast(f.dataType) for f in runs_schema()]).write.mode("append").parquet(os.path.join(self.root, "runs"))
