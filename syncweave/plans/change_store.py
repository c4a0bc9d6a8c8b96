"""Keyed tables stored as changes, for jobs that change few rows of large tables run after run.

A write appends the changed rows alone, deleted ones flagged ``gone``.  A read takes the newest
row of every key: the changes are merged first, then replace their rows in the base, which is
not shuffled while the changes are few.  Now and then a write folds everything into a new base.

Which folders make up each table is recorded with the run that wrote them, last.  A run that
stops before that leaves its folders unread, and the next one starts from the run before.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Parts = dict[str, list[str]]


@dataclass
class ChangeStore:
    """Tables under ``root`` (a shared, durable folder); ``schemas`` gives each one's columns, its key first."""

    spark: SparkSession
    root: str
    schemas: dict[str, str]
    #: Sets of changes from which on a write makes a new base.
    most_changes: int = 16
    parts: Parts = field(default_factory=dict)

    def _schema(self, table: str) -> StructType:
        return StructType.fromDDL(f"{self.schemas[table]}, gone BOOLEAN, written INT")

    def _write(self, rows: DataFrame, table: str, number: int) -> str:
        name = f"{table}/{number:06d}-{uuid.uuid4().hex[:8]}"
        flagged = rows if "gone" in rows.columns else rows.withColumn("gone", F.lit(False))
        columns = [f.name for f in self._schema(table).fields]
        flagged.withColumn("written", F.lit(number)).select(columns).write.parquet(os.path.join(self.root, name))
        return name

    def _stored(self, table: str, names: list[str]) -> DataFrame:
        schema = self._schema(table)
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.root, n) for n in names])

    def read(self, table: str) -> DataFrame:
        """The table as it is now."""
        schema = StructType.fromDDL(self.schemas[table])
        key, names = schema.fieldNames()[0], self.parts.get(table, [])
        base = self._stored(table, names[:1]).where("NOT gone").select(schema.fieldNames())
        if len(names) < 2:
            return base
        changes = self._stored(table, names[1:])
        newest = changes.groupBy(key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]), "written").alias("row"))
        newest = newest.select(key, "row.*")
        kept = base.join(newest.select(key), key, "left_anti")
        return kept.unionByName(newest.where("NOT gone").select(schema.fieldNames()))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table.  Returns them as stored."""
        self.parts = self.parts | {table: [self._write(rows, table, 0)]}
        return self._stored(table, self.parts[table])

    def change(self, table: str, rows: DataFrame) -> DataFrame:
        """Insert or replace ``rows`` by key, at most one row each; those with ``gone`` leave.  Returns them as stored."""
        names = self.parts.get(table)
        if not names:
            return self.replace(table, rows)
        name = self._write(rows, table, len(names))
        self.parts = self.parts | {table: [*names, name]}
        if len(names) >= self.most_changes:
            self.replace(table, self.read(table))
        return self._stored(table, [name])

    def record(self, run_no: int, **facts: str | int | None) -> None:
        """Make all writes since the last record current, with the facts of the run that made them."""
        row = [(run_no, json.dumps(facts), json.dumps(self.parts))]
        runs = self.spark.createDataFrame(row, "run_no INT, facts STRING, parts STRING")
        runs.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "runs"))

    def runs(self) -> list[tuple[int, dict]]:
        """Every recorded run's number and facts, in order; one small row each."""
        return [(r.run_no, json.loads(r.facts)) for r in self._runs().orderBy("run_no").collect()]

    def _runs(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "runs"))
        known = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)
        ddl = "run_no INT, facts STRING, parts STRING"
        return self.spark.read.schema(ddl).parquet(path.toString()) if known else self.spark.createDataFrame([], ddl)

    def resume(self) -> int | None:
        """Go back to the last recorded run and return its number; None if there is none."""
        last = self._runs().orderBy(F.desc("run_no")).first()
        self.parts = json.loads(last.parts) if last else {}
        return last.run_no if last else None
