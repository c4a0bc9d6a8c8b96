"""Read the source tables from a store that names its tables, columns and codes differently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from syncweave.sources.tables import SOURCE_TABLES, Sources, schema_of


@dataclass(frozen=True)
class SourceMapping:
    """For each of our tables the one to read, for each of its columns theirs, and their tag for contacts.

    A table that a job does not need may be left out; it then reads as empty.
    """

    tables: dict[str, str]
    columns: dict[str, dict[str, str]]
    entity_table: str


def read_mapped(read: Callable[[str], DataFrame], mapping: SourceMapping) -> Sources:
    """The source tables under our names and types; ``read`` opens one of the store's tables by name.

    Every table and column is looked up before any row is read.  Whatever is missing is named in
    one error.  Columns that the mapping does not name are ignored; flags may be numbers.
    """
    found, missing = {}, []
    for ours, theirs in mapping.tables.items():
        try:
            found[ours] = read(theirs)
            known = set(found[ours].columns)
        except AnalysisException:
            missing.append(f"table {theirs}")
            continue
        for column in schema_of(ours).fieldNames():
            name = mapping.columns.get(ours, {}).get(column)
            if name is None:
                missing.append(f"a column for {ours}.{column}")
            elif name not in known:
                missing.append(f"column {theirs}.{name}")
    if missing or not found:
        raise ValueError("the source lacks " + ", ".join(missing or ["every table"]))
    spark = next(iter(found.values())).sparkSession

    def table(ours: str) -> DataFrame:
        schema = schema_of(ours)
        if ours not in found:
            return spark.createDataFrame([], schema)
        names = mapping.columns[ours]
        return found[ours].select(*[F.col(f"`{names[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields])

    return Sources(*map(table, SOURCE_TABLES))
