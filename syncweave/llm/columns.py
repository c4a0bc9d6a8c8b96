"""Columns that must pass an operator unharmed, whatever their names and gaps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def free_name(docs: DataFrame, name: str, *others: str) -> str:
    """A column name that is neither in ``docs`` nor among ``others``, whatever the case."""
    taken = {c.lower() for c in [*docs.columns, *others]}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(
    rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, key: str = "doc_id"
) -> DataFrame:
    """``mapInPandas`` for rows whose BIGINT column ``key`` may hold NULL and only passes through ``run``.

    The key travels as text: pandas turns whole numbers with a gap among them into floats, which
    would round large ids.
    """
    fields = [StructField(f.name, StringType() if f.name == key else f.dataType) for f in StructType.fromDDL(schema)]
    out = rows.withColumn(key, F.col(key).cast("string")).mapInPandas(run, StructType(fields))
    return out.withColumn(key, F.col(key).cast("bigint"))
