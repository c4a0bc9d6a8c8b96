"""The skew-safe sequence helpers equal plain windows, for any range width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from syncweave.operators.sequence import with_last_before, with_previous


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(3)
    data = []
    for q in rnd.sample(range(1, 5000), 600):
        # contact 0 is hot: about a third of all rows
        c = 0 if rnd.random() < 0.33 else rnd.randint(1, 30)
        v = rnd.choice([None, None, "a", "b", "c"])
        data.append((q, c, v))
    return spark.createDataFrame(data, "q BIGINT, c BIGINT, v STRING")


@pytest.mark.parametrize("bits", [0, 3, 6, 20])
def test_with_previous_equals_lag(spark, rows, bits):
    w = Window.partitionBy("c").orderBy("q")
    want = rows.select("q", F.lag("v").over(w).alias("p"), F.lag("q").over(w).isNotNull().alias("h"))
    got = with_previous(rows, "c", "q", ["v"], bits).select("q", F.col("prev_v").alias("p"), F.col("has_prev").alias("h"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("bits", [0, 3, 6, 20])
def test_with_last_before_equals_running_last(spark, rows, bits):
    w = Window.partitionBy("c").orderBy("q").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("q", F.last("v", ignorenulls=True).over(w).alias("l"))
    got = with_last_before(rows, "c", "q", "v", bits).select("q", F.col("last_v").alias("l"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
