"""Tiles from ranges equal Spark's own ntile over whole groups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from workmetrics.operators.ranking import ranged_tiles


@pytest.mark.parametrize("ranges", [1, 7])
def test_ranged_tiles_equal_ntile(spark, ranges):
    # Groups of 1, 2, 3, 5 and about 500 rows and one without a name; most values are equal or NULL.
    group = F.when(F.col("id") < 1, "one").when(F.col("id") < 3, "two").when(F.col("id") < 6, "three").when(F.col("id") < 11, "five").when(F.col("id") % 2 == 0, "many")
    rows = spark.range(1000).select("id", group.alias("g"), F.when(F.col("id") % 3 > 0, F.col("id") % 10).alias("v"))
    order = [F.col("v").asc_nulls_last(), F.col("id").desc()]
    got = ranged_tiles(rows, ["g"], order, 4, "tile", ranges)
    want = rows.withColumn("tile", F.ntile(4).over(Window.partitionBy("g").orderBy(*order)))
    assert got.columns == ["id", "g", "v", "tile"]
    assert sorted((r.id, r.tile) for r in got.collect()) == sorted((r.id, r.tile) for r in want.collect())


def test_ranged_tiles_of_no_rows(spark):
    assert ranged_tiles(spark.createDataFrame([], "g STRING, v INT"), ["g"], [F.col("v").asc()], 4, "tile").count() == 0
