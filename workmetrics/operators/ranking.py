"""Ranks within large groups, without one task that sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics.sources.sinks import materialize


def tile(place: Column, rows: Column, tiles: int) -> Column:
    """The group of a row when ``rows`` ordered rows are cut into ``tiles`` consecutive groups, larger groups first."""
    size, larger = F.floor(rows / tiles), rows % tiles
    in_larger = larger * (size + 1)
    later = larger + F.floor((place - in_larger - 1) / F.greatest(size, F.lit(1)))
    return (F.when(place <= in_larger, F.floor((place - 1) / (size + 1))).otherwise(later) + 1).cast("int")


def ranged_tiles(df: DataFrame, group: Sequence[str], order: Sequence[Column], tiles: int, out: str, ranges: int | None = None) -> DataFrame:
    """Adds ``out``: what ``ntile(tiles)`` over (group, order) returns; ``order`` must leave no ties.

    Rows are split into ranges of the order and stored. A row's place is its place
    in its range plus the rows of its group in earlier ranges, so each task sorts a range only.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because a range that is computed again could get other bounds.
    ranged = materialize(df.repartitionByRange(n, *group, *order).withColumn("_range", F.spark_partition_id()))
    of_group = Window.partitionBy(*group)
    earlier = F.sum("_rows").over(of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        *(F.col(c).alias(f"_group_{c}") for c in group), F.col("_range").alias("_group_range"),
        F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_rows").over(of_group).alias("_all"),
    )
    same = F.col("_range") == F.col("_group_range")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    place = F.col("_earlier") + F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return ranged.join(counts, same).withColumn(out, tile(place, F.col("_all"), tiles)).select(*df.columns, out)
