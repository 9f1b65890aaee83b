"""Shards that stay put when their number changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered side by side.
_BLOCKS = 1024


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key, by weighted rendezvous hashing.

    Every shard draws a score from the hash of the key and its own number, and
    the lowest wins. A shard gets keys in proportion to its weight. Adding a
    shard moves only keys that it wins; removing the last one moves only its
    own. Equal keys, NULL among them, always share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need weights above 0")
    key = F.col(key) if isinstance(key, str) else key
    hashed = F.xxhash64(key)
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(hashed, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        scores.append(F.struct((-F.log(uniform) / float(weight)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*scores))["shard"] if len(scores) > 1 else F.lit(0)


def number_rows(rows: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot") -> DataFrame:
    """Adds each row's place in its shard, from 0 and without gaps.

    A shard may hold more rows than a task should sort, so rows are numbered
    within hashed blocks and moved on by the sizes of the blocks before. Rows
    with equal keys come in the order of their other columns.
    """
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(F.col(key_col), F.lit("block")), F.lit(_BLOCKS)))
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocked.groupBy(shard_col, "_block").count()
    starts = sizes.select(shard_col, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard_col, "_block").orderBy(key_col, *(c for c in rows.columns if c != key_col))
    return (
        blocked.withColumn("_place", F.row_number().over(inside)).join(starts, [shard_col, "_block"])
        .select(*rows.columns, (F.col("_start") + F.col("_place") - 1).cast("long").alias(slot_col))
    )
