"""Publishing runs: current copies with history and registry, rebuilds to the newest date,
the daily refresh in dependency order, and merges of late-arriving rows."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.operators.dedup import latest_per_key
from workmetrics.sources.sinks import append_registry, check_run_id, current_table, publish_current, publish_snapshot, store


def publish_table(
    df: DataFrame,
    root: str,
    table_name: str,
    run_id: str,
    run_ts: dt.datetime,
    period_start: dt.date | None = None,
    period_end: dt.date | None = None,
    layer: str = "metrics",
) -> tuple[DataFrame, DataFrame]:
    """Writes a result as the current table, as this run's history partition, then one registry row.

    Returns the stored rows and the registry row.
    The registry row is written last: a run that stops earlier leaves none,
    and rerunning the same run id rewrites the same history partition.
    """
    check_run_id(run_id)
    stored = publish_current(df, os.path.join(root, "current", table_name))
    publish_snapshot(stored, os.path.join(root, "history", table_name), run_id, run_ts)
    return stored, append_registry(
        df.sparkSession, os.path.join(root, "registry"), run_id, run_ts, layer, table_name, f"history/{table_name}",
        period_start, period_end, stored.count(), "ok", None,
    )


def publish_run_snapshot(df: DataFrame, root: str, table_name: str, run_id: str, run_ts: dt.datetime, **period) -> DataFrame:
    """``publish_table``, returning the registry row only."""
    return publish_table(df, root, table_name, run_id, run_ts, **period)[1]


def replace_period(spark: SparkSession, root: str, table_name: str, rows: DataFrame, start: dt.date, end: dt.date, date_col: str = "date") -> DataFrame:
    """The current table with the rows of [start, end] replaced, to be published as its next version."""
    current = current_table(spark, os.path.join(root, "current", table_name))
    if current is None:
        return rows
    rebuilt = F.coalesce(F.col(date_col).between(F.lit(start), F.lit(end)), F.lit(False))
    return current.where(~rebuilt).unionByName(rows)


def resolve_period_end(feed: DataFrame, date_expr: Column) -> dt.date:
    """The newest date in a driving feed; an empty feed is an error."""
    latest = feed.agg(F.max(date_expr).alias("d")).first()["d"]
    if latest is None:
        raise ValueError("the driving feed is empty")
    return latest


def merge_latest(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
) -> DataFrame:
    """Upserts rows into a stored table partitioned by ``partition_col``, keeping the greatest version per key.

    Only partitions the source touches are read and rewritten (dynamic
    partition overwrite); the merged rows are stored first so a table
    is never overwritten while it is being read. A new version may belong to
    another partition than the one before it, which then stays behind there, so
    the table is returned (and has to be read) through the same choice of the
    greatest version. Replaying a source changes nothing. A source is read twice; one that
    is costly to compute should be stored.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        stored = None
    if stored is not None:
        touched = source.select(partition_col).distinct()
        affected = stored.join(touched, partition_col, "left_semi")
        merged = latest_per_key(affected.unionByName(source.select(*stored.columns)), keys, order)
    else:
        merged = latest_per_key(source, keys, order)
    merged = store(merged)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    return latest_per_key(spark.read.parquet(path), keys, order)
