"""Structured Streaming summaries of the activity log and the queue-job feed.

Both read their feed as a file stream with checkpointed progress, so a
restarted query resumes where it stopped and never counts a file twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.plans.activity import activity_intervals, is_connected
from workmetrics.schemas import FEED_SCHEMAS


def _stream(spark: SparkSession, path: str, feed: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        # A single-file feed: watch its folder for files of that name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def connected_seconds(activity: DataFrame) -> DataFrame:
    """Connected seconds and interval count per agent and local day (overlaps not merged)."""
    c = activity.where(is_connected() & F.col("end_unix").isNotNull())
    local_date = F.to_date(F.col("event_ts") - F.expr("INTERVAL 6 HOURS"))
    return c.groupBy("agent", local_date.alias("local_date")).agg(
        F.sum(F.col("end_unix") - F.col("start_unix")).cast("long").alias("connected_seconds"),
        F.count(F.lit(1)).alias("intervals"),
    )


def streaming_connected_time(
    spark: SparkSession,
    interval_path: str,
    changes: DataFrame,
    snapshots: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Connected seconds per agent and local day from the status log read as a stream.

    Late rows and later versions of an interval may arrive days after the
    first version, so each micro-batch is appended to a staging table under
    its own batch id (a replayed batch overwrites itself, so restarts never
    double count) and the summary is recomputed from the staged rows with the
    batch logic: latest version per (login, start), status fill, connection
    test. The result therefore equals the batch build over the same rows.
    """
    staging = os.path.join(work_dir, "staged_intervals")
    checkpoint = os.path.join(work_dir, "checkpoint_intervals")

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(staging, f"batch_id={batch_id}"))

    q = (
        _stream(spark, interval_path, "status_interval")
        .writeStream.foreachBatch(stage)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    staged = spark.read.schema(FEED_SCHEMAS["status_interval"]).parquet(staging)
    return connected_seconds(activity_intervals(staged, changes, snapshots))


def queue_load(jobs: DataFrame) -> DataFrame:
    """Jobs, finished jobs and handled seconds per (queue, local hour)."""
    return jobs.groupBy("queue", F.date_trunc("hour", "local_start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("status") == "finished").alias("finished"),
        F.coalesce(F.sum("net_time_spent_seconds"), F.lit(0)).cast("long").alias("handled_seconds"),
    )


def streaming_queue_load(spark: SparkSession, queue_path: str, work_dir: str) -> DataFrame:
    """Queue load per queue and hour from the job feed read as a stream.

    Repeated rows are dropped by a stateful ``dropDuplicates`` on the job id
    (copies share it), so a copy arriving in a later batch is still counted
    once; the (queue, hour) aggregate is kept in the state store and written
    in complete mode to a table that each batch replaces.
    """
    out = os.path.join(work_dir, "queue_load")
    checkpoint = os.path.join(work_dir, "checkpoint_queue_load")
    stream = _stream(spark, queue_path, "queue_job").dropDuplicates(["job_id"])
    agg = stream.groupBy("queue", F.date_trunc("hour", "local_start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum(F.when(F.col("status") == "finished", 1).otherwise(0)).cast("long").alias("finished"),
        F.sum(F.coalesce(F.col("net_time_spent_seconds"), F.lit(0))).cast("long").alias("handled_seconds"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select(
        "queue", F.col("hour").cast("timestamp_ntz").alias("hour"), F.col("jobs").cast("long").alias("jobs"),
        "finished", "handled_seconds",
    )
