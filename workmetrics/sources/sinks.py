"""Table sinks: current copies, run-tagged history, the run registry and CSV reports.

Storage is plain Parquet. A current table is replaced by a new version; history is
partitioned by ``run_id`` and a rerun replaces only its own partition; the
registry row is appended last, so a run without a registry row is known to
be incomplete.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import time
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.schemas import RUN_REGISTRY_SCHEMA

RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9._:-]+")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a fresh folder is created
    and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="workmetrics-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().removeprefix("file:")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cuts lineage by writing the rows to the shared checkpoint folder (reliable checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Cuts lineage like ``materialize``, with the rows in Parquet under the shared folder.

    For tables that several others read: each reads only its own columns, and joins
    know the table's size. The files stay until the shared folder is cleared.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_run_id(run_id: str) -> str:
    if not isinstance(run_id, str) or not RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(f"invalid run id: {run_id!r}")
    return run_id


def publish_current(df: DataFrame, path: str) -> DataFrame:
    """Stores a whole table as its new current version and returns the stored rows.

    A version is a folder of its own that later runs leave alone, so a result
    stays readable while newer ones are published, and a table may be made from
    its own current version. The row that names the version is appended last:
    a run that stops earlier changes nothing.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(os.path.join(path, version))
    spark.createDataFrame([(time.time_ns(), version)], "published BIGINT, version STRING").write.mode("append").parquet(os.path.join(path, "versions"))
    return spark.read.parquet(os.path.join(path, version))


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest published version of a table, or None before the first."""
    try:
        versions = spark.read.parquet(os.path.join(path, "versions"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(os.path.join(path, versions.agg(F.max_by("version", "published")).first()[0]))


def publish_snapshot(df: DataFrame, path: str, run_id: str, run_ts: dt.datetime) -> None:
    """Appends rows tagged with the run; writing the same run id again replaces that run only."""
    folder = "run_id=" + quote(check_run_id(run_id), safe="")  # as Spark itself names partitions: a colon is no valid character everywhere
    df.withColumn("run_ts", F.lit(run_ts).cast("timestamp")).write.mode("overwrite").parquet(os.path.join(path, folder))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_registry(
    spark: SparkSession,
    path: str,
    run_id: str,
    run_ts: dt.datetime,
    layer: str,
    table_name: str,
    snapshot_table: str | None,
    period_start: dt.date | None,
    period_end: dt.date | None,
    row_count: int,
    status: str = "ok",
    notes: str | None = None,
) -> DataFrame:
    """Appends one audit row for a table write and returns it."""
    check_run_id(run_id)
    row = spark.createDataFrame(
        [(run_id, run_ts, layer, table_name, snapshot_table, period_start, period_end, int(row_count), status, notes)],
        RUN_REGISTRY_SCHEMA,
    )
    row.write.mode("append").parquet(path)
    return row


def write_single_csv(df: DataFrame, path: str, stored: bool = False) -> str:
    """Writes a report as one CSV file with a header.

    All tasks compute and store the rows first, unless they are ``stored`` already, so
    the one task that writes the file only copies them.
    """
    (df if stored else store(df)).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path
