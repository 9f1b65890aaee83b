"""Published tables: versions, run history and rebuilds of a period."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from workmetrics import jobs
from workmetrics.plans.build import Build
from workmetrics.plans.publish import publish_run_snapshot
from workmetrics.sources.sinks import current_table, read_history

NOW = dt.datetime(2026, 7, 1)


def test_results_stay_readable_and_runs_replace_only_themselves(spark, tmp_path):
    root = str(tmp_path)

    def publish(run, *ids):
        publish_run_snapshot(spark.createDataFrame([(i,) for i in ids], "id long"), root, "t", run, NOW)
        return current_table(spark, os.path.join(root, "current", "t"))

    assert current_table(spark, os.path.join(root, "current", "t")) is None
    first, second = publish("2026-07-01T10:00", 1, 2), publish("b", 3)
    assert sorted(r["id"] for r in first.collect()) == [1, 2] and [r["id"] for r in second.collect()] == [3]
    # A table may be made from its own current version.
    publish_run_snapshot(second.withColumn("id", F.col("id") + 1), root, "t", "2026-07-01T10:00", NOW)
    assert current_table(spark, os.path.join(root, "current", "t")).first()["id"] == 4
    history = read_history(spark, os.path.join(root, "history", "t"))
    assert sorted((r["run_id"], r["id"]) for r in history.collect()) == [("2026-07-01T10:00", 4), ("b", 3)]
    assert spark.read.parquet(os.path.join(root, "registry")).count() == 3
    with pytest.raises(ValueError):
        publish("a/b", 1)


def test_a_rebuilt_week_leaves_the_rest(spark, sf001):
    """The published table lost a week and has a made-up row in it; rebuilding that week gives the full build again."""
    full = Build(spark, sf001).quality_facts
    start, end = dt.date(2026, 6, 1), dt.date(2026, 6, 7)
    week = F.col("date").between(F.lit(start), F.lit(end))
    damaged = full.where(~week).unionByName(full.where(week).limit(1).withColumn("qa_score", F.lit(-1.0)))
    jobs.published(spark, damaged, "quality_facts")
    row = jobs.rebuild_table(spark, sf001, "quality_facts", start, end).first()
    stored = current_table(spark, os.path.join(jobs.warehouse(spark), "current", "quality_facts"))
    assert row["row_count"] == full.where(week).count() > 0
    assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
