"""Agent activity intervals: login mapping, status fill, de-duplication and sessions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.keys import norm
from workmetrics.operators.dedup import distinct_rows, latest_per_key
from workmetrics.operators.intervals import asof_fill, sessions
from workmetrics.plans.roster import actor_agents

INTERVAL_COLUMNS = (
    "agent", "actor_id", "event_ts", "next_event_ts", "start_unix", "end_unix",
    "raw_status", "status", "channel", "active_jobs",
)


def latest_interval_versions(intervals: DataFrame, ties_are_copies: bool = True) -> DataFrame:
    """One row per (actor_id, event_ts): the latest end (NULL end loses), ties to the larger id.

    Rows of one log with the same id are copies.
    """
    return latest_per_key(
        intervals,
        ["actor_id", "event_ts"],
        [F.col("next_event_ts").desc_nulls_last(), F.col("interval_id").desc()],
        ties_are_copies=ties_are_copies,
    )


def dated_versions(intervals: DataFrame) -> DataFrame:
    """Every version of each interval, with ``replaced_at``: when one that ranks higher arrived, or NULL.

    The version that counted at a moment had arrived by then and was not yet replaced.
    """
    higher = Window.partitionBy("actor_id", "event_ts").orderBy(F.col("next_event_ts").desc_nulls_last(), F.col("interval_id").desc())
    arrived = F.min("ingested_at").over(higher.rowsBetween(Window.unboundedPreceding, -1))
    return intervals.dropDuplicates().withColumn("replaced_at", arrived)


def activity_intervals(
    intervals: DataFrame,
    changes: DataFrame,
    snapshots: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    history_days: int = policy.STATUS_HISTORY_DAYS,
    keep: Sequence[str] = (),
    versions: Callable[[DataFrame], DataFrame] = latest_interval_versions,
) -> DataFrame:
    """The period's activity intervals keyed by agent, with missing statuses filled.

    The period is padded by a day on each side (UTC dates of event_ts); with
    no period the whole log is used and the status history is not cut. A
    NULL raw status takes the latest earlier status change of the same login
    (an as-of join); changes older than ``end - history_days`` are ignored.
    ``versions`` chooses among versions of an interval; ``keep`` names further columns to return.
    """
    # Copies share an interval_id, so the latest-version choice below also removes them.
    # An interval without a start has no place on the timeline.
    read = ["interval_id", "actor_id", "event_ts", "next_event_ts", "raw_status", "channel", "active_jobs"]
    iv = intervals.where(F.unix_seconds("event_ts").isNotNull()).select(
        *dict.fromkeys([*read, *(c for c in keep if c in intervals.columns)])
    )
    hist = changes.select("actor_id", "changed_at", "change_id", norm("status").alias("status"))
    if start is not None and end is not None:
        d = F.to_date("event_ts")
        iv = iv.where(
            d.between(F.date_sub(F.lit(start).cast("date"), 1), F.date_add(F.lit(end).cast("date"), 1))
        )
        cut = F.date_sub(F.lit(end).cast("date"), history_days).cast("timestamp")
        hist = hist.where(F.col("changed_at") >= cut)
    # The few rows without a status are filled first. A status depends on login and start only,
    # which all versions share, so the whole log then passes the choice of versions once.
    known = iv.where(F.col("raw_status").isNotNull()).withColumn("filled", F.lit(None).cast("string"))
    unknown = asof_fill(
        iv.where(F.col("raw_status").isNull()),
        hist,
        key="actor_id",
        event_ts="event_ts",
        history_ts="changed_at",
        value="status",
        out="filled",
        tiebreak="change_id",
    )
    chosen = versions(known.unionByName(unknown)).join(actor_agents(snapshots), "actor_id")
    return chosen.select(
        "agent",
        "actor_id",
        "event_ts",
        "next_event_ts",
        F.unix_seconds("event_ts").alias("start_unix"),
        F.unix_seconds("next_event_ts").alias("end_unix"),
        "raw_status",
        F.when(F.col("raw_status").isNotNull(), norm("raw_status")).otherwise(F.col("filled")).alias("status"),
        "channel",
        "active_jobs",
        *keep,
    )


def is_connected(
    status: str = "status",
    active_jobs: str = "active_jobs",
    event_ts: str = "event_ts",
    null_from: dt.date = policy.NULL_STATUS_CONNECTED_FROM,
) -> Column:
    """Connected time: a working status, open jobs, or an unknown status from ``null_from``."""
    s = F.col(status)
    return F.coalesce(
        s.isin(*policy.CONNECTED_STATUSES)
        | (F.col(active_jobs) > 0)
        | (s.isNull() & (F.to_date(event_ts) >= F.lit(null_from).cast("date"))),
        F.lit(False),
    )


def work_sessions(activity: DataFrame) -> DataFrame:
    """Continuous work sessions per agent from connected intervals that overlap or touch."""
    connected = activity.where(is_connected() & F.col("end_unix").isNotNull()).select(
        "agent", "start_unix", "end_unix"
    )
    s = sessions(connected, ["agent"], "start_unix", "end_unix")
    return s.select(
        "agent",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        (F.col("session_end") - F.col("session_start")).cast("long").alias("busy_seconds"),
        "intervals",
    )


def upsert_intervals(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge late interval versions into a stored interval table by (actor_id, event_ts).

    A source row replaces the stored row when its end is later (NULL lowest;
    ties to the larger interval_id); new keys are inserted. Replaying the same
    source changes nothing, because the merge keeps the greatest version.
    """
    return latest_interval_versions(target.unionByName(source, allowMissingColumns=True), ties_are_copies=False)
