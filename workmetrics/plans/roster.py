"""Roster dimension builds: monthly roster, logins, validity ranges and modal teams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.keys import norm
from workmetrics.operators.dedup import distinct_rows, latest_per_key


def monthly_roster(snapshots: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per (agent, snapshot_month): the latest snapshot of the month.

    Rows with a NULL squad are dropped first; ties on snapshot_date go to the
    larger snapshot_id. ``last_change_date`` is the snapshot date when the
    squad differs from the agent's previous present month, else the hire date.
    The lag window is per agent over months, so its size is bounded by time.
    """
    df = distinct_rows(snapshots, ["snapshot_id"])
    if as_of is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
    df = df.where(F.col("squad").isNotNull()).withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
    latest = latest_per_key(
        df, ["agent", "snapshot_month"], [F.col("snapshot_date").desc(), F.col("snapshot_id").desc()]
    )
    prev = F.lag("squad").over(Window.partitionBy("agent").orderBy("snapshot_month"))
    status = norm("status")
    return latest.select(
        "agent",
        "snapshot_month",
        "actor_id",
        "manager",
        "lead",
        "team",
        "squad",
        "district",
        status.alias("status"),
        F.coalesce(status == "active", F.lit(False)).alias("is_active"),
        "shift",
        "snapshot_date",
        "hire_start_date",
        F.when(prev.isNotNull() & (prev != F.col("squad")), F.col("snapshot_date"))
        .otherwise(F.col("hire_start_date"))
        .alias("last_change_date"),
    )


def active_roster(roster: DataFrame) -> DataFrame:
    """Roster rows of active agents, with the columns fact tables carry."""
    return roster.where("is_active").select(
        "agent", "snapshot_month", "manager", "lead", "team", "squad", "district", "shift", "status"
    )


def attach_roster(
    facts: DataFrame,
    roster: DataFrame,
    date_col: str = "date",
    how: str = "inner",
    pin_month: dt.date | None = None,
    drop_null_squad: bool = False,
) -> DataFrame:
    """Equi join facts to the roster on (agent, month of the fact date).

    The roster holds one row per (agent, month). ``pin_month`` maps earlier
    dates to that month's roster. Roster columns replace same-named fact
    columns.
    """
    month = F.trunc(F.col(date_col), "month")
    if pin_month is not None:
        month = F.greatest(month, F.lit(pin_month).cast("date"))
    r = roster.withColumnRenamed("snapshot_month", "_rmonth").withColumnRenamed("agent", "_ragent")
    if drop_null_squad:
        r = r.where(F.col("squad").isNotNull())
    rcols = [c for c in r.columns if c not in ("_rmonth", "_ragent")]
    f = facts.drop(*[c for c in rcols if c in facts.columns]).withColumn("_fmonth", month)
    out = f.join(r, (F.col("agent") == F.col("_ragent")) & (F.col("_fmonth") == F.col("_rmonth")), how)
    return out.drop("_fmonth", "_rmonth", "_ragent")


def current_actor_ids(snapshots: DataFrame) -> DataFrame:
    """Per agent: the largest actor id seen, and how many distinct ids."""
    return (
        snapshots.where(F.col("actor_id").isNotNull())
        .groupBy("agent")
        .agg(F.max("actor_id").alias("actor_id"), F.count_distinct("actor_id").alias("actors"))
    )


def actor_agents(snapshots: DataFrame) -> DataFrame:
    """Per login: the agent of the latest-dated snapshot carrying it (ties: larger snapshot_id)."""
    return (
        snapshots.where(F.col("actor_id").isNotNull())
        .groupBy("actor_id")
        .agg(F.max_by("agent", F.struct("snapshot_date", "snapshot_id")).alias("agent"))
    )


def validity_ranges(snapshots: DataFrame, sentinel: dt.date = policy.VALIDITY_SENTINEL) -> DataFrame:
    """Squad validity ranges [valid_from, valid_to) per agent from snapshot history.

    A range starts at each snapshot whose squad differs from the previous
    snapshot's; it ends where the next range starts, or on the sentinel.
    """
    df = distinct_rows(snapshots, ["snapshot_id"]).where(F.col("squad").isNotNull())
    w = Window.partitionBy("agent").orderBy("snapshot_date", "snapshot_id")
    kept = df.withColumn("_prev", F.lag("squad").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("squad"))
    )
    w2 = Window.partitionBy("agent").orderBy("snapshot_date", "snapshot_id")
    return kept.select(
        "agent",
        "squad",
        F.col("snapshot_date").alias("valid_from"),
        F.coalesce(F.lead("snapshot_date").over(w2), F.lit(sentinel).cast("date")).alias("valid_to"),
    )


def validity_months(ranges: DataFrame, horizon: dt.date = policy.VALIDITY_HORIZON) -> DataFrame:
    """One row per month each non-empty validity range touches, up to ``horizon``."""
    first = F.trunc("valid_from", "month")
    last = F.trunc(F.least(F.date_sub("valid_to", 1), F.lit(horizon).cast("date")), "month")
    return (
        ranges.where((F.col("valid_from") < F.col("valid_to")) & (last >= first))
        .select(
            "agent",
            "squad",
            F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
            "valid_from",
        )
    )


def attach_validity(facts: DataFrame, ranges: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds ``valid_squad``: the agent's squad on the first day of the fact's month (valid_from <= month < valid_to), or NULL.

    Only an agent's distinct months meet their ranges, so a busy agent adds no
    work there, and the facts join the result on (agent, month).
    """
    month = F.trunc(F.col(date_col), "month")
    months = facts.select("agent", month.alias("_month")).distinct()
    valid = months.join(ranges.select("agent", F.col("squad").alias("valid_squad"), "valid_from", "valid_to"), "agent").where(
        (F.col("valid_from") <= F.col("_month")) & (F.col("_month") < F.col("valid_to"))
    )
    return facts.withColumn("_month", month).join(valid.drop("valid_from", "valid_to"), ["agent", "_month"], "left").drop("_month")


def modal_team(roster: DataFrame) -> DataFrame:
    """Most frequent team per squad, manager, lead and district in each month.

    Ties go to the alphabetically first team; ``rows`` counts the agent rows
    of the dimension value that carry a team.
    """
    dims = ("squad", "manager", "lead", "district")
    base = roster.where(F.col("team").isNotNull())
    stacked = base.select(
        F.col("snapshot_month").alias("month"),
        "team",
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
        ),
    ).where(F.col("value").isNotNull())
    counts = stacked.groupBy("dimension", "value", "month", "team").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("dimension", "value", "month")
    ranked = counts.withColumn("rows", F.sum("_n").over(w))
    best = latest_per_key(ranked, ["dimension", "value", "month"], [F.col("_n").desc(), F.col("team").asc()])
    return best.select("dimension", "value", "month", "team", F.col("rows").cast("long").alias("rows"))
