"""Reports on who worked where and when: squad workload, staffing by half hour, case journeys, unrostered work."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.keys import agent_key, norm
from workmetrics.operators.dedup import distinct_rows, latest_per_key
from workmetrics.operators.intervals import union_length
from workmetrics.operators.rules import parse_rule_date
from workmetrics.plans.activity import is_connected
from workmetrics.plans.metrics import productive
from workmetrics.plans.roster import active_roster, attach_validity


def squad_workload(queue: DataFrame, offqueue: DataFrame, ranges: DataFrame) -> DataFrame:
    """Jobs, agents and handled seconds per month, squad and kind of job.

    A job counts for the squad its agent belonged to when the month began, and for
    a NULL squad where the agent had none. Jobs are summed per agent and month
    before squads are looked up, so a busy agent is one row there.
    """
    columns = ["agent", "date", "net_time_spent_seconds"]
    jobs = distinct_rows(queue, ["job_id"], columns).withColumn("source", F.lit("queue")).unionByName(
        distinct_rows(offqueue, ["job_id"], columns).withColumn("source", F.lit("offqueue"))
    )
    per_agent = jobs.groupBy("agent", F.trunc("date", "month").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("net_time_spent_seconds").alias("seconds")
    )
    return attach_validity(per_agent, ranges, "month").groupBy("month", F.col("valid_squad").alias("squad"), "source").agg(
        F.sum("jobs").alias("jobs"), F.count_distinct("agent").alias("agents"), F.coalesce(F.sum("seconds"), F.lit(0)).alias("handled_seconds")
    )


def roster_with_static_months(roster: DataFrame, team: str = "content") -> DataFrame:
    """The monthly roster with one team's current state repeated over every month that the other agents' history knows.

    An agent is static if the team of their latest month is ``team``, in any case.
    """
    latest = latest_per_key(roster, ["agent"], [F.col("snapshot_month").desc()])
    static = latest.where(F.lower("team") == team)
    history = roster.join(static.select("agent"), "agent", "left_anti").withColumn("is_static", F.lit(False))
    months = sorted(r[0] for r in history.select("snapshot_month").distinct().collect())  # one value for each month of history
    repeated = static.withColumn("snapshot_month", F.explode(F.array(*map(F.lit, months)).cast("array<date>")))
    none = {c: F.lit(None).cast(roster.schema[c].dataType) for c in ("shift", "hire_start_date", "last_change_date")}
    filled = repeated.withColumns(none | {"team": F.lit(team), "snapshot_date": F.col("snapshot_month"), "is_static": F.lit(True)})
    return history.unionByName(filled)


def interval_staffing(
    slots: DataFrame, activity: DataFrame, queue: DataFrame, offqueue: DataFrame, roster: DataFrame,
    width: int = policy.SLOT_SECONDS, offset_seconds: int = policy.LOCAL_UTC_OFFSET_SECONDS,
) -> DataFrame:
    """Scheduled, connected and working agents per squad and half hour of local time.

    An agent counts once in each half hour that a productive slot, a connected
    interval or a job of theirs overlaps. Agents without an active roster row in the month are left out.
    """
    connected = activity.where(is_connected())
    bounds = {
        "scheduled": [(slots.where(productive()), F.col("slot_start_local_unix"), F.col("slot_start_local_unix") + policy.SLOT_SECONDS)],
        "connected": [(connected, F.col("start_unix") - offset_seconds, F.col("end_unix") - offset_seconds)],
        "working": [(jobs, F.col("activity_start_unix"), F.col("activity_end_unix")) for jobs in (queue, offqueue)],
    }
    spans = None
    for kind, parts in bounds.items():
        for rows, start, end in parts:
            part = rows.select("agent", start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
            spans = part if spans is None else spans.unionByName(part)
    halves = spans.where("end > start").select(
        "agent", "kind", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))).alias("half")
    )

    def any_of(kind: str) -> Column:
        return F.max((F.col("kind") == kind).cast("int")).alias(kind)

    present = halves.groupBy("agent", "half").agg(*map(any_of, bounds)).withColumn("interval_start", F.timestamp_seconds(F.col("half") * width).cast("timestamp_ntz"))
    members = active_roster(roster).select("agent", "snapshot_month", "squad")
    placed = present.withColumn("snapshot_month", F.trunc("interval_start", "month")).join(members, ["agent", "snapshot_month"])
    counts = placed.groupBy("squad", "interval_start").agg(*(F.sum(kind).alias(f"{kind}_agents") for kind in bounds))
    return counts.withColumn("gap", F.col("scheduled_agents") - F.col("connected_agents"))


def case_journeys(assignments: DataFrame) -> DataFrame:
    """How each case passed from agent to agent: handovers, working and waiting time, and whether it was reopened.

    Assignments without a start or an end, or with an end before the start, are
    left out. A case was reopened if an assignment starts once another one had
    ended as solved.
    """
    times = {"start": F.date_trunc("second", "case_assignment_time"), "end": F.date_trunc("second", "case_unassignment_time")}
    rows = distinct_rows(assignments, ["assignment_id"]).select(
        "assignment_id", "case_number", agent_key("agent_email").alias("agent"), *(F.unix_seconds(t.cast("timestamp")).alias(n) for n, t in times.items()),
        F.coalesce(norm("unassignment_reason") == "solved", F.lit(False)).alias("solved"),
    ).where("start <= end")
    case = Window.partitionBy("case_number")
    order = case.orderBy("start", "end", "assignment_id")
    solved = F.min(F.when(F.col("solved"), F.struct("end", "start", "assignment_id"))).over(case)
    steps = rows.withColumn("first_solved", solved).withColumn("place", F.row_number().over(order)).withColumn("before", F.lag("agent").over(order))
    again = (F.col("start") >= F.col("first_solved.end")) & (F.col("assignment_id") != F.col("first_solved.assignment_id"))
    journeys = steps.groupBy("case_number").agg(
        F.count(F.lit(1)).alias("assignments"), F.count_distinct("agent").alias("agents"),
        F.count_if((F.col("place") > 1) & ~F.col("agent").eqNullSafe(F.col("before"))).alias("handovers"),
        F.min("start").alias("first"), F.max("end").alias("last"), F.coalesce(F.bool_or(again), F.lit(False)).alias("reopened"),
    )
    worked = union_length(rows, ["case_number"], "start", "end")
    return journeys.join(worked, "case_number").select(
        "case_number", "assignments", "agents", "handovers", *(F.timestamp_seconds(c).cast("timestamp_ntz").alias(n) for c, n in (("first", "first_assigned"), ("last", "last_released"))),
        F.col("union_seconds").alias("worked_seconds"), (F.col("last") - F.col("first") - F.col("union_seconds")).alias("waiting_seconds"), "reopened",
    )


def unrostered_activity(feeds: Mapping[str, DataFrame], roster: DataFrame) -> DataFrame:
    """Agents and months with activity but no active roster row, with the number of records that metrics therefore leave out.

    ``feeds`` maps feed names to raw feeds. Evaluations count once for each agent
    and month of their revisions.
    """
    by_email = agent_key("agent_email")
    records = {
        "slots": ("slot_schedule", "slot_id", F.col("agent"), F.col("date")),
        "queue_jobs": ("queue_job", "job_id", F.col("agent"), F.col("date")),
        "offqueue_jobs": ("offqueue_job", "job_id", F.col("agent"), F.col("date")),
        "evaluations": ("evaluation", F.struct("source", "evaluation_id"), by_email, F.to_date("created_at")),
        "nps_responses": ("nps_response", "response_id", by_email, F.col("case_closed_date")),
        "commendations": ("commendation", "commendation_id", by_email, parse_rule_date("date_text")),
    }
    counts = None
    for name, (feed, record, agent, date) in records.items():
        record = F.col(record) if isinstance(record, str) else record
        rows = feeds[feed].select(agent.alias("agent"), F.trunc(date, "month").alias("month"), record.alias("record")).dropDuplicates()
        part = rows.where("agent is not null and month is not null").groupBy("agent", "month").agg(F.count(F.lit(1)).alias(name))
        counts = part if counts is None else counts.unionByName(part, allowMissingColumns=True)
    activity = counts.groupBy("agent", "month").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in records))
    known = roster.select("agent", F.col("snapshot_month").alias("month"), "is_active")
    missing = activity.join(known, ["agent", "month"], "left").where("is_active is null or not is_active")
    return missing.select("agent", "month", F.when(F.col("is_active").isNull(), "missing").otherwise("inactive").alias("reason"), *records)
