"""What managers and leads are judged on: targets held and met, improved benchmarks, and the manager index.

Every score comes as rows that show what it is made of. The rows of a group
are computed once and give the components, their sum and the segment totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.dates import lit_date
from workmetrics.functions.keys import norm, segment
from workmetrics.functions.scores import improved_benchmarks_score, meets_target, shrinkage_score, targets_met_score
from workmetrics.operators.grains import ratio_value, to_metric
from workmetrics.plans.metrics import month_index, occupancy_benchmarks

BUCKET = ("date_granularity", "date_reference")
PEOPLE = ("segment", "manager", "lead")

#: First bucket start from which a target is held, by segment and component: for managers, and for leads.
TARGET_STARTS = {
    "main": {
        "adherence": ("2026-01-01", "2026-01-01"), "handle_time": ("2026-01-01", "2026-01-01"),
        "quality": ("2026-02-01", "2026-01-02"), "normalized_occupancy": ("2026-03-01", "2026-02-02"),
    },
    "social": {
        "adherence": ("2026-01-01", "2026-01-01"), "nps": ("2026-01-01", "2026-01-01"), "commendations": ("2026-01-01", "2026-01-01"),
        "quality": ("2026-01-02", "2026-01-02"), "normalized_occupancy": ("2026-02-02", "2026-02-02"),
    },
    "content": {
        "adherence": ("2026-02-01", "2026-02-01"), "csat": ("2026-02-01", "2026-02-01"),
        "sla_compliance": ("2026-03-01", "2026-03-01"), "normalized_occupancy": ("2026-03-01", "2026-03-01"),
    },
}


def _grains(cutover: dt.date) -> Column:
    """Buckets that start before the cutover are weeks and months only."""
    return (F.col("date_reference") >= lit_date(cutover)) | F.col("date_granularity").isin("week", "month")


def held_targets(metrics: Mapping[str, DataFrame], targets: Sequence[tuple[str, str, float]] = policy.TARGETS) -> DataFrame:
    """(agent dimensions, bucket, segment, component, met): one row for each target that an agent's metric row stands for."""
    bounds = {name: (op, value) for name, op, value in targets}
    parts = [
        table.where(F.col("agent").isNotNull()).select(
            "agent", "manager", "lead", "team", "squad", "district", *BUCKET, segment("team").alias("segment"), F.lit(name).alias("component"),
            meets_target("metric_value", *bounds[name]).cast("long").alias("met"),
        )
        for name, table in metrics.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def _holds(level: int, cutover: dt.date) -> Column:
    """Whether a target counts for managers (level 0) or leads (1) in the row's bucket."""
    since = F.lit(False)
    for name, components in TARGET_STARTS.items():
        for component, starts in components.items():
            since = since | ((F.col("segment") == name) & (F.col("component") == component) & (F.col("date_reference") >= lit_date(starts[level])))
    months_only = (F.col("segment") != "content") | (F.col("date_granularity") == "month") | (F.col("date_reference") >= lit_date(cutover))
    return since & _grains(cutover) & (F.year("date_reference") == 2026) & (months_only if level else F.lit(True))


def targets_met_rows(metrics: Mapping[str, DataFrame], cutover: dt.date = policy.CUTOVER) -> DataFrame:
    """Targets held and met by the agents of every manager and lead, per component.

    ``metrics`` maps component names to agent metric tables; handle time comes
    without the content team's SLA rows. An agent holds a target where they
    have a metric row, and a NULL value misses it. Each row counts for the
    people and the segment that it names itself. Groups without adherence are
    left out. Component 'all' sums a group's components; in the main segment it
    is NULL where handle time is missing. Component 'total' sums a level's
    social groups and averages its content groups.
    """
    levels = F.array(
        *(F.struct(F.lit(name).alias("level"), (F.col("manager") if k == 0 else F.lit(None).cast("string")).alias("own"), _holds(k, cutover).alias("holds"))
          for k, name in enumerate(("manager", "lead")))
    )
    held = held_targets(metrics).select("*", F.inline(levels)).where("holds").drop("manager").withColumnRenamed("own", "manager")
    group = ["level", *PEOPLE, *BUCKET]
    counts = held.groupBy(*group, "component").agg(F.sum("met").alias("met"), F.count(F.lit(1)).alias("held"))
    groups = counts.groupBy(*group).agg(
        F.collect_list(F.struct("component", "met", "held")).alias("parts"), F.sum("met").alias("met"), F.sum("held").alias("held")
    )

    def has(component: str) -> Column:
        return F.exists("parts", lambda p: p["component"] == component)

    whole = (F.col("segment") != "main") | has("handle_time")
    everything = F.struct(F.lit("all").alias("component"), F.when(whole, F.col("met")).alias("met"), F.when(whole, F.col("held")).alias("held"))
    rows = groups.where(has("adherence")).select(*group, F.inline(F.concat("parts", F.array(everything))))
    rows = rows.withColumn("value", ratio_value("met", "held"))
    social = F.col("segment") == "social"
    totals = rows.where((F.col("component") == "all") & F.col("segment").isin("social", "content")).groupBy("level", "segment", *BUCKET).agg(
        F.sum(F.when(social, F.col("met"))).alias("met"), F.sum(F.when(social, F.col("held"))).alias("held"), F.avg("value").alias("mean")
    )
    totals = totals.select(
        "level", "segment", *BUCKET, F.lit("total").alias("component"), "met", "held", F.when(social, ratio_value("met", "held")).otherwise(F.col("mean")).alias("value")
    )
    return rows.unionByName(totals, allowMissingColumns=True).select(
        "level", *PEOPLE, "date_reference", "date_granularity", "component", "met", "held", "value"
    )


def targets_met(rows: DataFrame) -> DataFrame:
    """The sums and totals of ``targets_met_rows`` as metric rows, with the segment in ``team``."""
    name = F.when(F.col("component") == "all", F.lit("targets_met")).otherwise(F.lit("targets_met_segment"))
    sums = rows.where(F.col("component").isin("all", "total")).withColumnRenamed("segment", "team")
    return to_metric(sums, name, "met", "held", F.col("value"))


def improved_benchmark_units(job_benchmarks: DataFrame, occupied_slots: DataFrame, teams: Sequence[str] = ("core", "fraud")) -> DataFrame:
    """Every job and occupancy benchmark of some teams' managers beside that of the month before.

    The month before is the latest earlier one in which the manager has the same
    job key, or the same district and shift; units without one are left out. A job benchmark
    improves by not rising, an occupancy benchmark by not falling. Occupancy counts
    only in months in which the manager's agents have scored jobs.
    """
    own = F.coalesce(norm("team").isin(*teams), F.lit(False))
    org = ["manager", "lead", "squad", "district"]
    jobs = job_benchmarks.where(own).select(
        *org, F.col("benchmark_month").alias("month"), F.lit("job").alias("unit_kind"), F.col("job_key").alias("unit"), F.round("expected_seconds", 5).alias("benchmark")
    ).distinct()
    slots = occupied_slots.where(own & F.col("shift").isNotNull())
    cohorts = occupancy_benchmarks(slots).select(F.col("month").alias("_month"), F.col("district").alias("_district"), F.col("shift").alias("_shift"), F.round("benchmark", 5).alias("benchmark"))
    shifts = slots.select(*org, F.trunc("date", "month").alias("month"), F.lit("occupancy").alias("unit_kind"), F.col("shift").alias("unit")).distinct()
    shifts = shifts.join(cohorts, (F.col("month") == F.col("_month")) & F.col("district").eqNullSafe(F.col("_district")) & (F.col("unit") == F.col("_shift")))
    shifts = shifts.select(*org, "month", "unit_kind", "unit", "benchmark")
    scored = jobs.select(F.col("manager").alias("_manager"), F.col("month").alias("_month")).distinct()
    place = F.when(F.col("unit_kind") == "occupancy", F.col("district"))
    earlier = Window.partitionBy("manager", "unit_kind", "unit", place).orderBy(month_index(F.col("month"))).rangeBetween(Window.unboundedPreceding, -1)
    units = jobs.unionByName(shifts).withColumn("before", F.max(F.struct("month", "benchmark")).over(earlier)).where("before is not null")
    gated = units.where("unit_kind = 'occupancy'").join(scored, F.col("manager").eqNullSafe(F.col("_manager")) & (F.col("month") == F.col("_month")), "left_semi")
    better = F.when(F.col("unit_kind") == "job", F.col("benchmark") <= F.col("before.benchmark")).otherwise(F.col("benchmark") >= F.col("before.benchmark"))
    return units.where("unit_kind = 'job'").unionByName(gated).select(
        *org, "month", "unit_kind", "unit", "benchmark", F.col("before.month").alias("previous_month"),
        F.col("before.benchmark").alias("previous_benchmark"), F.coalesce(better, F.lit(False)).alias("improved"),
    )


def _attach(rows: DataFrame, scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys in which NULL matches NULL."""
    renamed = scores.select(*(F.col(k).alias(f"_{k}") if k in keys else F.col(k) for k in scores.columns))
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(renamed, match, "left").drop(*(f"_{k}" for k in keys))


def _improved_share(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    share = 100.0 * F.avg(F.col("improved").cast("int"))
    return units.groupBy(*keys, "month").agg(improved_benchmarks_score(share).alias("improved_score"))


def manager_index_rows(
    shrinkage: DataFrame, targets: DataFrame, average_agent_index: DataFrame, units: DataFrame, cutover: dt.date = policy.CUTOVER
) -> DataFrame:
    """The manager index with its component scores, per segment, manager, lead and bucket.

    Rows follow the agents' shrinkage rows. A component that a manager lacks
    scores 0. Improved benchmarks count until they were retired, and are NULL later.
    """
    group = [*PEOPLE, *BUCKET]
    agents = shrinkage.where(F.col("agent").isNotNull() & _grains(cutover)).withColumn("segment", segment("team"))
    relaxed = (F.col("date_granularity") == "month") & F.col("date_reference").isin(*map(lit_date, policy.SHRINKAGE_RELAXED_MONTHS))
    limit = F.when(relaxed, F.lit(policy.SHRINKAGE_RELAXED_TARGET)).otherwise(F.lit(policy.SHRINKAGE_TARGET))
    rows = agents.groupBy(*group).agg(ratio_value(F.sum("numerator"), F.sum("denominator")).alias("share"))
    sums = targets.where("level = 'manager' and component = 'all'").select(*group, targets_met_score("value").alias("targets_score"))
    means = average_agent_index.select(F.col("team").alias("segment"), "manager", "lead", *BUCKET, F.col("metric_value").alias("agent_index_score"))
    improved = _improved_share(units, ["manager", "lead"]).withColumn("segment", F.lit("main"))
    rows = _attach(_attach(rows, sums, group), means, group).withColumn("month", F.trunc("date_reference", "month"))
    rows = _attach(rows, improved, [*PEOPLE, "month"])

    def zero(score: str | Column) -> Column:
        return F.coalesce(F.col(score) if isinstance(score, str) else score, F.lit(0.0))

    counted = F.col("date_reference") < lit_date(policy.IMPROVED_BENCHMARKS_UNTIL)
    scored = rows.select(
        *PEOPLE, "date_reference", "date_granularity", zero(shrinkage_score("share", limit)).alias("shrinkage_score"), zero("targets_score").alias("targets_score"),
        zero("agent_index_score").alias("agent_index_score"), F.when(counted, zero("improved_score")).alias("improved_score"),
        F.when(counted, 4).otherwise(3).alias("components"),
    )
    total = F.col("shrinkage_score") + F.col("targets_score") + F.col("agent_index_score") + zero("improved_score")
    return scored.withColumn("metric_value", total / F.col("components"))


def manager_index(rows: DataFrame) -> DataFrame:
    """``manager_index_rows`` as metric rows, with the segment in ``team``."""
    return to_metric(rows.withColumnRenamed("segment", "team"), "manager_index", F.col("metric_value") * F.col("components"), "components", F.col("metric_value"))


def group_manager_index(
    shrinkage: DataFrame, metrics: Mapping[str, DataFrame], agent_index: DataFrame, units: DataFrame, cutover: dt.date = policy.CUTOVER
) -> DataFrame:
    """The manager index of whole squads and districts, from the rows of all their agents, in weeks and months."""
    group = ["level", "group_name", *BUCKET]
    levels = F.inline(F.array(*(F.struct(F.lit(c).alias("level"), F.col(c).alias("group_name")) for c in ("squad", "district"))))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.select("*", levels)

    weeks = F.col("date_granularity").isin("week", "month") & F.col("agent").isNotNull()
    rows = grouped(shrinkage.where(weeks)).groupBy(*group).agg(
        shrinkage_score(ratio_value(F.sum("numerator"), F.sum("denominator")), F.lit(policy.SHRINKAGE_TARGET)).alias("shrinkage_score")
    )
    held = grouped(held_targets(metrics).where(weeks & _holds(0, cutover))).groupBy(*group).agg(ratio_value(F.sum("met"), F.count(F.lit(1))).alias("targets_score"))
    means = grouped(agent_index.where(weeks)).groupBy(*group).agg(F.avg("metric_value").alias("agent_index_score"))
    rows = _attach(_attach(rows, held, group), means, group).withColumn("month", F.trunc("date_reference", "month"))
    rows = _attach(rows, _improved_share(grouped(units), ["level", "group_name"]), ["level", "group_name", "month"])
    scores = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("shrinkage_score", "targets_score", "agent_index_score", "improved_score")]
    scored = rows.select("level", "group_name", "date_reference", "date_granularity", *scores)
    return scored.withColumn("metric_value", (F.col("shrinkage_score") + F.col("targets_score") + F.col("agent_index_score") + F.col("improved_score")) / 4)
