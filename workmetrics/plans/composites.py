"""Composite scores and roll-ups built from agent metric tables.

Components are aligned with one union and one conditional aggregate per
(agent, grain, bucket) instead of a chain of joins: the agent's adherence row
decides that an index row exists and supplies its dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.dates import bucket_last_month, lit_date
from workmetrics.functions.keys import norm, segment
from workmetrics.functions.scores import (
    capped_score,
    commendation_score,
    handle_time_score,
    meets_target,
    shrinkage_score,
    targets_met_score,
)
from workmetrics.operators import rules as R
from workmetrics.operators.dedup import latest_per_key
from workmetrics.operators.grains import aggregate_by_grain, ratio_value, to_metric
from workmetrics.operators.ranking import ranged_tiles
from workmetrics.schemas import DIMENSIONS, METRIC_COLUMNS, ORG_DIMENSIONS

BUCKET = ("date_granularity", "date_reference")

# Component name -> (score curve, a missing value scores 0 rather than being left out).
COMPONENTS = {
    "adherence": (lambda v: v, True),
    "handle_time": (handle_time_score, True),
    "occupancy": (capped_score, True),
    "commendations": (commendation_score, True),
    "quality": (lambda v: v, False),
    "nps": (lambda v: v, False),
    "sla": (lambda v: v, False),
    "csat": (lambda v: v, False),
}

# Which components enter the agent index per segment, and from which era date.
SEGMENT_COMPONENTS = {
    "main": (("adherence", None), ("handle_time", None), ("quality", dt.date(2026, 2, 1)), ("occupancy", dt.date(2026, 3, 1))),
    "social": (
        ("adherence", None), ("commendations", None), ("nps", None),
        ("quality", dt.date(2026, 2, 1)), ("occupancy", dt.date(2026, 3, 1)),
    ),
    "content": (("adherence", None), ("sla", None), ("occupancy", dt.date(2026, 3, 1)), ("csat", dt.date(2026, 3, 1))),
    "other": (("adherence", None),),
}

# Metric table that feeds each component.
COMPONENT_METRICS = {
    "adherence": "adherence",
    "handle_time": "handle_time",
    "occupancy": "normalized_occupancy",
    "commendations": "commendations",
    "quality": "quality",
    "nps": "nps",
    "sla": "sla_compliance",
    "csat": "csat",
}


def era_date(date_reference: str | Column = "date_reference", grain: str | Column = "date_granularity") -> Column:
    """Date a bucket's dated policy follows: the bucket start for days, weeks and
    months; the last month for quarters, semesters and years."""
    d = F.col(date_reference) if isinstance(date_reference, str) else date_reference
    g = F.col(grain) if isinstance(grain, str) else grain
    return F.when(g.isin("day", "week", "month"), d).otherwise(bucket_last_month(d, g))


def composite_grain_filter(cutover: dt.date = policy.CUTOVER) -> Column:
    """Buckets starting before the cutover emit only week and month rows."""
    return (F.col("date_reference") >= lit_date(cutover)) | F.col("date_granularity").isin("week", "month")


def agent_components(metrics: Mapping[str, DataFrame], cutover: dt.date = policy.CUTOVER) -> DataFrame:
    """Long table of agent index component scores: one row per (agent, grain, bucket, component).

    ``metrics`` maps component names to agent metric tables. Only components
    that apply to the agent's segment and era appear. ``held`` says whether the
    agent has a metric row, with ``raw_value`` as it stands there. A missing
    value scores 0 or has a NULL score, as the component's curve asks.
    """
    parts = []
    for comp, table in metrics.items():
        parts.append(
            table.where(F.col("agent").isNotNull()).select(
                "agent", *BUCKET, F.lit(comp).alias("component"), "metric_value",
                F.when(F.lit(comp == "adherence"), F.struct(*[F.col(c) for c in ORG_DIMENSIONS])).alias("_dims"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("agent", *BUCKET).agg(
        F.max("_dims").alias("_dims"),
        F.max((F.col("component") == "adherence").cast("int")).alias("_has_adh"),
        *[F.max(F.when(F.col("component") == c, F.col("metric_value"))).alias(f"v_{c}") for c in COMPONENTS],
        *[F.coalesce(F.bool_or(F.col("component") == c), F.lit(False)).alias(f"held_{c}") for c in COMPONENTS],
    ).where((F.col("_has_adh") == 1) & composite_grain_filter(cutover))
    g = g.select(
        "agent", *[F.col(f"_dims.{c}").alias(c) for c in ORG_DIMENSIONS], *BUCKET,
        *[f"{x}_{c}" for c in COMPONENTS for x in ("v", "held")], segment(F.col("_dims.team")).alias("segment"),
        era_date().alias("_era"),
    )
    entries = []
    for seg, comps in SEGMENT_COMPONENTS.items():
        for comp, since in comps:
            curve, zero_if_missing = COMPONENTS[comp]
            score = curve(F.col(f"v_{comp}"))
            if zero_if_missing:
                score = F.coalesce(score, F.lit(0.0))
            applies = F.col("segment") == seg
            if since is not None:
                applies = applies & (F.col("_era") >= lit_date(since))
            entries.append(F.when(applies, F.struct(
                F.lit(comp).alias("component"), score.cast("double").alias("score"),
                F.col(f"v_{comp}").alias("raw_value"), F.col(f"held_{comp}").alias("held"),
            )))
    exploded = g.select("agent", *ORG_DIMENSIONS, *BUCKET, "segment", F.explode(F.array(*entries)).alias("_e")).where(
        F.col("_e").isNotNull() & (F.col("_e.score").isNotNull() | F.col("_e.held"))
    )
    return exploded.select("agent", *ORG_DIMENSIONS, *BUCKET, "segment", "_e.*")


def index_from_components(components: DataFrame, metric: str = "agent_index") -> DataFrame:
    """Mean of component scores per (agent, grain, bucket)."""
    agg = components.groupBy("agent", *ORG_DIMENSIONS, *BUCKET).agg(
        F.sum("score").alias("_num"), F.count("score").alias("_den")
    )
    return to_metric(agg, metric, "_num", "_den", ratio_value("_num", "_den", 1.0))


def agent_index(metrics: Mapping[str, DataFrame], cutover: dt.date = policy.CUTOVER) -> DataFrame:
    """Composite agent index: mean of the transformed components of the agent's segment and era."""
    return index_from_components(agent_components(metrics, cutover))


def waive_components(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Agent index with approved component waivers removed from both the score sum and the divisor.

    A waiver names a component and matches an agent (or a lead's agents) when
    the bucket's own start date lies in its date range. A row whose components
    are all waived stays, with a NULL index.
    """
    waivers = R.typed_rules(rules, ["waive_component"]).where(
        F.col("r_component").isNotNull() & ~F.col("r_component").rlike("^q[1-8]$")
    ).withColumn("r_component", F.lower("r_component"))
    cond = (
        R.scope_matches(F.col("agent"), F.col("lead"), F.col("squad"), F.col("team"))
        & R.date_matches(F.col("date_reference"))
        & (F.col("component") == F.col("r_component"))
    )
    kept = R.drop_matching(components, waivers, cond, date="date_reference")
    nothing_left = components.join(kept.select("agent", *BUCKET).distinct(), ["agent", *BUCKET], "left_anti")
    return index_from_components(kept.unionByName(nothing_left.withColumn("score", F.lit(None).cast("double"))))


def average_index(index: DataFrame, metric: str = "average_agent_index") -> DataFrame:
    """Mean agent index per (segment, manager, lead, bucket); the segment sits in ``team``."""
    agg = index.withColumn("_seg", segment(F.col("team"))).groupBy("_seg", "manager", "lead", *BUCKET).agg(
        F.sum("metric_value").alias("_num"), F.count("metric_value").alias("_den")
    )
    return to_metric(agg.withColumnRenamed("_seg", "team"), metric, "_num", "_den", ratio_value("_num", "_den", 1.0))


def newcomer_ratio(
    index: DataFrame,
    roster: DataFrame,
    from_date: dt.date = policy.CUTOVER,
    months: int = policy.NEWCOMER_MONTHS,
) -> DataFrame:
    """Newcomers' mean index over tenured agents' mean, per manager, squad and district.

    A newcomer's bucket starts in the month of the roster's last change date
    or the next ``months - 1`` months; an unknown date means tenured.
    """
    base = index.where((F.col("date_reference") >= lit_date(from_date)) & F.col("metric_value").isNotNull())
    tenure = roster.select(
        F.col("agent").alias("_ta"), F.col("snapshot_month").alias("_tm"), "last_change_date"
    )
    b = base.withColumn("_bm", F.trunc("date_reference", "month"))
    j = b.join(tenure, (F.col("agent") == F.col("_ta")) & (F.col("_bm") == F.col("_tm")), "left")
    change_m = F.trunc("last_change_date", "month")
    newcomer = F.coalesce(
        (F.col("_bm") >= change_m) & (F.col("_bm") < F.add_months(change_m, months)), F.lit(False)
    )
    j = j.withColumn("_new", newcomer)
    out = None
    for level in ("manager", "squad", "district"):
        agg = j.groupBy(level, *BUCKET).agg(
            F.coalesce(F.avg(F.when(F.col("_new"), F.col("metric_value"))), F.lit(0.0)).alias("_num"),
            F.avg(F.when(~F.col("_new"), F.col("metric_value"))).alias("_den"),
        )
        m = to_metric(agg, "newcomer_ratio", "_num", "_den")
        out = m if out is None else out.unionByName(m)
    return out


def manager_components(
    shrinkage_metric: DataFrame,
    targets: DataFrame,
    average_agent: DataFrame,
    improved: DataFrame,
) -> DataFrame:
    """Manager-level component values aligned on (manager, lead, grain, bucket), driven by shrinkage rows."""
    shr = shrinkage_metric.where(F.col("agent").isNull() & F.col("manager").isNotNull()).select(
        "manager", "lead", *BUCKET, F.col("metric_value").alias("v_shrinkage")
    )
    tm = targets.where((F.col("metric") == "targets_met") & F.col("manager").isNotNull()).groupBy("manager", "lead", *BUCKET).agg(
        ratio_value(F.sum("numerator"), F.sum("denominator")).alias("v_targets_met")
    )
    aai = average_agent.groupBy("manager", "lead", *BUCKET).agg(
        ratio_value(F.sum("numerator"), F.sum("denominator"), 1.0).alias("v_average_agent_index")
    )
    imp = improved.select("manager", "date_reference", F.col("metric_value").alias("v_improved")).groupBy(
        "manager", F.col("date_reference").alias("_im")
    ).agg(F.max("v_improved").alias("v_improved"))
    j = shr.join(tm, ["manager", "lead", *BUCKET], "left").join(aai, ["manager", "lead", *BUCKET], "left")
    j = j.withColumn("_im", F.trunc("date_reference", "month")).join(imp, ["manager", "_im"], "left").drop("_im")
    return j


def weighted_manager_index(
    shrinkage_metric: DataFrame,
    targets: DataFrame,
    average_agent: DataFrame,
    project_months: Sequence[dt.date] = policy.PROJECT_MONTHS,
    project_score: float = policy.PROJECT_SCORE,
    project_weight: float = policy.PROJECT_WEIGHT,
) -> DataFrame:
    """Content manager index with dated weights.

    In the project months a fixed project score takes ``project_weight`` and
    the three components share the rest equally; otherwise equal thirds. A
    missing shrinkage scores 100.
    """
    content_managers = average_agent.where(F.col("team") == "content").select("manager", "lead", *BUCKET).distinct()
    j = manager_components(shrinkage_metric, targets.where(F.col("team") == "content"), average_agent.where(F.col("team") == "content"), average_agent.limit(0))
    j = j.join(content_managers, ["manager", "lead", *BUCKET], "left_semi")
    relaxed = (F.col("date_granularity") == "month") & F.col("date_reference").isin(*[lit_date(d) for d in policy.SHRINKAGE_RELAXED_MONTHS])
    target = F.when(relaxed, F.lit(policy.SHRINKAGE_RELAXED_TARGET)).otherwise(F.lit(policy.SHRINKAGE_TARGET))
    s1 = F.coalesce(shrinkage_score("v_shrinkage", target), F.lit(100.0))
    s2 = F.coalesce(targets_met_score("v_targets_met"), F.lit(0.0))
    s3 = F.coalesce(F.col("v_average_agent_index"), F.lit(0.0))
    in_project = (F.col("date_granularity") == "month") & F.col("date_reference").isin(*[lit_date(d) for d in project_months])
    each = (1.0 - project_weight) / 3.0
    value = F.when(in_project, project_weight * project_score + each * (s1 + s2 + s3)).otherwise((s1 + s2 + s3) / 3.0)
    return to_metric(j.withColumn("team", F.lit("content")), "weighted_manager_index", value, F.lit(1.0), value)


def average_manager_index(index: DataFrame) -> DataFrame:
    """Mean manager index per (lead, bucket)."""
    agg = index.groupBy("lead", *BUCKET).agg(F.sum("metric_value").alias("_num"), F.count("metric_value").alias("_den"))
    return to_metric(agg, "average_manager_index", "_num", "_den", ratio_value("_num", "_den", 1.0))


# Group roll-ups -------------------------------------------------------------


def group_rollup(metric: DataFrame, levels: Sequence[str] = ("squad", "district"), scale: float = 100.0) -> DataFrame:
    """Per group level and bucket: summed numerators over summed denominators (NULL groups kept)."""
    base = metric.where(F.col("agent").isNotNull())
    out = None
    for level in levels:
        agg = base.groupBy("metric", level, *BUCKET).agg(
            F.sum("numerator").alias("_num"), F.sum("denominator").alias("_den")
        )
        sc = F.when(F.col("metric") == "quality", F.lit(1.0)).otherwise(F.lit(scale))
        m = to_metric(agg, F.col("metric"), "_num", "_den", F.when(F.col("_den") > 0, sc * F.col("_num") / F.col("_den")))
        out = m if out is None else out.unionByName(m)
    return out


def group_commendation_totals(commendations: DataFrame, levels: Sequence[str] = ("squad", "district")) -> DataFrame:
    """Summed agent commendation counts per group; the denominator is the target times the agents."""
    base = commendations.where(F.col("agent").isNotNull())
    out = None
    for level in levels:
        agg = base.groupBy(level, *BUCKET).agg(
            F.sum("numerator").alias("_num"), (F.count_distinct("agent") * float(policy.COMMENDATION_TARGET)).alias("_den")
        )
        m = to_metric(agg, "commendations", "_num", "_den", F.col("_num"))
        out = m if out is None else out.unionByName(m)
    return out


def share_on_target(
    metrics: Mapping[str, DataFrame],
    targets: Sequence[tuple[str, str, float]] = policy.TARGETS,
    levels: Sequence[str] = ("manager", "lead"),
) -> DataFrame:
    """Share of distinct agents on target, per metric and manager or lead."""
    by_metric = {m: (op, t) for m, op, t in targets}
    out = None
    for name, table in metrics.items():
        op, t = by_metric[name]
        base = table.where(F.col("agent").isNotNull()).withColumn(
            "_ok", F.when(meets_target("metric_value", op, t), F.col("agent"))
        )
        for level in levels:
            agg = base.groupBy(level, *BUCKET).agg(
                F.count_distinct("_ok").alias("_num"), F.count_distinct("agent").alias("_den")
            )
            m = to_metric(agg, f"{name}_on_target", "_num", "_den")
            out = m if out is None else out.unionByName(m)
    return out


def lead_shrinkage_share(manager_rows: DataFrame, target: float = policy.SHRINKAGE_TARGET) -> DataFrame:
    """Per lead: share of managers whose slot-weighted shrinkage is at or under the target."""
    agg = manager_rows.groupBy("lead", *BUCKET).agg(
        F.count_distinct(F.when(meets_target("metric_value", "<=", target), F.col("manager"))).alias("_num"),
        F.count_distinct("manager").alias("_den"),
    )
    return to_metric(agg, "lead_shrinkage_share", "_num", "_den")


def metric_quartiles(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Quartile of each agent's monthly metric among all peers and within the squad (1 is best).

    Fraud squads are split further by district and content squads by lead.
    Ties are broken by agent; NULL values rank last.
    """
    parts = []
    for name, table in metrics.items():
        parts.append(
            table.where((F.col("date_granularity") == "month") & F.col("agent").isNotNull()).select(
                "agent", "team", "squad", "district", "lead", "date_reference", F.lit(name).alias("metric"), "metric_value"
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    asc = F.col("metric") == "handle_time"
    order_val = F.when(asc, F.col("metric_value")).otherwise(-F.col("metric_value"))
    u = u.withColumn("_ord", order_val)
    best_first = [F.col("_ord").asc_nulls_last(), F.col("agent").asc()]
    team_t = norm("team")
    sub = F.when(team_t == "fraud", F.col("district")).when(team_t == "content", F.col("lead"))
    team_w = Window.partitionBy("metric", "date_reference", "squad", "_sub").orderBy(*best_first)
    g = ranged_tiles(u, ["metric", "date_reference"], best_first, 4, "quartile").select(
        "agent", "metric", "date_reference", F.lit("general").alias("scope"), "quartile"
    )
    t = u.withColumn("_sub", sub).select(
        "agent", "metric", "date_reference", F.lit("team").alias("scope"), F.ntile(4).over(team_w).alias("quartile")
    )
    return g.unionByName(t)


def group_occupancy(slots: DataFrame, bench: DataFrame, levels: Sequence[str] = ("squad", "district")) -> DataFrame:
    """Pooled occupancy percent per group over the largest cohort benchmark of the bucket's months."""
    from workmetrics.plans.metrics import attach_occupancy_benchmark

    scored = attach_occupancy_benchmark(slots, bench)
    out = None
    for level in levels:
        agg = aggregate_by_grain(
            scored, {"_occ": F.col("occupancy_minutes"), "_req": F.col("required_minutes")},
            key=[level], dims=(), maxes={"_bench": F.col("benchmark")},
        )
        pct = ratio_value("_occ", "_req")
        value = F.when(F.col("_bench") != 0, 100.0 * pct / F.col("_bench"))
        m = to_metric(agg, "normalized_occupancy", pct, F.col("_bench"), value)
        out = m if out is None else out.unionByName(m)
    return out


def group_index(group_components: Mapping[str, DataFrame], roster: DataFrame, cutover: dt.date = policy.CUTOVER) -> DataFrame:
    """Agent index recomputed for squads and districts from pooled group components.

    Each group is scored with the segment of its most frequent team, using
    the same curves and dated component lists as the agent index.
    """
    out = None
    for level in ("squad", "district"):
        parts = []
        for comp, table in group_components.items():
            parts.append(
                table.where(F.col(level).isNotNull()).select(
                    F.col(level).alias("_g"), *BUCKET, F.lit(comp).alias("component"), "metric_value"
                )
            )
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        teams = (
            roster.where(F.col("team").isNotNull() & F.col(level).isNotNull())
            .groupBy(F.col(level).alias("_g"))
            .agg(F.mode("team", deterministic=True).alias("_team"))
        )
        g = u.groupBy("_g", *BUCKET).agg(
            F.max((F.col("component") == "adherence").cast("int")).alias("_has_adh"),
            *[F.max(F.when(F.col("component") == c, F.col("metric_value"))).alias(f"v_{c}") for c in COMPONENTS],
        ).where((F.col("_has_adh") == 1) & composite_grain_filter(cutover)).join(teams, "_g", "left")
        g = g.withColumn("segment", segment(F.col("_team"))).withColumn("_era", era_date())
        num = F.lit(0.0)
        den = F.lit(0.0)
        for seg, comps in SEGMENT_COMPONENTS.items():
            for comp, since in comps:
                curve, zero_if_missing = COMPONENTS[comp]
                score = curve(F.col(f"v_{comp}"))
                if zero_if_missing:
                    score = F.coalesce(score, F.lit(0.0))
                applies = F.col("segment") == seg
                if since is not None:
                    applies = applies & (F.col("_era") >= lit_date(since))
                use = applies & score.isNotNull()
                num = num + F.when(use, score).otherwise(0.0)
                den = den + F.when(use, 1.0).otherwise(0.0)
        m = to_metric(g.withColumn(level, F.col("_g")), "group_index", num, den, ratio_value(num, den, 1.0))
        out = m if out is None else out.unionByName(m)
    return out


# Scorecard ------------------------------------------------------------------


def scorecard(
    tables: Sequence[DataFrame],
    roster: DataFrame,
    squad_teams: Mapping[str, str] | None = None,
) -> DataFrame:
    """All metric rows in one table with a display team per row.

    The display team is the row's team; else the team of its squad from a
    fixed list; else the most frequent team among roster rows of the bucket's
    month that share the row's first populated dimension of squad, manager,
    lead and district. A populated dimension whose lookup misses gives NULL.
    """
    squad_teams = policy.SQUAD_DISPLAY_TEAMS if squad_teams is None else squad_teams
    u = tables[0].select(*METRIC_COLUMNS)
    for t in tables[1:]:
        u = u.unionByName(t.select(*METRIC_COLUMNS))
    from workmetrics.plans.roster import modal_team

    modes = modal_team(roster).select(
        F.col("dimension").alias("_dim"), F.col("value").alias("_val"), F.col("month").alias("_mon"),
        F.col("team").alias("_mode_team"),
    )
    first_dim = (
        F.when(F.col("squad").isNotNull(), F.lit("squad"))
        .when(F.col("manager").isNotNull(), F.lit("manager"))
        .when(F.col("lead").isNotNull(), F.lit("lead"))
        .when(F.col("district").isNotNull(), F.lit("district"))
    )
    first_val = F.coalesce("squad", "manager", "lead", "district")
    mapped = F.create_map(*[x for k, v in squad_teams.items() for x in (F.lit(k), F.lit(v))]) if squad_teams else None
    direct = F.col("team")
    if mapped is not None:
        direct = F.coalesce(direct, F.try_element_at(mapped, F.lower("squad")))
    u = u.withColumn("_direct", direct).withColumn("_dim", first_dim).withColumn("_val", first_val).withColumn(
        "_mon", F.trunc("date_reference", "month")
    )
    need = u.where(F.col("_direct").isNull() & F.col("_dim").isNotNull())
    have = u.where(~(F.col("_direct").isNull() & F.col("_dim").isNotNull()))
    resolved = need.join(modes, ["_dim", "_val", "_mon"], "left").withColumn("display_team", F.col("_mode_team"))
    kept = have.withColumn("display_team", F.col("_direct"))
    cols = [*METRIC_COLUMNS, "display_team"]
    return kept.select(*cols).unionByName(resolved.select(*cols))
