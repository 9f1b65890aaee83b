"""Agent metrics at six calendar grains, each returned in the shared metric table shape."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.dates import lit_date
from workmetrics.functions.keys import norm, normalize_queue
from workmetrics.operators import rules as R
from workmetrics.operators.grains import aggregate_by_grain, distinct_by_grain, ratio_by_grain, ratio_value, to_metric
from workmetrics.operators.rule_index import any_rule, last_rule_value, with_rules
from workmetrics.plans.facts import FACT_DIMS, shrinkage_flags
from workmetrics.schemas import METRIC_COLUMNS, ORG_DIMENSIONS

def slot_minute(slot_time: str = "slot_time") -> Column:
    """Minute of day of an HH:mm:ss slot time."""
    t = F.col(slot_time)
    return F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int")


SLOT_RULES = ("relabel", "exclude_window", "waive_shrinkage")


def with_slot_rules(facts: DataFrame, rules: DataFrame, kinds: Sequence[str] = SLOT_RULES) -> DataFrame:
    """Slots with the approved rules that cover them, relabelled by the relabel rule with the largest rule_id."""
    found = with_rules(facts, R.typed_rules(rules, kinds), minute=slot_minute())
    return found.withColumn("activity_label", F.coalesce(last_rule_value("relabel", "r_new_label"), "activity_label"))


def productive(label: str = "activity_label") -> Column:
    c = F.col(label)
    return c.isNull() | ~c.isin(*policy.NON_PRODUCTIVE_LABELS)


def productive_slots(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Slots with a productive label once relabelled, without those in an exclusion window."""
    found = with_slot_rules(facts, rules, ("relabel", "exclude_window"))
    return found.where(productive() & ~any_rule("exclude_window")).drop("rules")


def adjusted_adherent_slots(adherent: DataFrame, rules: DataFrame) -> DataFrame:
    """Productive adherent slots after approved relabel and exclusion rules."""
    return productive_slots(adherent, rules)


def adherence(adherent: DataFrame, rules: DataFrame) -> DataFrame:
    """Adherent over required minutes on productive slots, after rules."""
    base = adjusted_adherent_slots(adherent, rules)
    return ratio_by_grain(base, F.col("adherent_minutes"), F.col("required_minutes"), "adherence")


# Handle time ---------------------------------------------------------------


def apply_job_rules(jobs: DataFrame, rules: DataFrame) -> DataFrame:
    """Drops jobs matched by approved exclusion windows (job date and start time),
    queue lists (exact normalised queue) and job texts (substring of key|type)."""
    kinds = ("exclude_window", "exclude_queue", "exclude_job_text")
    minute = F.hour("start_time") * 60 + F.minute("start_time")
    found = with_rules(jobs, R.typed_rules(rules, kinds), minute=minute, any_time=kinds[1:])
    dropped = any_rule("exclude_window") | any_rule("exclude_queue", lists_queue) | any_rule("exclude_job_text", names_job)
    return found.where(~dropped).drop("rules")


def lists_queue(rule: Column) -> Column:
    """Whether a rule's list of queues has the row's queue; both are normalised, and blank entries match nothing."""
    queues = F.transform(F.split(rule["r_queues"], "\n"), normalize_queue)
    queue = normalize_queue(F.col("queue"))
    return (queue != "") & F.array_contains(queues, queue)


def names_job(rule: Column) -> Column:
    """Whether 'job_key|job_type' contains a rule's text, in any case; blank text matches nothing."""
    text = F.lower(F.concat_ws("|", "job_key", "job_type"))
    return (F.trim(rule["r_job_text"]) != "") & F.contains(text, F.lower(rule["r_job_text"]))


def exclude_queues(jobs: DataFrame, rules: DataFrame) -> DataFrame:
    """Drops jobs whose normalised queue equals an entry of a matching queue rule."""
    found = with_rules(jobs, R.typed_rules(rules, ["exclude_queue"]))
    return found.where(~any_rule("exclude_queue", lists_queue)).drop("rules")


def exclude_job_text(jobs: DataFrame, rules: DataFrame) -> DataFrame:
    """Drops jobs whose 'job_key|job_type' contains a matching rule's text (case-insensitive)."""
    found = with_rules(jobs, R.typed_rules(rules, ["exclude_job_text"]))
    return found.where(~any_rule("exclude_job_text", names_job)).drop("rules")


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def job_key_benchmarks(
    jobs: DataFrame,
    trailing_until: dt.date = policy.TRAILING_BENCHMARK_UNTIL,
    months: int = policy.TRAILING_BENCHMARK_MONTHS,
    open_ended: bool = False,
    count_col: Column | None = None,
) -> DataFrame:
    """Expected seconds per (job_key, month): pooled mean duration over all agents.

    Before ``trailing_until`` the pool covers months M-(months-1)..M, from it month
    M alone (or always the trailing window with ``open_ended``). Monthly totals
    are computed once and the trailing sum is a range frame over the month
    index, so no month is joined to every other month.
    """
    n = F.count(F.lit(1)) if count_col is None else count_col
    monthly = jobs.groupBy("job_key", F.trunc("date", "month").alias("benchmark_month")).agg(
        F.sum("duration_seconds").alias("_secs"), n.alias("_jobs")
    )
    w = Window.partitionBy("job_key").orderBy(month_index(F.col("benchmark_month"))).rangeBetween(-(months - 1), 0)
    trailing = F.sum("_secs").over(w) / F.sum("_jobs").over(w)
    alone = F.col("_secs") / F.col("_jobs")
    use_trailing = F.lit(True) if open_ended else F.col("benchmark_month") < lit_date(trailing_until)
    return monthly.select(
        "job_key", "benchmark_month", F.when(use_trailing, trailing).otherwise(alone).alias("expected_seconds")
    )


def finished_jobs(job_facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Finished jobs after rules: those that enter benchmarks."""
    return apply_job_rules(job_facts.where(F.col("status") == "finished"), rules).select(
        *FACT_DIMS, "roster_status", "date", "job_key", "duration_seconds", "scheduled_flag"
    )


def scored_jobs(finished: DataFrame) -> DataFrame:
    return finished.where((F.col("scheduled_flag") == 1) & (F.col("roster_status") == "active"))


def suppress_contribution(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Removes agent-days named by approved suppress_contribution rules (after benchmarks)."""
    found = with_rules(facts, R.typed_rules(rules, ["suppress_contribution"]))
    return found.where(~any_rule("suppress_contribution")).drop("rules")


def handle_time_raw(finished: DataFrame, rules: DataFrame, chosen: Callable[[DataFrame], DataFrame] = lambda jobs: jobs) -> DataFrame:
    """Actual over benchmark-expected seconds per agent and bucket (content rows included).

    All ``finished_jobs`` enter the benchmarks; ``chosen`` picks those that are scored.
    """
    bench = job_key_benchmarks(finished)
    scored = suppress_contribution(scored_jobs(chosen(finished)), rules)
    priced = scored.withColumn("benchmark_month", F.trunc("date", "month")).join(
        bench, ["job_key", "benchmark_month"], "left"
    )
    return ratio_by_grain(priced, F.col("duration_seconds"), F.col("expected_seconds"), "handle_time")


def replace_segment(metric: DataFrame, replacement: DataFrame, team: str = "content", as_metric: str | None = None) -> DataFrame:
    """Swaps one team's rows for replacement rows (NULL-team rows stay)."""
    kept = metric.where(~F.coalesce(F.lower("team") == team, F.lit(False)))
    rep = replacement if as_metric is None else replacement.withColumn("metric", F.lit(as_metric))
    return kept.select(*METRIC_COLUMNS).unionByName(rep.select(*METRIC_COLUMNS))


def handle_time(own: DataFrame, sla_metric: DataFrame) -> DataFrame:
    """Normalised handle time (``handle_time_raw``); the content team's rows are replaced by SLA compliance rows."""
    return replace_segment(own, sla_metric, "content", "handle_time")


def handle_time_per_agent(own: DataFrame, sla_metric: DataFrame) -> DataFrame:
    """Handle time with one row per agent and bucket, for scores built from it.

    Agents outside the content team do SLA work too; where they have a handle
    time of their own, that is their row.
    """
    keys = ["agent", "date_granularity", "date_reference"]
    scored = own.where(~F.coalesce(F.lower("team") == "content", F.lit(False))).select(*keys)
    return replace_segment(own, sla_metric.join(scored, keys, "left_anti"), "content", "handle_time")


def job_benchmarks(finished: DataFrame) -> DataFrame:
    """Expected seconds per (agent, job key, month) among the agent's scored jobs, with org columns."""
    bench = job_key_benchmarks(finished)
    scored = scored_jobs(finished).withColumn("benchmark_month", F.trunc("date", "month"))
    org = F.struct("manager", "lead", "team", "squad", "district")
    per = scored.groupBy("agent", "job_key", "benchmark_month").agg(F.max(org).alias("_org"))
    return per.join(bench, ["job_key", "benchmark_month"], "left").select(
        "agent", "job_key", "benchmark_month",
        *[F.col(f"_org.{c}").alias(c) for c in ("manager", "lead", "team", "squad", "district")],
        "expected_seconds",
    )


def content_duration_handle_time(
    job_facts: DataFrame,
    offqueue: DataFrame,
    per_row_types: tuple[str, ...] = policy.PER_ROW_SLA_TYPES,
    team: str = "content",
) -> DataFrame:
    """Content-team handle time where the job count is distinct tickets (rows for per-row
    types) and the benchmark always pools a trailing five-month window."""
    from workmetrics.functions.keys import ticket_from_text

    per_row = [t.lower().replace(" ", "_") for t in per_row_types]
    tickets = offqueue.dropDuplicates(["job_id"]).select(
        "job_id", ticket_from_text("comment", "ticket_id").alias("_ticket")
    )
    jobs = job_facts.where((F.col("status") == "finished") & (F.col("source") == "offqueue")).join(
        tickets, "job_id", "left"
    )
    jobs = jobs.withColumn(
        "_unit",
        F.when(F.col("job_key").isin(*per_row), F.concat_ws(":", F.lit("job"), F.col("job_id").cast("string")))
        .otherwise(F.concat_ws(":", F.lit("ticket"), F.col("_ticket"))),
    ).where(F.col("_unit").isNotNull())
    bench = job_key_benchmarks(jobs, open_ended=True, count_col=F.count_distinct("_unit"))
    scored = scored_jobs(jobs).where(F.coalesce(F.lower("team") == team, F.lit(False)))
    day = scored.groupBy("agent", "date", "job_key", *FACT_DIMS[1:]).agg(
        F.sum("duration_seconds").alias("_secs"), F.count_distinct("_unit").alias("_units")
    )
    priced = day.withColumn("benchmark_month", F.trunc("date", "month")).join(bench, ["job_key", "benchmark_month"], "left")
    return ratio_by_grain(
        priced, F.col("_secs"), F.col("_units") * F.col("expected_seconds"), "content_duration_handle_time"
    )


# SLA -----------------------------------------------------------------------


def sla_compliance(sla_facts: DataFrame) -> DataFrame:
    """Credited SLA seconds of on-time work over all SLA seconds (all or nothing)."""
    return ratio_by_grain(sla_facts, F.col("sla_met_seconds"), F.col("sla_seconds"), "sla_compliance")


def sla_compliance_partial(sla_facts: DataFrame) -> DataFrame:
    """SLA compliance where late work earns max(0, 2 x SLA - actual) seconds."""
    credit = F.when(F.col("actual_seconds") <= F.col("sla_seconds"), F.col("sla_seconds")).otherwise(
        F.greatest(F.lit(0), 2 * F.col("sla_seconds") - F.col("actual_seconds"))
    )
    return ratio_by_grain(sla_facts, credit, F.col("sla_seconds"), "sla_compliance_partial")


# Occupancy -----------------------------------------------------------------


def adjusted_occupied_slots(occupied: DataFrame, rules: DataFrame, from_date: dt.date = policy.OCCUPANCY_FROM) -> DataFrame:
    """Productive occupied slots from ``from_date`` after approved relabel and exclusion rules."""
    base = occupied.where(F.col("date") >= lit_date(from_date))
    return productive_slots(base, rules)


def _bench_shift() -> tuple[Column, Column]:
    is_content = F.coalesce(norm("team") == "content", F.lit(False))
    return F.when(is_content, F.lit(None).cast("string")).otherwise(F.col("shift")), is_content | F.col("shift").isNotNull()


def occupancy_benchmarks(slots: DataFrame) -> DataFrame:
    """Cohort benchmark per (month, district, shift): unweighted mean of squad occupancy ratios.

    Content ignores shift; rows of other teams with a NULL shift are left out.
    """
    bshift, eligible = _bench_shift()
    squads = (
        slots.where(eligible)
        .groupBy(F.trunc("date", "month").alias("month"), "district", bshift.alias("shift"), "squad")
        .agg(ratio_value(F.sum("occupancy_minutes"), F.sum("required_minutes")).alias("_ratio"))
    )
    return squads.groupBy("month", "district", "shift").agg(
        F.count("_ratio").alias("squads"), F.avg("_ratio").alias("benchmark")
    ).where(F.col("squads") > 0)


def attach_occupancy_benchmark(slots: DataFrame, bench: DataFrame) -> DataFrame:
    """Each slot's cohort benchmark (NULL-safe on district; none for non-content NULL shifts)."""
    bshift, eligible = _bench_shift()
    s = slots.withColumn("_bm", F.trunc("date", "month")).withColumn("_bs", bshift).withColumn("_be", eligible)
    b = bench.select(
        F.col("month").alias("_m"), F.col("district").alias("_d"), F.col("shift").alias("_s"), "benchmark"
    )
    cond = (
        (F.col("_bm") == F.col("_m")) & F.col("district").eqNullSafe(F.col("_d")) & F.col("_bs").eqNullSafe(F.col("_s"))
        & F.col("_be")
    )
    return s.join(b, cond, "left").drop("_bm", "_bs", "_be", "_m", "_d", "_s")


def normalized_occupancy(slots: DataFrame, rules: DataFrame, chosen: Callable[[DataFrame], DataFrame] = lambda slots: slots) -> DataFrame:
    """Occupancy percent over the cohort benchmark; a bucket uses the largest benchmark of its months.

    ``slots`` are ``adjusted_occupied_slots``. All enter the benchmarks; ``chosen`` picks those that are scored.
    """
    bench = occupancy_benchmarks(slots)
    scored = attach_occupancy_benchmark(suppress_contribution(chosen(slots), rules), bench)
    agg = aggregate_by_grain(
        scored,
        {"_occ": F.col("occupancy_minutes"), "_req": F.col("required_minutes")},
        maxes={"_bench": F.col("benchmark")},
    )
    pct = ratio_value("_occ", "_req")
    value = F.when(F.col("_bench") != 0, 100.0 * pct / F.col("_bench"))
    return to_metric(agg, "normalized_occupancy", pct, F.col("_bench"), value)


# Shrinkage -----------------------------------------------------------------


def adjusted_shrinkage_slots(shrink: DataFrame, rules: DataFrame) -> DataFrame:
    """Shrinkage slots after relabel (flags re-derived), exclusions (not system outages)
    and waivers (flags zeroed, slot kept), without lunch and non-required labels."""
    found = with_slot_rules(shrink, rules)
    f = found.where(~any_rule("exclude_window", lambda rule: ~norm(rule["r_note"]).eqNullSafe("system outage"))).withColumn("_waived", any_rule("waive_shrinkage"))
    flags = shrinkage_flags(F.col("activity_label"), F.col("date"))
    for name, flag in zip(("shrinkage_flag", "controllable_flag", "uncontrollable_flag"), flags):
        f = f.withColumn(name, F.when(F.col("_waived"), F.lit(0)).otherwise(flag))
    f = f.drop("_waived", "rules")
    label = F.col("activity_label")
    invalid_from = lit_date(policy.SHRINKAGE_INVALID_FROM)
    drop = (
        (label == "LUNCH")
        | ((label == "INVALID NOTATION") & (F.col("date") < invalid_from))
        | ((label == "TIME OFF") & (F.col("date") >= invalid_from))
    )
    return f.where(~F.coalesce(drop, F.lit(False)))


def weighted_levels(agent_metric_input: DataFrame, sums: dict, metric: str, levels=("manager", "lead"), scale=100.0) -> DataFrame:
    """Roll-ups by manager (with its lead) and by lead: summed numerators over summed denominators."""
    out = None
    for level in levels:
        key = ["lead", "manager"] if level == "manager" else ["lead"]
        agg = aggregate_by_grain(agent_metric_input, sums, key=key, dims=())
        m = to_metric(agg, metric, "_num", "_den", ratio_value("_num", "_den", scale))
        out = m if out is None else out.unionByName(m)
    return out


def shrinkage(shrink: DataFrame, rules: DataFrame) -> DataFrame:
    """Share of scheduled slots that are shrinkage, per agent and rolled up to managers and leads."""
    # Agents, managers and leads are all summed from one aggregate per day.
    daily = adjusted_shrinkage_slots(shrink, rules).groupBy("agent", "date", *ORG_DIMENSIONS).agg(
        F.sum("shrinkage_flag").alias("_num"), F.count(F.lit(1)).alias("_den")
    )
    sums = {"_num": F.col("_num"), "_den": F.col("_den")}
    agent = to_metric(aggregate_by_grain(daily, sums, day_level=False), "shrinkage", "_num", "_den")
    return agent.unionByName(weighted_levels(daily, sums, "shrinkage"))


# Quality, NPS, CSAT, commendations -----------------------------------------


def quality(quality_facts: DataFrame, rules: DataFrame, cutover: dt.date = policy.CUTOVER) -> DataFrame:
    """Mean QA score of the latest revisions, without the content team and blocked scorecards."""
    blocked = R.typed_rules(rules, ["block_evaluation"]).where(F.col("r_component").isNotNull()).select(
        F.col("r_component").alias("_blocked")
    ).distinct()
    base = quality_facts.where(F.col("qa_score").isNotNull()).where(
        ~F.coalesce(norm("team") == "content", F.lit(False))
    )
    early = base.where(F.col("date") < lit_date(cutover))
    late = base.where(~(F.col("date") < lit_date(cutover)))
    early = early.join(F.broadcast(blocked), early["scorecard_id"] == blocked["_blocked"], "left_anti")
    return ratio_by_grain(early.unionByName(late), F.col("qa_score"), F.lit(1), "quality", scale=1.0)


def nps(nps_facts: DataFrame, max_lag_days: int = policy.NPS_MAX_LAG_DAYS) -> DataFrame:
    """(Promoter cases - detractor cases) over scored cases, per agent and bucket."""
    from workmetrics.functions.dates import grain_buckets

    base = nps_facts.where(F.col("survey_response_date") <= F.date_add("date", max_lag_days))
    tagged = base.select(
        "agent", "case_number", "survey_score",
        F.struct(F.col("date").alias("_d"), *[F.col(d) for d in FACT_DIMS[1:]]).alias("_latest"),
        F.inline(grain_buckets(F.col("date"))),
    )
    score = F.col("survey_score")
    cases = tagged.groupBy("agent", "date_granularity", "date_reference", "case_number").agg(
        F.max(F.coalesce(score >= policy.NPS_PROMOTER_MIN, F.lit(False)).cast("int")).alias("_p"),
        F.max(F.coalesce(score <= policy.NPS_DETRACTOR_MAX, F.lit(False)).cast("int")).alias("_d"),
        F.max(score.isNotNull().cast("int")).alias("_s"),
        F.max("_latest").alias("_latest"),
    )
    per = cases.groupBy("agent", "date_granularity", "date_reference").agg(
        (F.sum("_p") - F.sum("_d")).alias("_num"), F.sum("_s").alias("_den"), F.max("_latest").alias("_latest")
    )
    per = per.select("agent", *[F.col(f"_latest.{d}").alias(d) for d in FACT_DIMS[1:]], "date_reference",
                     "date_granularity", "_num", "_den")
    return to_metric(per, "nps", "_num", "_den")


def csat(csat_facts: DataFrame) -> DataFrame:
    """Favourable answers over questions asked, from ``csat_facts`` or their ``csat_totals``."""
    return ratio_by_grain(
        csat_facts, F.coalesce(F.col("promoters"), F.lit(0)), F.coalesce(F.col("number_of_questions"), F.lit(0)), "csat"
    )


def commendations(commendation_facts: DataFrame, rules: DataFrame, target: int = policy.COMMENDATION_TARGET) -> DataFrame:
    """Distinct commended cases per agent and bucket, against a fixed target."""
    outages = R.typed_rules(rules, ["exclude_window"]).where(F.col("scope") == "everyone")
    base = R.drop_matching(commendation_facts, outages, R.date_matches(F.col("date")))
    counted = distinct_by_grain(base, "case_id")
    return to_metric(counted, "commendations", F.col("distinct_count"), F.lit(float(target)), F.col("distinct_count"))
