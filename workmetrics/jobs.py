"""Job entry points: one function per published table or report, each taking
``(spark, feeds_dir)`` where ``feeds_dir`` holds one Parquet dataset per raw feed.

Jobs that publish a table write the current copy, a run-tagged history
partition and a registry row under ``<spark.checkpoint.dir>/warehouse`` and
return the published rows. The run id comes from ``spark.workmetrics.run_id``
when set, else one id is made per session, so reruns in a session replace
their own history.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.plans import activity as AC
from workmetrics.plans import audit as AU
from workmetrics.plans import benchmarks as BM
from workmetrics.plans import composites as CO
from workmetrics.plans import facts as FA
from workmetrics.plans import investigations as IN
from workmetrics.plans import metrics as ME
from workmetrics.plans import reports as RE
from workmetrics.plans import roster as RO
from workmetrics.plans import targets as TA
from workmetrics.plans import workforce as WF
from workmetrics.plans.build import Build
from workmetrics.plans.identity import identity_components as _identity_components
from workmetrics.plans.publish import publish_run_snapshot as _publish, publish_table, replace_period, resolve_period_end
from workmetrics.sources import rule_sheet as RS
from workmetrics.sources.feeds import Feeds, feed_path
from workmetrics.sources.sinks import current_table, scratch_path, shared_dir, store, write_single_csv
from workmetrics.streaming import activity_stream as ST

RUN_ID_CONF = "spark.workmetrics.run_id"


def run_id(spark: SparkSession) -> str:
    rid = spark.conf.get(RUN_ID_CONF, None)
    if not rid:
        rid = "run-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        spark.conf.set(RUN_ID_CONF, rid)
    return rid


def warehouse(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "warehouse")


def published(spark: SparkSession, df: DataFrame, table: str, layer: str = "facts") -> DataFrame:
    """Publishes ``df`` as table ``table`` for this run and returns the stored rows."""
    root = warehouse(spark)
    _publish(df, root, table, run_id(spark), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), layer=layer)
    return current_table(spark, os.path.join(root, "current", table))


# Roster and activity ----------------------------------------------------------


def build_monthly_roster(spark: SparkSession, base: str) -> DataFrame:
    """Monthly roster: latest snapshot per agent and month, active flag, last squad change."""
    return published(spark, Build(spark, base).roster, "monthly_roster", "dimensions")


def build_activity_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Activity intervals keyed by agent with statuses filled from history (whole log)."""
    return published(spark, Build(spark, base).activity, "activity_intervals", "feeds")


def current_actor_ids(spark: SparkSession, base: str) -> DataFrame:
    """Largest actor id per agent and how many it has."""
    return RO.current_actor_ids(Feeds(spark, base).roster_snapshot)


def validity_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Squad validity ranges per agent from the snapshot history."""
    return RO.validity_ranges(Feeds(spark, base).roster_snapshot)


def validity_months(spark: SparkSession, base: str) -> DataFrame:
    """One row per month each squad validity range touches, up to the horizon."""
    return RO.validity_months(RO.validity_ranges(Feeds(spark, base).roster_snapshot))


def modal_team(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent team per squad, manager, lead and district and month."""
    return RO.modal_team(Build(spark, base).roster)


def work_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Continuous work sessions per agent from connected intervals."""
    return AC.work_sessions(Build(spark, base).activity)


def identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of agents and logins linked through roster snapshots."""
    f = Feeds(spark, base)
    return _identity_components(f.roster_snapshot, f.status_interval)


# Fact tables ------------------------------------------------------------------


def build_adherent_slots(spark: SparkSession, base: str) -> DataFrame:
    """Required and adherent minutes per eligible schedule slot."""
    return published(spark, Build(spark, base).adherent_slots, "adherent_slots")


def build_occupied_slots(spark: SparkSession, base: str) -> DataFrame:
    """Occupied minutes per eligible schedule slot."""
    return published(spark, Build(spark, base).occupied_slots, "occupied_slots")


def build_job_facts(spark: SparkSession, base: str) -> DataFrame:
    """Every queue and off-queue job with key, seconds, scheduled flag and roster attributes."""
    return published(spark, Build(spark, base).job_facts, "job_facts")


def build_sla_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Off-queue work per agent, type and ticket against its SLA."""
    return published(spark, Build(spark, base).sla_jobs, "sla_jobs")


def build_shrinkage_slots(spark: SparkSession, base: str) -> DataFrame:
    """Shrinkage flags per schedule slot."""
    return published(spark, Build(spark, base).shrinkage_slots, "shrinkage_slots")


def build_quality_facts(spark: SparkSession, base: str) -> DataFrame:
    """Latest revision of each quality evaluation for active rostered agents."""
    return published(spark, Build(spark, base).quality_facts, "quality_facts")


def build_nps_facts(spark: SparkSession, base: str) -> DataFrame:
    """NPS responses of active rostered agents."""
    return published(spark, Build(spark, base).nps_facts, "nps_facts")


def build_commendation_facts(spark: SparkSession, base: str) -> DataFrame:
    """Commendations with a valid date for active rostered agents."""
    return published(spark, Build(spark, base).commendation_facts, "commendation_facts")


def build_csat_facts(spark: SparkSession, base: str) -> DataFrame:
    """CSAT responses credited to every active agent of the rated squad."""
    return published(spark, Build(spark, base).csat_facts, "csat_facts")


# Agent metrics ----------------------------------------------------------------


def adherence_metric(spark: SparkSession, base: str) -> DataFrame:
    """Agent adherence at six grains."""
    return published(spark, Build(spark, base).adherence, "adherence_metric", "metrics")


def handle_time_metric(spark: SparkSession, base: str) -> DataFrame:
    """Normalised handle time at six grains, content rows replaced by SLA compliance."""
    return published(spark, Build(spark, base).handle_time, "handle_time_metric", "metrics")


def job_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Expected seconds per agent, job key and month."""
    return published(spark, Build(spark, base).job_benchmarks, "job_benchmarks", "metrics")


def sla_compliance_metric(spark: SparkSession, base: str) -> DataFrame:
    """All-or-nothing SLA compliance at six grains."""
    return published(spark, Build(spark, base).sla_compliance, "sla_compliance_metric", "metrics")


def sla_compliance_partial_credit(spark: SparkSession, base: str) -> DataFrame:
    """SLA compliance with partial credit for late work."""
    return Build(spark, base).sla_compliance_partial


def normalized_occupancy_metric(spark: SparkSession, base: str) -> DataFrame:
    """Occupancy over cohort benchmark at six grains."""
    return published(spark, Build(spark, base).normalized_occupancy, "normalized_occupancy_metric", "metrics")


def shrinkage_metric(spark: SparkSession, base: str) -> DataFrame:
    """Shrinkage per agent, manager and lead at six grains."""
    return published(spark, Build(spark, base).shrinkage, "shrinkage_metric", "metrics")


def quality_metric(spark: SparkSession, base: str) -> DataFrame:
    """Mean QA score per agent at six grains."""
    return Build(spark, base).quality


def nps_metric(spark: SparkSession, base: str) -> DataFrame:
    """NPS per agent at six grains."""
    return Build(spark, base).nps


def csat_metric(spark: SparkSession, base: str) -> DataFrame:
    """Content CSAT per agent at six grains."""
    return Build(spark, base).csat


def commendations_metric(spark: SparkSession, base: str) -> DataFrame:
    """Distinct commended cases per agent at six grains."""
    return Build(spark, base).commendations


def content_duration_handle_time(spark: SparkSession, base: str) -> DataFrame:
    """Content handle time counted by tickets over a trailing five-month benchmark."""
    b = Build(spark, base)
    return ME.content_duration_handle_time(b.job_facts_full, b.feeds.offqueue_job)


def occupancy_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Cohort occupancy benchmark per month, district and shift."""
    return Build(spark, base).occupancy_benchmarks.select("month", "district", "shift", "squads", "benchmark")


def group_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Pooled occupancy per squad and district over the largest cohort benchmark."""
    b = Build(spark, base)
    slots = ME.suppress_contribution(b.occupancy_slots_adjusted, b.rules)
    return CO.group_occupancy(slots, b.occupancy_benchmarks)


# Benchmarks -------------------------------------------------------------------


def benchmark_trend(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month benchmark improvement per job key, squad, district and manager."""
    return BM.benchmark_trend(Build(spark, base).job_benchmarks)


def improved_benchmarks_metric(spark: SparkSession, base: str) -> DataFrame:
    """Share of improved job and occupancy benchmarks per manager and month."""
    return Build(spark, base).improved_benchmarks


def weekly_improved_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Improved-benchmark rows repeated for every week whose Monday is in the month."""
    return BM.weekly_improved_benchmarks(Build(spark, base).improved_benchmarks)


def handle_time_without_replacement(spark: SparkSession, base: str) -> DataFrame:
    """Handle time of every agent before the content team's rows give way to SLA rows, which ``replaced`` marks."""
    replaced = F.coalesce(F.lower("team") == "content", F.lit(False))
    return Build(spark, base).handle_time_raw.withColumn("replaced", replaced)


def occupied_slot_labels(spark: SparkSession, base: str) -> DataFrame:
    """Occupied slots with their id and scheduled label, to audit what label rules change."""
    return Build(spark, base).occupied_slots_labelled.select(
        "slot_id", *FA.FACT_DIMS, "date", "slot_time", "activity_type_required", "activity_label", "required_minutes", "occupancy_minutes"
    )


# Workforce reports --------------------------------------------------------------


def squad_workload(spark: SparkSession, base: str) -> DataFrame:
    """Monthly jobs and handled time per squad, by the agent's squad when the month began."""
    f = Feeds(spark, base)
    return WF.squad_workload(f.queue_job, f.offqueue_job, RO.validity_ranges(f.roster_snapshot))


def roster_with_static_months(spark: SparkSession, base: str) -> DataFrame:
    """Monthly roster with the content team's current state in every known month."""
    return WF.roster_with_static_months(Build(spark, base).roster)


def interval_staffing(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled, connected and working agents per squad and half hour."""
    b = Build(spark, base)
    f = b.feeds
    return WF.interval_staffing(f.slot_schedule, b.activity, f.queue_job, f.offqueue_job, b.roster)


def case_journeys(spark: SparkSession, base: str) -> DataFrame:
    """How each case passed from agent to agent."""
    return WF.case_journeys(Feeds(spark, base).case_assignment)


def unrostered_activity(spark: SparkSession, base: str) -> DataFrame:
    """Work that metrics leave out because its agent has no active roster row that month."""
    b = Build(spark, base)
    names = ("slot_schedule", "queue_job", "offqueue_job", "evaluation", "nps_response", "commendation")
    return WF.unrostered_activity({n: getattr(b.feeds, n) for n in names}, b.roster)


# Composites -------------------------------------------------------------------


def agent_index(spark: SparkSession, base: str) -> DataFrame:
    """Composite agent index."""
    return Build(spark, base, materialize=True).agent_index


def waive_components(spark: SparkSession, base: str) -> DataFrame:
    """Agent index with approved component waivers removed."""
    b = Build(spark, base, materialize=True)
    return CO.waive_components(b.agent_components, b.rules)


def average_agent_index(spark: SparkSession, base: str) -> DataFrame:
    """Mean agent index per segment, manager and lead."""
    return Build(spark, base, materialize=True).average_agent_index


def targets_met(spark: SparkSession, base: str) -> DataFrame:
    """Targets met over targets held per manager and segment, with segment totals."""
    return Build(spark, base, materialize=True).targets_met


def targets_met_rows(spark: SparkSession, base: str) -> DataFrame:
    """Targets held and met per component for every manager and lead, with segment totals."""
    return Build(spark, base, materialize=True).targets_met_rows


def improved_benchmark_units(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark that core and fraud managers are judged on, beside that of the month before."""
    return Build(spark, base).improved_benchmark_units


def manager_index_rows(spark: SparkSession, base: str) -> DataFrame:
    """Manager index with the score of each component."""
    return Build(spark, base, materialize=True).manager_index_rows


def group_manager_index(spark: SparkSession, base: str) -> DataFrame:
    """Manager index of whole squads and districts, whoever manages them."""
    b = Build(spark, base, materialize=True)
    return TA.group_manager_index(b.shrinkage, b.target_metrics, b.agent_index, b.improved_benchmark_units)


def newcomer_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Newcomers' mean index over tenured agents' mean."""
    return Build(spark, base, materialize=True).newcomer_ratio


def manager_index(spark: SparkSession, base: str) -> DataFrame:
    """Composite manager index."""
    return Build(spark, base, materialize=True).manager_index


def average_manager_index(spark: SparkSession, base: str) -> DataFrame:
    """Mean manager index per lead."""
    return Build(spark, base, materialize=True).average_manager_index


def weighted_manager_index(spark: SparkSession, base: str) -> DataFrame:
    """Content manager index with dated weights."""
    b = Build(spark, base, materialize=True)
    return CO.weighted_manager_index(b.shrinkage, b.targets_met, b.average_agent_index)


def group_index(spark: SparkSession, base: str) -> DataFrame:
    """Agent index recomputed from squad- and district-level pooled components."""
    b = Build(spark, base, materialize=True)
    pooled = CO.group_rollup(
        b.adherence.unionByName(b.handle_time).unionByName(b.quality).unionByName(b.nps).unionByName(b.sla_compliance)
        .unionByName(b.csat)
    )
    slots = ME.suppress_contribution(b.occupancy_slots_adjusted, b.rules)
    occ = CO.group_occupancy(slots, b.occupancy_benchmarks)
    comm = CO.group_commendation_totals(b.commendations).withColumn(
        "metric_value", F.col("numerator") / (F.col("denominator") / policy.COMMENDATION_TARGET)
    )
    comps = {
        "adherence": pooled.where(F.col("metric") == "adherence"),
        "handle_time": pooled.where(F.col("metric") == "handle_time"),
        "quality": pooled.where(F.col("metric") == "quality"),
        "nps": pooled.where(F.col("metric") == "nps"),
        "sla": pooled.where(F.col("metric") == "sla_compliance"),
        "csat": pooled.where(F.col("metric") == "csat"),
        "occupancy": occ,
        "commendations": comm,
    }
    return CO.group_index(comps, b.roster)


def share_on_target(spark: SparkSession, base: str) -> DataFrame:
    """Share of distinct agents on target per metric, manager and lead."""
    b = Build(spark, base, materialize=True)
    return CO.share_on_target(
        b.named_metrics(["adherence", "handle_time", "sla_compliance", "normalized_occupancy", "quality", "nps", "commendations"])
    )


def lead_shrinkage_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of managers at or under the shrinkage target per lead."""
    b = Build(spark, base)
    base_slots = ME.adjusted_shrinkage_slots(b.shrinkage_slots, b.rules)
    managers = ME.weighted_levels(base_slots, {"_num": F.col("shrinkage_flag"), "_den": F.lit(1)}, "shrinkage", levels=("manager",))
    return CO.lead_shrinkage_share(managers)


def group_ratio_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Squad and district roll-ups of ratio metrics."""
    b = Build(spark, base, materialize=True)
    m = b.named_metrics(["adherence", "handle_time", "sla_compliance", "quality", "nps", "shrinkage"])
    u = None
    for t in m.values():
        u = t if u is None else u.unionByName(t)
    return CO.group_rollup(u)


def group_commendation_totals(spark: SparkSession, base: str) -> DataFrame:
    """Squad and district commendation totals."""
    return CO.group_commendation_totals(Build(spark, base).commendations)


def metric_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Quartile ranks of monthly metrics, overall and within squad."""
    b = Build(spark, base, materialize=True)
    return CO.metric_quartiles(
        b.named_metrics(["adherence", "handle_time", "sla_compliance", "normalized_occupancy", "quality", "agent_index"])
    )


def performance_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Every metric row in one table with a display team."""
    return published(spark, Build(spark, base, materialize=True).scorecard, "performance_scorecard", "composites")


# Rules, checks and reports ----------------------------------------------------


def validate_rules(spark: SparkSession, base: str) -> DataFrame:
    """Validation findings for the exception rule sheet."""
    return RS.validate_rules(Feeds(spark, base).adjustment_rule)


def sync_rule_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publishes typed rule tables per kind (lenient: kinds with an invalid row keep their last copy)."""
    return RS.sync_rule_tables(Feeds(spark, base).adjustment_rule, os.path.join(warehouse(spark), "rules"), strict=False)


def feed_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Declared data-quality checks over every raw feed."""
    f = Feeds(spark, base)
    return AU.feed_quality_checks({name: spark.read.parquet(feed_path(f.base, name)) for name in AU.FEED_SPECS})  # with the columns that the files have


def quarantine_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Splits each feed into valid and quarantined rows and stores both."""
    f = Feeds(spark, base)
    return AU.quarantine_feed_rows({name: getattr(f, name) for name in AU.FEED_SPECS}, scratch_path(spark, "quarantine"))


def metric_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the adherence metric table."""
    return AU.metric_profile(Build(spark, base).adherence)


def agent_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily hours, adherence and absences for every rostered agent, also written as one CSV."""
    b = Build(spark, base)
    report = store(RE.agent_report(b.adherence, b.rules, RE.agents_of(b.roster)))
    write_single_csv(report, scratch_path(spark, "agent_report"), stored=True)
    return report


def days_off(spark: SparkSession, base: str) -> DataFrame:
    """Agent-days of time off with nothing else but lunch."""
    f = Feeds(spark, base)
    return RE.days_off(f.slot_schedule, f.roster_snapshot)


def scheduled_hours_per_job_day(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled flag and hours per agent, day and job activity type."""
    f = Feeds(spark, base)
    return RE.scheduled_hours_per_job_day(f.queue_job, f.slot_schedule)


def exclude_windows(spark: SparkSession, base: str) -> DataFrame:
    """Schedule slots outside approved exclusion windows."""
    b = Build(spark, base)
    return RE.exclude_windows(b.feeds.slot_schedule, b.roster, b.rules)


def exclude_queues(spark: SparkSession, base: str) -> DataFrame:
    """Queue jobs outside approved queue exclusions."""
    b = Build(spark, base)
    return RE.exclude_queue_jobs(b.feeds.queue_job, b.roster, b.rules)


def exclude_job_text(spark: SparkSession, base: str) -> DataFrame:
    """Job facts outside approved job-text exclusions."""
    b = Build(spark, base)
    return RE.exclude_job_text_rows(b.job_facts, b.rules)


def backfill_missing_slots(spark: SparkSession, base: str) -> DataFrame:
    """The schedule with approved missing-day patterns appended as slots."""
    f = Feeds(spark, base)
    return RE.backfill_missing_slots(f.slot_schedule, f.adjustment_rule)


def exclude_reassigned_slots(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled slot counts after removing temporarily reassigned agents' slots."""
    f = Feeds(spark, base)
    return RE.exclude_reassigned_slots(f.slot_schedule, f.adjustment_rule)


def resolve_agent_keys(spark: SparkSession, base: str) -> DataFrame:
    """Agent key of every feed row that carries an email."""
    f = Feeds(spark, base)
    return RE.resolve_agent_keys(
        {
            "evaluation": (f.evaluation, "agent_email"),
            "nps_response": (f.nps_response, "agent_email"),
            "commendation": (f.commendation, "agent_email"),
            "csat_response": (f.csat_response, "requested_by"),
        }
    )


def link_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Ticket number of every off-queue job."""
    return RE.link_tickets(Feeds(spark, base).offqueue_job)


def approx_distinct_cases(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct NPS and commended cases per squad and month."""
    b = Build(spark, base)
    return RE.approx_distinct_cases(b.nps_facts, b.commendation_facts)


def approx_handle_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p90 handle seconds per job key and month."""
    return RE.approx_handle_time_quantiles(Build(spark, base).job_facts)


# Investigations ---------------------------------------------------------------


def adherence_loss(spark: SparkSession, base: str) -> DataFrame:
    """Where each agent's scheduled time went per month, by what their status said instead of connected."""
    b = Build(spark, base)
    f = b.feeds
    activity = AC.activity_intervals(f.status_interval, f.status_change, f.roster_snapshot, keep=["interval_id"])
    return IN.adherence_loss(IN.scored_slots(f.slot_schedule, b.roster, b.rules), activity)


def metric_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Agent-days whose adherence changed after publication because status rows arrived late."""
    b = Build(spark, base)
    f = b.feeds
    versions = AC.activity_intervals(
        f.status_interval, f.status_change, f.roster_snapshot, keep=["ingested_at", "replaced_at"], versions=AC.dated_versions
    )
    return IN.metric_restatements(IN.scored_slots(f.slot_schedule, b.roster, b.rules), versions)


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    """What every approved exception rule touches, and how much of it no other rule does."""
    b = Build(spark, base)
    return IN.rule_coverage(b.feeds.slot_schedule, b.feeds.queue_job, b.job_facts, b.roster, b.rules)


def agent_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything recorded about each agent's day in order, stored so that one day is found without reading the rest."""
    f = Feeds(spark, base)
    activity = AC.activity_intervals(f.status_interval, f.status_change, f.roster_snapshot, keep=["interval_id"])
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return published(spark, IN.agent_timeline(f.slot_schedule, activity, f.queue_job, f.offqueue_job, f.case_assignment, files), "agent_timeline")


# Publishing and refresh -------------------------------------------------------


def publish_run_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Publishes the monthly roster as current copy plus run history; returns the registry row."""
    roster = Build(spark, base).roster
    return _publish(roster, warehouse(spark), "monthly_roster", run_id(spark),
                    dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), layer="dimensions")


#: Tables that can be rebuilt for a period: the driving feed and its date.
REBUILDS = {
    "adherent_slots": ("slot_schedule", "date"),
    "job_facts": ("queue_job", "date"),
    "quality_facts": ("evaluation", "to_date(created_at)"),
    "nps_facts": ("nps_response", "case_closed_date"),
}


def rebuild_table(spark: SparkSession, base: str, table: str, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Replaces the rows of [start, end] in a published fact table; a missing end is the newest date of its driving feed.

    Rows outside the period stay as they are. Returns the period and its number of rows.
    """
    feed, date = REBUILDS[table]
    end = end or resolve_period_end(getattr(Feeds(spark, base), feed), F.expr(date))
    rows = getattr(Build(spark, base, start, end), table)
    stored = published(spark, replace_period(spark, warehouse(spark), table, rows, start, end), table)
    n = stored.where(F.col("date").between(F.lit(start), F.lit(end))).count()
    return spark.createDataFrame([(table, start, end, n)], "table_name STRING, period_start DATE, period_end DATE, row_count BIGINT")


def rebuild_to_latest(spark: SparkSession, base: str) -> DataFrame:
    """Rebuilds every slot, job, evaluation and NPS fact table from the first loaded day to the newest."""
    out = None
    for table, (feed, date) in REBUILDS.items():
        start = getattr(Feeds(spark, base), feed).agg(F.min(F.expr(date))).first()[0]
        if start is None:
            raise ValueError(f"the driving feed is empty: {feed}")
        r = rebuild_table(spark, base, table, start)
        out = r if out is None else out.unionByName(r)
    return out


#: Published tables in dependency order: layer, table name, the build's table.
REFRESHED = (
    ("dimensions", "monthly_roster", "roster"), ("feeds", "activity_intervals", "activity"),
    *(("facts", name, name) for name in (
        "adherent_slots", "occupied_slots", "job_facts", "sla_jobs", "shrinkage_slots", "quality_facts", "nps_facts", "commendation_facts", "csat_facts",
    )),
    *(("metrics", f"{name}_metric", name) for name in (
        "adherence", "sla_compliance", "handle_time", "normalized_occupancy", "shrinkage", "quality", "nps", "csat", "commendations", "improved_benchmarks",
    )),
    ("metrics", "job_benchmarks", "job_benchmarks"),
    *(("composites", name, name) for name in (
        "agent_index", "average_agent_index", "newcomer_ratio", "targets_met", "manager_index", "average_manager_index", "scorecard",
    )),
)


def refresh(b: Build, root: str) -> DataFrame:
    """Publishes every table of a build under one run id and returns the registry rows of the run.

    Later tables are made from the published rows of earlier ones, so each is computed once.
    """
    ts, written = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None
    for layer, name, table in REFRESHED:
        if table == "job_facts":  # published without the queue, which later tables need, so whole rows are stored apart
            b.job_facts_full = store(b.job_facts_full)
        stored, row = publish_table(getattr(b, table), root, name, run_id(b.spark), ts, b.start, b.end, layer)
        setattr(b, table, stored)
        written = row if written is None else written.unionByName(row)
    return written


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Builds and publishes every feed, fact, metric and composite in dependency order
    under one run id; returns the registry rows of the run."""
    return refresh(Build(spark, base, materialize=True), warehouse(spark))


def period_metrics(
    spark: SparkSession, base: str, start: dt.date = dt.date(2026, 3, 1), end: dt.date = dt.date(2026, 3, 31)
) -> DataFrame:
    """All tables of one period, published; returns the agents' metric rows.

    Scans reach back only as far as benchmarks need. Handle time keeps the
    content team's own rows.
    """
    b = Build(spark, base, start, end, materialize=True)
    refresh(b, os.path.join(warehouse(spark), "periods", f"{start}_{end}"))
    tables = [b.adherence, b.handle_time_raw, b.sla_compliance, b.normalized_occupancy, b.shrinkage, b.quality, b.nps, b.csat, b.commendations]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows.where(F.col("agent").isNotNull())


# Streaming --------------------------------------------------------------------


def streaming_connected_time(spark: SparkSession, base: str) -> DataFrame:
    """Connected seconds per agent and local day from the status log read as a stream."""
    f = Feeds(spark, base)
    return ST.streaming_connected_time(
        spark, feed_path(base, "status_interval"), f.status_change, f.roster_snapshot, scratch_path(spark, "stream-activity")
    )


def streaming_queue_load(spark: SparkSession, base: str) -> DataFrame:
    """Queue jobs, finished jobs and handled seconds per queue and hour from a stream."""
    return ST.streaming_queue_load(spark, feed_path(base, "queue_job"), scratch_path(spark, "stream-queue"))
