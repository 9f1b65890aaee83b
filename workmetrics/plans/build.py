"""One lazily built dependency graph of every table, for a folder of raw feeds.

``Build(spark, base)`` reads each feed once and exposes every fact, metric
and composite as a property; each property is computed on first use and the
same DataFrame is reused by everything downstream. With ``materialize=True``
the tables that several later tables read are stored in the
session's checkpoint folder: the monthly roster, the distinct schedule slots with their
connected and occupied time, the jobs and slots that enter benchmarks, and every agent metric. Composite plans then start from stored rows,
not from the whole lineage. A fact read by one metric only is not stored
apart; it runs inside that metric's job.

With ``start`` and ``end`` only facts dated in that period are published and
scored, and feeds are read only as far back as benchmarks and complete facts
need them.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.plans import activity as AC
from workmetrics.plans import benchmarks as BM
from workmetrics.plans import composites as CO
from workmetrics.plans import facts as FA
from workmetrics.plans import metrics as ME
from workmetrics.plans import roster as RO
from workmetrics.plans import targets as TA
from workmetrics.sources.feeds import Feeds
from workmetrics.sources.sinks import store


# Stored tables in dependency order. Tables of one layer depend only on
# earlier layers, so with ``materialize=True`` they are stored by
# concurrent Spark jobs instead of one after another.
STORED_LAYERS: tuple[tuple[str, ...], ...] = (
    ("roster",),
    ("slots",),
    (
        "finished_jobs", "occupancy_slots_adjusted", "sla_compliance", "adherence", "shrinkage",
        "quality", "nps", "csat", "commendations",
    ),
    ("handle_time_raw", "job_benchmarks", "normalized_occupancy"),
)


class Build:
    def __init__(
        self,
        spark: SparkSession,
        base: str,
        start: dt.date | None = None,
        end: dt.date | None = None,
        materialize: bool = False,
    ):
        self.spark = spark
        if (start is None) != (end is None):
            raise ValueError("a period needs both its first and its last day")
        self.feeds = Feeds(spark, base, start, end)
        self.start = start
        self.end = end
        self.materialize = materialize
        self._stored = False
        self._store_lock = threading.Lock()

    def _keep(self, df: DataFrame) -> DataFrame:
        return store(df) if self.materialize else df

    def _dated(self, facts: DataFrame) -> DataFrame:
        """The facts of the build's period."""
        return facts if self.start is None else facts.where(F.col("date").between(F.lit(self.start), F.lit(self.end)))

    def store_layers(self, layers: Sequence[Sequence[str]] = STORED_LAYERS) -> None:
        """Writes the stored tables layer by layer, each layer's tables as concurrent jobs.

        Does nothing unless ``materialize`` is set, and runs once per build.
        """
        with self._store_lock:
            if not self.materialize or self._stored:
                return
            with ThreadPoolExecutor(max_workers=max(len(layer) for layer in layers)) as pool:
                for layer in layers:
                    for _ in pool.map(lambda name: getattr(self, name), layer):
                        pass
            self._stored = True

    # Dimensions and feeds -------------------------------------------------
    @cached_property
    def rules(self) -> DataFrame:
        return self.feeds.adjustment_rule

    @cached_property
    def roster(self) -> DataFrame:
        return self._keep(RO.monthly_roster(self.feeds.roster_snapshot))

    @cached_property
    def slots(self) -> DataFrame:
        """The distinct schedule slots; a stored copy also says how long each was connected and occupied."""
        slots = FA.distinct_slots(self.feeds.slot_schedule)
        return store(self._occupied(self._connected(slots))) if self.materialize else slots

    def _connected(self, slots: DataFrame) -> DataFrame:
        return FA.with_connected_time(slots, self.activity)

    def _occupied(self, slots: DataFrame) -> DataFrame:
        return FA.with_occupied_time(slots, self.feeds.queue_job, self.feeds.offqueue_job, self.roster, self.rules)

    @cached_property
    def activity(self) -> DataFrame:
        return AC.activity_intervals(self.feeds.status_interval, self.feeds.status_change, self.feeds.roster_snapshot)

    # Facts -----------------------------------------------------------------
    @cached_property
    def adherent_slots(self) -> DataFrame:
        connected = self.slots if self.materialize else self._connected(FA.eligible_slots(self.slots))
        return self._dated(FA.adherent_slots(connected, self.roster))

    @cached_property
    def occupied_slots_labelled(self) -> DataFrame:
        occupied = self.slots if self.materialize else self._occupied(FA.eligible_slots(self.slots))
        return FA.occupied_slots_with_labels(occupied, self.roster)

    @cached_property
    def occupied_slots(self) -> DataFrame:
        return self._dated(self.occupied_slots_labelled).select(
            *FA.FACT_DIMS, "date", "slot_time", "activity_type_required", "required_minutes", "occupancy_minutes"
        )

    @cached_property
    def job_facts_full(self) -> DataFrame:
        f = self.feeds
        return FA.job_facts_with_queue(f.queue_job, f.offqueue_job, self.slots, self.roster)

    @cached_property
    def job_facts(self) -> DataFrame:
        return self._dated(self.job_facts_full).select(*FA.JOB_FACT_COLUMNS)

    @cached_property
    def sla_jobs(self) -> DataFrame:
        # A ticket's work before and after the period belongs to it.
        return self._dated(FA.sla_jobs(self.feeds.whole("offqueue_job"), self.feeds.sla_target, self.roster))

    @cached_property
    def shrinkage_slots(self) -> DataFrame:
        return self._dated(FA.shrinkage_slots(self.slots, self.roster))

    @cached_property
    def quality_facts(self) -> DataFrame:
        return self._dated(FA.quality_facts(self.feeds.evaluation, self.roster))

    @cached_property
    def nps_facts(self) -> DataFrame:
        return self._dated(FA.nps_facts(self.feeds.nps_response, self.roster))

    @cached_property
    def commendation_facts(self) -> DataFrame:
        return self._dated(FA.commendation_facts(self.feeds.commendation, self.roster))

    @cached_property
    def csat_facts(self) -> DataFrame:
        return self._dated(FA.csat_facts(self.feeds.csat_response, self.roster, self.rules))

    # Agent metrics ---------------------------------------------------------
    @cached_property
    def adherence(self) -> DataFrame:
        return self._keep(ME.adherence(self.adherent_slots, self.rules))

    @cached_property
    def sla_compliance(self) -> DataFrame:
        return self._keep(ME.sla_compliance(self.sla_jobs))

    @cached_property
    def sla_compliance_partial(self) -> DataFrame:
        return ME.sla_compliance_partial(self.sla_jobs)

    @cached_property
    def finished_jobs(self) -> DataFrame:
        return self._keep(ME.finished_jobs(self.job_facts_full, self.rules))

    @cached_property
    def handle_time_raw(self) -> DataFrame:
        return self._keep(ME.handle_time_raw(self.finished_jobs, self.rules, self._dated))

    @cached_property
    def handle_time(self) -> DataFrame:
        return ME.handle_time(self.handle_time_raw, self.sla_compliance)

    @cached_property
    def handle_time_per_agent(self) -> DataFrame:
        return ME.handle_time_per_agent(self.handle_time_raw, self.sla_compliance)

    @cached_property
    def job_benchmarks(self) -> DataFrame:
        return self._keep(ME.job_benchmarks(self.finished_jobs))

    @cached_property
    def occupancy_slots_adjusted(self) -> DataFrame:
        return self._keep(ME.adjusted_occupied_slots(self.occupied_slots_labelled, self.rules))

    @cached_property
    def occupancy_benchmarks(self) -> DataFrame:
        return ME.occupancy_benchmarks(self.occupancy_slots_adjusted)

    @cached_property
    def normalized_occupancy(self) -> DataFrame:
        return self._keep(ME.normalized_occupancy(self.occupancy_slots_adjusted, self.rules, self._dated))

    @cached_property
    def shrinkage(self) -> DataFrame:
        return self._keep(ME.shrinkage(self.shrinkage_slots, self.rules))

    @cached_property
    def quality(self) -> DataFrame:
        return self._keep(ME.quality(self.quality_facts, self.rules))

    @cached_property
    def nps(self) -> DataFrame:
        return self._keep(ME.nps(self.nps_facts))

    @cached_property
    def csat(self) -> DataFrame:
        f = self.feeds
        return self._keep(ME.csat(self._dated(FA.csat_totals(f.csat_response, self.roster, self.rules))))

    @cached_property
    def commendations(self) -> DataFrame:
        return self._keep(ME.commendations(self.commendation_facts, self.rules))

    @cached_property
    def improved_benchmarks(self) -> DataFrame:
        return self._keep(
            BM.improved_benchmarks(self.job_benchmarks, self.occupancy_slots_adjusted, self.occupancy_benchmarks)
        )

    # Composites ------------------------------------------------------------
    @cached_property
    def component_metrics(self) -> dict[str, DataFrame]:
        self.store_layers()
        return {
            "adherence": self.adherence,
            "handle_time": self.handle_time_per_agent,
            "occupancy": self.normalized_occupancy,
            "commendations": self.commendations,
            "quality": self.quality,
            "nps": self.nps,
            "sla": self.sla_compliance,
            "csat": self.csat,
        }

    @cached_property
    def agent_components(self) -> DataFrame:
        return CO.agent_components(self.component_metrics)

    @cached_property
    def agent_index(self) -> DataFrame:
        return self._keep(CO.index_from_components(self.agent_components))

    @cached_property
    def average_agent_index(self) -> DataFrame:
        return CO.average_index(self.agent_index)

    @cached_property
    def target_metrics(self) -> dict[str, DataFrame]:
        """Agent metric tables that carry a target, handle time with the content team's own rows."""
        self.store_layers()
        return {
            "adherence": self.adherence, "handle_time": self.handle_time_raw, "sla_compliance": self.sla_compliance,
            "normalized_occupancy": self.normalized_occupancy, "quality": self.quality, "csat": self.csat, "nps": self.nps,
            "commendations": self.commendations,
        }

    @cached_property
    def targets_met_rows(self) -> DataFrame:
        return self._keep(TA.targets_met_rows(self.target_metrics))

    @cached_property
    def targets_met(self) -> DataFrame:
        return TA.targets_met(self.targets_met_rows)

    @cached_property
    def improved_benchmark_units(self) -> DataFrame:
        return self._keep(TA.improved_benchmark_units(self.job_benchmarks, self.occupancy_slots_adjusted))

    @cached_property
    def manager_index_rows(self) -> DataFrame:
        self.store_layers()
        return self._keep(
            TA.manager_index_rows(self.shrinkage, self.targets_met_rows, self.average_agent_index, self.improved_benchmark_units)
        )

    @cached_property
    def manager_index(self) -> DataFrame:
        return TA.manager_index(self.manager_index_rows)

    @cached_property
    def agent_metric_tables(self) -> list[DataFrame]:
        self.store_layers()
        return [
            self.adherence, self.handle_time, self.sla_compliance, self.normalized_occupancy, self.shrinkage,
            self.quality, self.nps, self.csat, self.commendations,
        ]

    @cached_property
    def newcomer_ratio(self) -> DataFrame:
        return CO.newcomer_ratio(self.agent_index, self.roster)

    @cached_property
    def average_manager_index(self) -> DataFrame:
        return CO.average_manager_index(self.manager_index)

    @cached_property
    def scorecard(self) -> DataFrame:
        tables = [
            *self.agent_metric_tables, self.sla_compliance_partial, self.agent_index, self.average_agent_index, self.newcomer_ratio,
            self.targets_met, self.manager_index, self.average_manager_index, self.improved_benchmarks,
        ]
        return CO.scorecard(tables, self.roster)

    def named_metrics(self, names: list[str]) -> dict[str, DataFrame]:
        self.store_layers()
        table = {
            "adherence": self.adherence,
            "handle_time": self.handle_time_per_agent,
            "sla_compliance": self.sla_compliance,
            "normalized_occupancy": self.normalized_occupancy,
            "quality": self.quality,
            "nps": self.nps,
            "commendations": self.commendations,
            "csat": self.csat,
            "shrinkage": self.shrinkage.where(F.col("agent").isNotNull()),
            "agent_index": self.agent_index,
        }
        return {n: table[n] for n in names}
