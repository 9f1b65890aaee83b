"""Worked examples for the metric and composite formulas, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from workmetrics.plans import composites as CO
from workmetrics.plans import metrics as ME
from workmetrics.schemas import METRIC_SCHEMA

DIMS = "agent STRING, manager STRING, lead STRING, team STRING, squad STRING, district STRING, shift STRING"


def _metric(spark, rows):
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def test_nps_examples(spark):
    d = dt.date(2026, 4, 6)
    rows = [(f"c{i}", s) for i, s in enumerate([9, 10, 5, 7, 10])] + [("both", 10), ("both", 3)]
    facts = spark.createDataFrame(
        [("a" if c != "both" else "b", None, None, "social", "s", "x", "m", d, c, d, s) for c, s in rows],
        f"{DIMS}, date DATE, case_number STRING, survey_response_date DATE, survey_score INT",
    )
    out = {r["agent"]: r["metric_value"] for r in ME.nps(facts).where("date_granularity = 'day'").collect()}
    assert out == {"a": 40.0, "b": 0.0}


def test_quality_mean(spark):
    d = dt.date(2026, 4, 6)
    facts = spark.createDataFrame(
        [("a", None, None, "core", "s", "x", "m", d, None, f"e{i}", "t", None, "scorecard", q) for i, q in enumerate([95.0, 93.0, 81.0])],
        f"{DIMS}, date DATE, created_at TIMESTAMP, evaluation_id STRING, team_name STRING, scorecard_id STRING, source STRING, qa_score DOUBLE",
    )
    rules = spark.createDataFrame([], "rule_id BIGINT, rule_kind STRING, approved STRING, scope STRING, agent STRING, lead STRING, "
                                  "squad STRING, team STRING, date_from STRING, date_to STRING, time_from STRING, time_to STRING, "
                                  "new_label STRING, queues STRING, job_text STRING, shift_hours INT, component STRING, "
                                  "day_pattern STRING, note STRING")
    v = ME.quality(facts, rules).where("date_granularity = 'day'").first()["metric_value"]
    assert round(v, 2) == 89.67


def _comp(spark, agent, team, values, date=dt.date(2026, 4, 1)):
    rows = []
    for metric, v in values.items():
        rows.append((agent, "m1", "l1", team, "sq", "d", "morning", date, "month", metric, None, None, v))
    return _metric(spark, rows)


def test_agent_index_main_and_social(spark):
    main = _comp(spark, "a", "core", {"adherence": 99.3, "handle_time": 107.4, "occupancy": 113.2, "quality": 95.0})
    social = _comp(spark, "b", "social", {"adherence": 99.3, "occupancy": 113.2, "quality": 95.0, "nps": 100.0, "commendations": 3.0})
    u = main.unionByName(social)
    metrics = {c: u.where(F.col("metric") == c) for c in ("adherence", "handle_time", "occupancy", "quality", "nps", "commendations", "sla", "csat")}
    out = {r["agent"]: r["metric_value"] for r in CO.agent_index(metrics).collect()}
    assert round(out["a"], 1) == 96.7
    assert round(out["b"], 1) == 90.9


def test_partial_credit(spark):
    facts = spark.createDataFrame(
        [("a", None, None, "content", "s", "x", "m", dt.date(2026, 4, 6), "Catalog Review", "1", 36000, 28800, 0, 0)],
        f"{DIMS}, date DATE, job_type STRING, ticket_id STRING, actual_seconds BIGINT, sla_seconds BIGINT, within_sla INT, sla_met_seconds BIGINT",
    )
    assert ME.sla_compliance(facts).first()["metric_value"] == 0.0
    assert ME.sla_compliance_partial(facts).first()["metric_value"] == 75.0


def test_weighted_rollup(spark):
    rows = [("a", 15, 120), ("b", 30, 120), ("c", 20, 100)]
    slots = []
    for agent, shrink, total in rows:
        for i in range(total):
            slots.append((agent, "m1", "l1", "core", "s", "x", "m", dt.date(2026, 4, 6), f"{i // 2:02d}:{30 * (i % 2):02d}:00",
                          "queue", "AVAILABLE", 1 if i < shrink else 0))
    df = spark.createDataFrame(slots, f"{DIMS}, date DATE, slot_time STRING, activity_type_required STRING, activity_label STRING, shrinkage_flag INT")
    lvl = ME.weighted_levels(df, {"_num": F.col("shrinkage_flag"), "_den": F.lit(1)}, "shrinkage", levels=("manager",))
    assert round(lvl.where("date_granularity = 'day'").first()["metric_value"], 1) == 19.1


def test_own_handle_time_goes_before_sla_row(spark):
    own = _comp(spark, "a", "core", {"handle_time": 104.0}).unionByName(_comp(spark, "c", "content", {"handle_time": 80.0}))
    sla = _comp(spark, "a", "core", {"sla_compliance": 50.0}).unionByName(_comp(spark, "c", "content", {"sla_compliance": 70.0}))
    found = [(r["agent"], r["metric_value"]) for r in ME.handle_time_per_agent(own, sla).collect()]
    assert sorted(found) == [("a", 104.0), ("c", 70.0)]
    assert ME.handle_time(own, sla).count() == 3
