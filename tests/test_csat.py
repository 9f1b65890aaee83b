"""CSAT per agent comes from answers counted per squad, not from a row for each response and agent."""

from __future__ import annotations

import datetime as dt
from workmetrics.plans import metrics as ME
from workmetrics.plans.build import Build
from workmetrics.plans.roster import monthly_roster
from workmetrics.schemas import FEED_SCHEMAS


def feeds(spark, agents, responses):
    """One squad with some agents, its survey answers, and a rule that waives question q2 for the first agent."""
    day = dt.date(2026, 3, 5)
    roster = [(k, f"a{k}", k, f"a{k}@x", "m", "l", "content", "content-catalog", "west", "active", "morning", day, day) for k in range(agents)]
    answers = [(k, None, "Marzo 2026", "r@x", "Catalog", *[(k + q) % 6 or None for q in range(8)], None) for k in range(responses)]
    rule = {"rule_id": 1, "rule_kind": "waive_component", "approved": "yes", "scope": "agent", "agent": "a0", "date_from": "2026-03-01", "date_to": "2026-03-31", "component": "q2"}
    return (
        monthly_roster(spark.createDataFrame(roster, FEED_SCHEMAS["roster_snapshot"])),
        spark.createDataFrame(answers + answers[:2], FEED_SCHEMAS["csat_response"]),
        spark.createDataFrame([rule], FEED_SCHEMAS["adjustment_rule"]),
    )


def test_build_scores_csat_without_crediting_each_response(spark, odd):
    build = Build(spark, odd)
    scored = {tuple(r) for r in build.csat.collect()}
    assert "csat_facts" not in vars(build)
    assert scored == {tuple(r) for r in ME.csat(build.csat_facts).collect()}
