"""Rules found by lookup against a plain comparison of every row with every rule, and stored timelines."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from workmetrics.operators import rule_index as RI
from workmetrics.operators import rules as R
from workmetrics.schemas import FEED_SCHEMAS

FACTS = "id INT, agent STRING, lead STRING, squad STRING, team STRING, date DATE, minute INT"


def _rules(rnd: random.Random) -> list[dict]:
    made = []
    for i in range(60):
        first = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randrange(100))
        made.append({
            "rule_id": i, "rule_kind": rnd.choice(["relabel", "exclude_window"]), "approved": "yes", "scope": rnd.choice(["Everyone ", "lead", "squad", "agent"]),
            "agent": rnd.choice(["ANA.X", "bo.y", None]), "lead": rnd.choice([" Lead.A", "lead.b", None]), "squad": rnd.choice(["core", "Cards", None]),
            "team": rnd.choice([None, "", "core, fraud", "social"]), "date_from": str(first),
            "date_to": rnd.choice([str(first + dt.timedelta(days=rnd.randrange(-3, 30))), "9000-01-01", "soon"]),
            "time_from": rnd.choice(["00:00", "09:30"]), "time_to": rnd.choice(["23:59", "12:00", "late"]), "new_label": f"label {i}",
        })
    return made


def _covers(rule, fact) -> bool:
    """The rule in plain Python, for typed rule rows."""
    _, agent, lead, squad, team, date, minute = (v.strip().lower() if isinstance(v, str) else v for v in fact)
    who = {
        "everyone": True, "lead": lead is not None and lead == rule.r_lead, "agent": agent is not None and agent == rule.r_agent,
        "squad": None not in (squad, rule.r_squad) and rule.r_squad in squad,
    }[rule.scope]
    if not who or None in (rule.r_date_from, rule.r_date_to, rule.r_minute_to):
        return False
    in_team = rule.scope == "agent" or not rule.r_teams or team in rule.r_teams
    return in_team and rule.r_date_from <= date <= rule.r_date_to and rule.r_minute_from <= minute < rule.r_minute_to


@pytest.mark.parametrize("shared_limit", [RI.SHARED_RULES_LIMIT, 0])
def test_rules_found_equal_a_comparison_of_all_pairs(spark, monkeypatch, shared_limit):
    monkeypatch.setattr(RI, "SHARED_RULES_LIMIT", shared_limit)
    rnd = random.Random(3)
    facts = [
        (i, rnd.choice(["ana.x", "Bo.Y ", None]), rnd.choice(["lead.a", "LEAD.B", None]), rnd.choice(["core-cards", "social-dm", None]),
         rnd.choice(["core", "Social", None]), dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randrange(150)), rnd.randrange(0, 1440, 30))
        for i in range(300)
    ]
    typed = R.typed_rules(spark.createDataFrame(_rules(rnd), FEED_SCHEMAS["adjustment_rule"]))
    found = RI.with_rules(spark.createDataFrame(facts, FACTS), typed, minute=F.col("minute")).select(
        "id", F.array_sort(F.transform("rules", lambda r: r["rule_id"])).alias("ids"), RI.any_rule("exclude_window").alias("excluded"),
        RI.last_rule_value("relabel", "r_new_label").alias("label"),
    )
    rules = typed.collect()
    want = {}
    for fact in facts:
        hits = [r for r in rules if _covers(r, fact)]
        relabels = [r.rule_id for r in hits if r.rule_kind == "relabel"]
        want[fact[0]] = (sorted(r.rule_id for r in hits), any(r.rule_kind == "exclude_window" for r in hits), f"label {max(relabels)}" if relabels else None)
    assert sum(bool(ids) for ids, _, _ in want.values()) > 100
    assert {r.id: (r.ids, r.excluded, r.label) for r in found.collect()} == want


def test_rules_are_joined_by_name(spark, sf001):
    """No row is compared with every rule of an agent or a lead."""
    facts = spark.createDataFrame([], FACTS)
    rules = R.typed_rules(spark.read.schema(FEED_SCHEMAS["adjustment_rule"]).parquet(f"{sf001}/adjustment_rule.parquet"))
    plan = RI.with_rules(spark.range(10).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in facts.schema)), rules)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_rows_without_a_rule_on_their_day_meet_none(spark):
    """Rules for everyone are listed by day, so a row is not compared with those of other days."""
    blank = dict.fromkeys(("agent", "lead", "squad", "team"))
    sheet = [
        {"rule_id": i, "rule_kind": "relabel", "approved": "yes", "scope": "everyone", **blank, "date_from": day, "date_to": day, "time_from": "00:00", "time_to": "23:59"}
        for i, day in enumerate(["2026-01-01", "2026-01-02", "2026-01-02"])
    ]
    rules = R.typed_rules(spark.createDataFrame(sheet, FEED_SCHEMAS["adjustment_rule"]))
    facts = spark.createDataFrame([(d, None, None, None, None, dt.date(2026, 1, d), 0) for d in (1, 2, 3)], FACTS)
    near = RI._with_shared(facts, rules, "date").select("id", F.coalesce(F.size("_shared_rules"), F.lit(0)))
    assert dict(map(tuple, near.collect())) == {1: 1, 2: 2, 3: 0}


def test_rows_meet_only_rules_of_their_agent_and_day(spark):
    """Rules for one agent are listed by day too; a long-lasting one is listed by name."""
    sheet = [
        {"rule_id": i, "rule_kind": "relabel", "approved": "yes", "scope": "agent", "agent": "ana", "date_from": first, "date_to": last, "time_from": "00:00", "time_to": "23:59"}
        for i, (first, last) in enumerate([("2026-01-01", "2026-01-01"), ("2026-01-02", "2026-01-03"), ("2026-01-03", "2027-01-03")])
    ]
    rules = R.typed_rules(spark.createDataFrame(sheet, FEED_SCHEMAS["adjustment_rule"]))
    facts = spark.createDataFrame([(d, "ana", None, None, None, dt.date(2026, 1, d), 0) for d in (1, 2, 3)], FACTS)
    none = F.lit(None).cast(rules.select(RI._listed(rules)).schema[0].dataType)
    near = RI._with_own(facts.withColumn("_near", none), rules, "agent", "agent", "date").select("id", F.size("_near"))
    assert dict(map(tuple, near.collect())) == {1: 2, 2: 2, 3: 2}
