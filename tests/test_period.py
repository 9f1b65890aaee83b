"""Builds of one period against the full build, and a worked example of staffing by half hour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workmetrics.plans import workforce as WF
from workmetrics.plans.build import Build
from workmetrics.sources.feeds import Feeds

START, END = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
METRICS = ("adherence", "handle_time_raw", "sla_compliance", "normalized_occupancy", "shrinkage", "quality", "nps", "csat", "commendations")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_a_month_equals_that_month_of_the_full_build(spark, request, tables):
    base = request.getfixturevalue(tables)
    one, full = Build(spark, base, START, END), Build(spark, base)
    for name in METRICS:
        march = F.col("date_reference").between(F.lit(START), F.lit(END)) & F.col("date_granularity").isin("day", "month") & F.col("agent").isNotNull()
        rows = []
        for b in (one, full):
            found = getattr(b, name).where(march).toPandas()
            rows.append(sorted(found.round(8).astype(str).itertuples(index=False, name=None)))
        assert rows[0] == rows[1] and (rows[0] or name == "csat"), name
    dates = one.adherent_slots.agg(F.min("date"), F.max("date")).first()
    assert START <= dates[0] and dates[1] <= END


def test_a_period_reaches_the_scans(spark, sf001):
    """Jobs of October, the first month that benchmarks of March need, are read; those of September are not."""
    feeds = Feeds(spark, sf001, START, END)
    for name, column, low in (("slot_schedule", "date", "2026-01-30"), ("queue_job", "date", "2025-09-29"), ("status_interval", "next_event_ts", "2026-02-27")):
        plan = getattr(feeds, name)._jdf.queryExecution().executedPlan().toString()
        pushed = plan.split("PushedFilters: ")[1].split("]")[0]
        assert f"GreaterThanOrEqual({column},{low}" in pushed
    with pytest.raises(ValueError):
        Build(spark, sf001, START)


def test_a_missing_feed_of_rules_has_no_rows(spark, tmp_path):
    assert Feeds(spark, str(tmp_path)).adjustment_rule.count() == 0


def test_interval_staffing(spark):
    """From 08:00: a is scheduled twice and connected until 08:30 sharp, b works without a slot, c has no roster row."""
    eight = int(dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc).timestamp())
    utc = eight + 6 * 3600
    slots = spark.createDataFrame([("a", eight, None), ("a", eight + 1800, "AVAILABLE"), ("b", eight, "LUNCH"), ("c", eight, "AVAILABLE")],
                                  "agent string, slot_start_local_unix long, activity_label string")
    activity = spark.createDataFrame([("a", utc, utc + 1800, "available"), ("a", utc + 60, utc + 90, "available"), ("a", utc + 1800, None, "available"), ("b", utc, utc + 9, "lunch")],
                                     "agent string, start_unix long, end_unix long, status string").withColumn("active_jobs", F.lit(0)).withColumn("event_ts", F.timestamp_seconds("start_unix"))
    jobs = spark.createDataFrame([("b", eight + 1799, eight + 1801), ("b", eight, eight)], "agent string, activity_start_unix long, activity_end_unix long")
    roster = spark.createDataFrame([(a, dt.date(2026, 3, 1), "s", "active", True) for a in "ab"], "agent string, snapshot_month date, squad string, status string, is_active boolean")
    for c in ("manager", "lead", "team", "district", "shift"):
        roster = roster.withColumn(c, F.lit("x"))
    found = {r["interval_start"].strftime("%H:%M"): tuple(r)[2:] for r in WF.interval_staffing(slots, activity, jobs, jobs.limit(0), roster).collect()}
    assert found == {"08:00": (1, 1, 1, 0), "08:30": (1, 0, 1, 1)}
