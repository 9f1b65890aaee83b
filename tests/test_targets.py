"""Worked examples of targets met, improved benchmarks and the manager index."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workmetrics.plans import targets as TA
from workmetrics.schemas import METRIC_SCHEMA

JUNE, JULY, MAY, MARCH, FEB, JAN = (dt.date(2026, m, 1) for m in (6, 7, 5, 3, 2, 1))


def metric(spark, name, rows):
    """(agent, manager, lead, team, date, grain, value[, numerator, denominator]) as metric rows."""
    full = [(a, m, l, t, "s", "d", "morning", date, grain, name, *(float(x) for x in (more or (0, 1))), value) for a, m, l, t, date, grain, value, *more in rows]
    return spark.createDataFrame(full, METRIC_SCHEMA)


def targets(spark, **tables):
    names = ("adherence", "handle_time", "quality", "normalized_occupancy", "nps", "commendations", "csat", "sla_compliance")
    return TA.targets_met_rows({n: metric(spark, n, tables.get(n, [])) for n in names})


def found(rows, level="manager", component="all"):
    return {(r["segment"], r["manager"], r["lead"], r["date_reference"], r["date_granularity"]): (r["met"], r["held"], r["value"])
            for r in rows.where((F.col("level") == level) & (F.col("component") == component)).collect()}


def test_targets_held_and_met(spark):
    """NULL values miss their target, a NULL manager is a group, and a team outside the segments drops."""
    rows = targets(
        spark,
        adherence=[("a", "m", "l", "core", JUNE, "month", 96.0), ("b", "m", "l", None, JUNE, "month", 90.0), ("c", None, "l", "FRAUD", JUNE, "month", 95.0),
                   ("x", "m", "l", "quality", JUNE, "month", 99.0)],
        handle_time=[("a", "m", "l", "core", JUNE, "month", 104.0), ("b", "m", "l", None, JUNE, "month", 99.0)],
        quality=[("a", "m", "l", "core", JUNE, "month", None), ("d", "other", "l", "core", JUNE, "month", 99.0)],
        nps=[("a", "m", "l", "core", JUNE, "month", 99.0)],
    ).cache()
    assert found(rows) == {("main", "m", "l", JUNE, "month"): (2, 5, 40.0), ("main", None, "l", JUNE, "month"): (None, None, None)}
    assert found(rows, "lead") == {("main", None, "l", JUNE, "month"): (4, 7, pytest.approx(400 / 7))}
    assert found(rows, component="quality") == {("main", "m", "l", JUNE, "month"): (0, 1, 0.0)}
    assert not found(rows, component="total")


def test_targets_start_on_their_own_dates(spark):
    def held(team, level, date, grain="month"):
        one = [("a", "m", "l", team, date, grain, 100.0)]
        rows = targets(spark, **{n: one for n in ("adherence", "handle_time", "quality", "normalized_occupancy", "nps", "commendations", "csat", "sla_compliance")})
        return {r["component"] for r in rows.where((F.col("level") == level) & ~F.col("component").isin("all", "total")).collect()}

    late_january = dt.date(2026, 1, 26)
    assert held("core", "manager", late_january, "week") == {"adherence", "handle_time"}
    assert held("core", "lead", late_january, "week") == {"adherence", "handle_time", "quality"}
    assert held("core", "manager", FEB) == {"adherence", "handle_time", "quality"} == held("core", "lead", FEB)
    assert held("social", "manager", late_january, "week") == {"adherence", "nps", "commendations", "quality"}
    assert held("content", "manager", JAN) == set() and held("content", "manager", FEB) == {"adherence", "csat"}
    assert held("content", "manager", MARCH) == {"adherence", "csat", "sla_compliance", "normalized_occupancy"}
    assert held("content", "lead", dt.date(2026, 3, 2), "week") == set() != held("content", "lead", dt.date(2026, 7, 6), "week")
    assert held("core", "manager", JUNE, "day") == set() != held("core", "manager", JULY, "day")
    assert held("core", "manager", dt.date(2025, 12, 29), "week") == set()


def test_segment_totals(spark):
    """Social totals sum met and held; content totals average the managers' values."""
    social = [("a", "m", "l", "social", JUNE, "month", 96.0), ("b", "m", "l", "social", JUNE, "month", 1.0), ("c", "n", "l", "social", JUNE, "month", 96.0)]
    rows = targets(spark, adherence=social + [(a, m, lead, "content", date, g, v) for a, m, lead, _, date, g, v in social])
    totals = found(rows, component="total")
    assert totals == {("social", None, None, JUNE, "month"): (2, 3, pytest.approx(200 / 3)), ("content", None, None, JUNE, "month"): (None, None, 75.0)}


def test_improved_benchmark_units(spark):
    """A unit compares with its manager's last earlier month, whatever the squad; the first month has no row."""
    org = "manager string, lead string, team string, squad string, district string"
    jobs = [
        ("m", "l", "Core", "s1", "d", "chat", JAN, 100.0), ("m", "l", "core", "s2", "d", "chat", MARCH, 100.000001), ("m", "l", "core", "s1", "d", "chat", MARCH, 100.000001),
        ("m", "l", "core", "s1", "d", "chat", MAY, 120.0), ("n", "l", "core", "s1", "d", "chat", MARCH, 1.0), ("m", "l", "content", "s1", "d", "mail", MAY, 1.0),
    ]
    slots = [("m", "l", "core", "s1", "d", shift, date, 30.0, minutes) for date, minutes in ((JAN, 15.0), (FEB, 15.0), (MARCH, 12.0)) for shift in ("night", None)]
    units = TA.improved_benchmark_units(
        spark.createDataFrame(jobs, f"{org}, job_key string, benchmark_month date, expected_seconds double"),
        spark.createDataFrame(slots, f"{org}, shift string, date date, required_minutes double, occupancy_minutes double"),
    )
    rows = {(r["manager"], r["squad"], r["month"], r["unit"]): (r["previous_month"], r["improved"]) for r in units.collect()}
    # February has an occupancy benchmark, but no scored job.
    assert rows == {("m", "s1", MARCH, "chat"): (JAN, True), ("m", "s2", MARCH, "chat"): (JAN, True), ("m", "s1", MAY, "chat"): (MARCH, False), ("m", "s1", MARCH, "night"): (FEB, False)}


def test_manager_index_components(spark):
    """23 is the shrinkage target in June: 100 + 23 - 28.7; in July it is 20. In March improved benchmarks count too."""
    dates = (JUNE, JULY, MARCH)
    shrinkage = metric(spark, "shrinkage", [("a", "m", "l", "core", d, "month", 0.0, 28.7, 100) for d in dates] + [("b", "m", "l", "content", JULY, "month", 0.0, 1, 100)])
    sums = spark.createDataFrame([("manager", "main", "m", "l", d, "month", "all", 71.9) for d in dates],
                                 "level string, segment string, manager string, lead string, date_reference date, date_granularity string, component string, value double")
    means = metric(spark, "average_agent_index", [(None, "m", "l", "main", d, "month", 86.6) for d in dates])
    units = spark.createDataFrame([("m", "l", MARCH, True), ("m", "l", MARCH, False)], "manager string, lead string, month date, improved boolean")
    rows = {(r["segment"], r["date_reference"]): r for r in TA.manager_index_rows(shrinkage, sums, means, units).collect()}
    met = 90 + 1.9 / 3
    assert rows["main", JUNE]["metric_value"] == pytest.approx((94.3 + met + 86.6) / 3) and rows["main", JUNE]["improved_score"] is None
    assert rows["main", JULY]["metric_value"] == pytest.approx((91.3 + met + 86.6) / 3)
    assert rows["main", MARCH]["metric_value"] == pytest.approx((91.3 + met + 86.6 + 50 / 0.6) / 4) and rows["main", MARCH]["components"] == 4
    assert rows["content", JULY]["metric_value"] == pytest.approx(100 / 3)
