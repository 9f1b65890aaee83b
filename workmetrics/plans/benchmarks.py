"""Benchmark trends: whether job and occupancy benchmarks improved month over month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.dates import lit_date
from workmetrics.functions.keys import norm
from workmetrics.operators.grains import to_metric

UNIT = ("job_key", "squad", "district", "manager")


def period_over_period(df: DataFrame, keys: tuple[str, ...], value: str, lower_is_better: bool = True) -> DataFrame:
    """Compares each month's value (rounded to 5 places) with the previous available month of the same keys.

    Ties count as improved; a key's first month has no row. NULL keys are
    values of their own. The window is per key over months, bounded by time.
    """
    w = Window.partitionBy(*keys).orderBy("benchmark_month")
    v = F.round(F.col(value), 5)
    out = df.select(*keys, "benchmark_month", v.alias("value")).withColumn(
        "previous_month", F.lag("benchmark_month").over(w)
    ).withColumn("previous_value", F.lag("value").over(w))
    better = F.col("value") <= F.col("previous_value") if lower_is_better else F.col("value") >= F.col("previous_value")
    return out.where(F.col("previous_month").isNotNull()).withColumn("improved", F.coalesce(better, F.lit(False)))


def benchmark_trend(job_benchmarks: DataFrame) -> DataFrame:
    """Per (job key, squad, district, manager): did the monthly benchmark improve (lower is better)?"""
    unit = job_benchmarks.groupBy(*UNIT, "benchmark_month").agg(
        F.max(F.round("expected_seconds", 5)).alias("_v")
    )
    trend = period_over_period(unit, UNIT, "_v", lower_is_better=True)
    return trend.select(*UNIT, "benchmark_month", "previous_month", "value", "previous_value", "improved")


def occupancy_units(occupied_slots: DataFrame, bench: DataFrame) -> DataFrame:
    """Occupancy units per (manager, squad, district, shift, month) with their cohort benchmark."""
    is_content = F.coalesce(norm("team") == "content", F.lit(False))
    units = occupied_slots.select(
        "manager", "squad", "district", "team",
        F.when(is_content, F.lit(None).cast("string")).otherwise(F.col("shift")).alias("shift"),
        F.trunc("date", "month").alias("benchmark_month"),
    ).distinct()
    b = bench.select(F.col("month").alias("_bmm"), F.col("district").alias("_d"), F.col("shift").alias("_s"), "benchmark")
    return units.join(
        b,
        (F.col("benchmark_month") == F.col("_bmm")) & F.col("district").eqNullSafe(F.col("_d"))
        & F.col("shift").eqNullSafe(F.col("_s")),
        "inner",
    ).select(
        F.concat_ws("|", F.lit("occupancy"), F.coalesce("shift", F.lit(""))).alias("job_key"),
        "squad", "district", "manager", "team", "benchmark_month", "benchmark",
    )


def improved_benchmarks(
    job_benchmarks: DataFrame,
    occupied_slots: DataFrame,
    occupancy_bench: DataFrame,
    teams: tuple[str, ...] = ("core", "fraud"),
    until: dt.date = policy.IMPROVED_BENCHMARKS_UNTIL,
) -> DataFrame:
    """Per manager and month: share of distinct units whose benchmark improved.

    Job units improve when their expected seconds fall; occupancy units when
    their cohort benchmark rises. Only core and fraud, only months before
    ``until``, and only (manager, month) pairs that have scored jobs.
    """
    team_ok = F.coalesce(norm("team").isin(*teams), F.lit(False))
    jobs = job_benchmarks.where(team_ok)
    job_trend = benchmark_trend(jobs)
    occ = occupancy_units(occupied_slots.where(team_ok), occupancy_bench)
    occ_unit = occ.groupBy(*UNIT, "benchmark_month").agg(F.max("benchmark").alias("_v"))
    occ_trend = period_over_period(occ_unit, UNIT, "_v", lower_is_better=False)
    both = job_trend.select(*UNIT, "benchmark_month", "improved").unionByName(
        occ_trend.select(*UNIT, "benchmark_month", "improved")
    ).where(F.col("benchmark_month") < lit_date(until))
    gate = jobs.select("manager", "benchmark_month").distinct()
    both = both.join(gate, ["manager", "benchmark_month"], "left_semi")
    unit_id = F.struct(*[F.col(c) for c in UNIT])
    leads = jobs.groupBy("manager", "benchmark_month").agg(F.max("lead").alias("lead"))
    agg = both.groupBy("manager", "benchmark_month").agg(
        F.count_distinct(F.when(F.col("improved"), unit_id)).alias("_num"),
        F.count_distinct(unit_id).alias("_den"),
    ).join(leads, ["manager", "benchmark_month"], "left")
    shaped = agg.withColumnRenamed("benchmark_month", "date_reference").withColumn("date_granularity", F.lit("month"))
    return to_metric(shaped, "improved_benchmarks", "_num", "_den")


def weekly_improved_benchmarks(monthly: DataFrame) -> DataFrame:
    """Week rows repeating the month result for the month of each week's Monday."""
    first_monday = F.date_add(
        F.col("date_reference"), (F.lit(7) - F.dayofweek("date_reference") + F.lit(2)) % 7
    )
    last_day = F.date_sub(F.add_months("date_reference", 1), 1)
    weeks = monthly.withColumn(
        "_weeks", F.sequence(first_monday, last_day, F.expr("INTERVAL 7 DAYS"))
    ).withColumn("date_reference", F.explode("_weeks")).withColumn("date_granularity", F.lit("week"))
    return weeks.drop("_weeks")
