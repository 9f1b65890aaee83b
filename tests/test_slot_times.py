"""Slots meet activity and jobs where they already are: one shuffle of the schedule serves every later table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workmetrics.operators.grains import ratio_by_grain
from workmetrics.operators.intervals import time_span, with_overlap

DAY = 86_400


@pytest.mark.parametrize("merged", [False, True])
def test_placed_slots_are_matched_alike_without_another_shuffle(spark, merged):
    kinds = ("voice", "chat", None)
    slots = spark.createDataFrame(
        [(k, f"a{k % 3}", kinds[k % 3 - k % 2], DAY - 7200 + 1800 * k) for k in range(24)], "id INT, agent STRING, kind STRING, s BIGINT"
    )
    jobs = spark.createDataFrame(
        [(f"a{k % 4}", kinds[k % 3], DAY - 9000 + 700 * k, DAY - 9000 + 700 * k + (k % 5) * 900) for k in range(60)], "agent STRING, kind STRING, b BIGINT, e BIGINT"
    )
    rest = (["agent", "kind"], "s", 1800, ("b", "e"))
    placed = slots.withColumn("day", time_span(F.col("s"))).repartition("agent", "day").hint("merge")
    found = with_overlap(placed, jobs, *rest, merged=merged, placed="day")
    assert sorted(found.drop("day").collect(), key=str) == sorted(with_overlap(slots, jobs, *rest, merged=merged).collect(), key=str)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_rows_are_repeated_for_grains_after_the_last_shuffle(spark):
    rows = spark.createDataFrame([("a", *"mltsdx", dt.date(2026, 3, 1), 1)], "agent STRING, manager STRING, lead STRING, team STRING, squad STRING, district STRING, shift STRING, date DATE, n INT")
    plan = ratio_by_grain(rows, F.col("n"), F.lit(1), "n")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # printed from the last step to the first
