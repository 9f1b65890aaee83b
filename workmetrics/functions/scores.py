"""Score curves that turn component metrics into index points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workmetrics import policy


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def settled(value: str | Column, decimals: int = policy.TARGET_DECIMALS) -> Column:
    """A metric value rounded for comparison with a discrete target.

    Sums of doubles differ in their last bits with the order in which
    partitions are added, so a value exactly on a target would meet it on one
    cluster layout and miss it on another. Rounded to ``decimals`` places the
    comparison no longer depends on the layout.
    """
    return F.round(_col(value), decimals)


def handle_time_score(h: str | Column) -> Column:
    """100 up to 100; 200 - h up to 200; then 0. NULL stays NULL."""
    x = _col(h)
    return F.when(x.isNull(), None).when(x <= 100, 100.0).when(x <= 200, 200.0 - x).otherwise(0.0)


def capped_score(x: str | Column, cap: float = 100.0) -> Column:
    c = _col(x)
    return F.when(c.isNull(), None).otherwise(F.least(c, F.lit(cap)))


def commendation_score(n: str | Column, target: float = policy.COMMENDATION_TARGET) -> Column:
    """min(n / target, 1) x 100."""
    c = _col(n)
    return F.when(c.isNull(), None).otherwise(F.least(c / F.lit(float(target)), F.lit(1.0)) * 100.0)


def shrinkage_score(x: str | Column, target: str | Column) -> Column:
    """100 up to the target; then 100 + target - x."""
    c, t = _col(x), _col(target)
    return F.when(c.isNull(), None).when(c <= t, 100.0).otherwise(100.0 + t - c)


def targets_met_score(x: str | Column, target: float = policy.TARGETS_MET_TARGET) -> Column:
    """As is below the target; 90 + (x - target) / 3 from it."""
    c = _col(x)
    return F.when(c.isNull(), None).when(settled(c) >= target, 90.0 + (c - target) / 3.0).otherwise(c)


def improved_benchmarks_score(x: str | Column, target: float = policy.IMPROVED_BENCHMARKS_TARGET) -> Column:
    """min(x / (target / 100), 100)."""
    c = _col(x)
    return F.when(c.isNull(), None).otherwise(F.least(c / F.lit(target / 100.0), F.lit(100.0)))


def meets_target(value: str | Column, op: str, threshold: float) -> Column:
    """Whether a value meets a target; NULL never meets it."""
    v = settled(value)
    cond = v >= threshold if op == ">=" else v <= threshold
    return F.coalesce(cond, F.lit(False))
