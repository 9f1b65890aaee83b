"""Multi-grain aggregation into the shared metric table.

One metric row per (entity, grain, bucket). Instead of one aggregate per
grain, rows are reduced to entity-day first (a hash aggregate with map-side
combine), then the days of an entity are brought together, tagged with their six
(grain, bucket) pairs and aggregated once more: two shuffles for all six grains,
neither of which carries a row more than once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.dates import grain_buckets
from workmetrics.schemas import DIMENSIONS, METRIC_COLUMNS, ORG_DIMENSIONS


def aggregate_by_grain(
    df: DataFrame,
    sums: Mapping[str, Column],
    date_col: str = "date",
    key: Sequence[str] = ("agent",),
    dims: Sequence[str] = ORG_DIMENSIONS,
    grains: Sequence[str] = policy.GRAINS,
    day_level: bool = True,
    maxes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum measures per (key, grain, bucket) and attach the latest dimensions.

    The dimensions come from the key's latest input row in the bucket: the
    greatest (date, dims...) tuple, NULLs lowest. ``sums`` maps output names
    to per-row measure expressions. With ``day_level`` the rows are first
    reduced to (key, date, dims).
    """
    key = list(key)
    dims = [d for d in dims if d not in key]
    maxes = dict(maxes or {})
    names = list(sums)
    mnames = list(maxes)
    if day_level:
        base = df.groupBy(*key, date_col, *dims).agg(
            *[F.sum(e).alias(n) for n, e in sums.items()], *[F.max(e).alias(n) for n, e in maxes.items()]
        )
        measure = {n: F.col(n) for n in names + mnames}
    else:
        base = df
        measure = {**sums, **maxes}
    # A key's days are brought together before they are repeated for each grain, so the repeated rows are not shuffled.
    tagged = base.repartition(*key).select(
        *key,
        *[e.alias(n) for n, e in measure.items()],
        F.struct(F.col(date_col).alias("_d"), *[F.col(d) for d in dims]).alias("_latest"),
        F.inline(grain_buckets(F.col(date_col), tuple(grains))),
    )
    out = tagged.groupBy(*key, "date_granularity", "date_reference").agg(
        *[F.sum(n).alias(n) for n in names], *[F.max(n).alias(n) for n in mnames], F.max("_latest").alias("_latest")
    )
    return out.select(
        *key, *[F.col(f"_latest.{d}").alias(d) for d in dims], "date_reference", "date_granularity", *names, *mnames
    )


def ratio_value(num: str | Column, den: str | Column, scale: float = 100.0) -> Column:
    """scale x num / den, NULL unless den > 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, F.lit(scale) * n / d)


def to_metric(
    df: DataFrame, metric: str | Column, num: str | Column, den: str | Column, value: Column | None = None
) -> DataFrame:
    """Shape a frame into the 13 metric columns; missing dimensions become NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    v = ratio_value(n, d) if value is None else value
    cols = []
    for c in DIMENSIONS:
        cols.append(F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    cols += [
        F.col("date_reference").cast("date").alias("date_reference"),
        F.col("date_granularity").cast("string").alias("date_granularity"),
        (F.lit(metric) if isinstance(metric, str) else metric).cast("string").alias("metric"),
        n.cast("double").alias("numerator"),
        d.cast("double").alias("denominator"),
        v.cast("double").alias("metric_value"),
    ]
    return df.select(*cols)


def ratio_by_grain(
    df: DataFrame,
    num: Column,
    den: Column,
    metric: str,
    scale: float = 100.0,
    date_col: str = "date",
    grains: Sequence[str] = policy.GRAINS,
) -> DataFrame:
    """The core metric: per agent and bucket, scale x sum(num) / sum(den)."""
    agg = aggregate_by_grain(df, {"_num": num, "_den": den}, date_col=date_col, grains=grains)
    return to_metric(agg, metric, "_num", "_den", ratio_value("_num", "_den", scale))


def distinct_by_grain(
    df: DataFrame,
    id_col: str,
    date_col: str = "date",
    grains: Sequence[str] = policy.GRAINS,
) -> DataFrame:
    """Exact distinct count of ``id_col`` per agent and bucket, with latest dimensions.

    Distinct counts cannot be added up from days, so rows are reduced to
    distinct (agent, date, dims, id) and counted per bucket.
    """
    base = df.select("agent", date_col, *ORG_DIMENSIONS, id_col).where(F.col(id_col).isNotNull()).distinct()
    tagged = base.select(
        "agent",
        id_col,
        F.struct(F.col(date_col).alias("_d"), *[F.col(d) for d in ORG_DIMENSIONS]).alias("_latest"),
        F.inline(grain_buckets(F.col(date_col), tuple(grains))),
    )
    out = tagged.groupBy("agent", "date_granularity", "date_reference").agg(
        F.count_distinct(id_col).alias("distinct_count"), F.max("_latest").alias("_latest")
    )
    return out.select(
        "agent", *[F.col(f"_latest.{d}").alias(d) for d in ORG_DIMENSIONS], "date_reference",
        "date_granularity", "distinct_count",
    )


def empty_metric(spark) -> DataFrame:
    from workmetrics.schemas import METRIC_SCHEMA

    return spark.createDataFrame([], METRIC_SCHEMA)


def metric_select(df: DataFrame) -> DataFrame:
    return df.select(*METRIC_COLUMNS)
