"""People across logins: connected components of the agent-login graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workmetrics.operators.components import connected_components
from workmetrics.sources.sinks import materialize


def identity_components(snapshots: DataFrame, intervals: DataFrame) -> DataFrame:
    """Groups of agents and actor ids linked through roster snapshots.

    A login ties its agents to the first of them, which takes a row for each
    agent and not for each pair, however many share it. Components are named
    after their smallest agent.
    """
    edges = materialize(snapshots.where(F.col("actor_id").isNotNull()).select("agent", "actor_id").distinct())
    first = edges.groupBy("actor_id").agg(F.min("agent").alias("first"))
    groups = connected_components(edges.join(first, "actor_id"), "agent", "first")
    labels = snapshots.select("agent").distinct().join(groups.withColumnRenamed("node", "agent"), "agent", "left").select(
        "agent", F.coalesce("component", "agent").alias("label")
    )
    actor_comp = edges.join(labels, "agent").select("actor_id", F.col("label").alias("component")).distinct()
    rows = intervals.groupBy("actor_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_comp = (
        actor_comp.join(rows, "actor_id", "left")
        .groupBy("component")
        .agg(F.count_distinct("actor_id").alias("actors"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("interval_rows"))
    )
    agents = labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("agents"))
    return (
        labels.withColumnRenamed("label", "component")
        .join(agents, "component", "left")
        .join(per_comp, "component", "left")
        .select(
            "agent", "component", F.col("agents").cast("long").alias("agents"),
            F.coalesce(F.col("actors"), F.lit(0)).cast("long").alias("actors"),
            F.coalesce(F.col("interval_rows"), F.lit(0)).cast("long").alias("interval_rows"),
        )
    )
