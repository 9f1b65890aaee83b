"""workmetrics: Spark-native workforce and support-operations performance metrics.

Schedules, activity logs, jobs, quality reviews and surveys become adherence,
occupancy, handle-time, SLA, shrinkage, quality and satisfaction metrics at six
calendar grains, then benchmarks, rankings and composite scores for agents,
managers and teams. Every operator takes DataFrames and returns a DataFrame.
"""

__all__ = ["policy", "schemas"]
