"""Declared schemas of the raw feeds and of every published table."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feeds, as delivered.
FEED_SCHEMAS: dict[str, str] = {
    "roster_snapshot": (
        "snapshot_id BIGINT, agent STRING, actor_id BIGINT, agent_email STRING, manager STRING, "
        "lead STRING, team STRING, squad STRING, district STRING, status STRING, shift STRING, "
        "snapshot_date DATE, hire_start_date DATE"
    ),
    "slot_schedule": (
        "slot_id BIGINT, agent STRING, date DATE, squad STRING, affiliation STRING, "
        "activity_type_required STRING, status_required STRING, activity_label STRING, "
        "slot_start_local TIMESTAMP_NTZ, slot_start_local_unix BIGINT, slot_end_local_unix BIGINT"
    ),
    "status_interval": (
        "interval_id BIGINT, actor_id BIGINT, event_ts TIMESTAMP, next_event_ts TIMESTAMP, "
        "raw_status STRING, channel ARRAY<STRING>, active_jobs BIGINT, status_detail STRING, "
        "ingested_at TIMESTAMP"
    ),
    "status_change": "change_id BIGINT, actor_id BIGINT, changed_at TIMESTAMP, status STRING",
    "queue_job": (
        "job_id BIGINT, agent STRING, affiliation STRING, date DATE, job_type STRING, queue STRING, "
        "activity_type STRING, status STRING, net_time_spent_seconds BIGINT, "
        "local_start_time TIMESTAMP_NTZ, local_stop_time TIMESTAMP_NTZ, "
        "activity_start_unix BIGINT, activity_end_unix BIGINT"
    ),
    "offqueue_job": (
        "job_id BIGINT, agent STRING, date DATE, job_classification STRING, "
        "net_time_spent_seconds BIGINT, local_start_time TIMESTAMP_NTZ, "
        "local_stop_time TIMESTAMP_NTZ, activity_start_unix BIGINT, activity_end_unix BIGINT, "
        "squad STRING, comment STRING, ticket_id STRING"
    ),
    "evaluation": (
        "evaluation_id STRING, source STRING, agent_name STRING, agent_email STRING, "
        "auditor_email STRING, team_name STRING, scorecard_id STRING, qa_score DOUBLE, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "nps_response": (
        "response_id BIGINT, agent_email STRING, case_number STRING, case_closed_date DATE, "
        "survey_response_date DATE, survey_score INT"
    ),
    "commendation": (
        "commendation_id BIGINT, agent_email STRING, case_id STRING, date_text STRING, message STRING"
    ),
    "csat_response": (
        "response_id BIGINT, survey_timestamp TIMESTAMP_NTZ, month_label STRING, "
        "requested_by STRING, target_squad STRING, q1 INT, q2 INT, q3 INT, q4 INT, q5 INT, "
        "q6 INT, q7 INT, q8 INT, nps INT"
    ),
    "case_assignment": (
        "assignment_id BIGINT, case_number STRING, agent_email STRING, channel STRING, "
        "case_assignment_time TIMESTAMP_NTZ, case_unassignment_time TIMESTAMP_NTZ, unassignment_reason STRING"
    ),
    "adjustment_rule": (
        "rule_id BIGINT, rule_kind STRING, approved STRING, scope STRING, agent STRING, "
        "lead STRING, squad STRING, team STRING, date_from STRING, date_to STRING, "
        "time_from STRING, time_to STRING, new_label STRING, queues STRING, job_text STRING, "
        "shift_hours INT, component STRING, day_pattern STRING, note STRING"
    ),
    "sla_target": "job_type STRING, sla_seconds BIGINT",
}

# Columns that identify a feed row and the person it belongs to.
FEED_ROW_ID = {
    "roster_snapshot": "snapshot_id",
    "slot_schedule": "slot_id",
    "status_interval": "interval_id",
    "status_change": "change_id",
    "queue_job": "job_id",
    "offqueue_job": "job_id",
    "evaluation": "evaluation_id",
    "nps_response": "response_id",
    "commendation": "commendation_id",
    "csat_response": "response_id",
    "adjustment_rule": "rule_id",
    "sla_target": "job_type",
}

FEED_PERSON_COLUMN = {
    "roster_snapshot": "agent",
    "slot_schedule": "agent",
    "status_interval": "actor_id",
    "status_change": "actor_id",
    "queue_job": "agent",
    "offqueue_job": "agent",
    "evaluation": "agent_email",
    "nps_response": "agent_email",
    "commendation": "agent_email",
    "csat_response": "requested_by",
}

DIMENSIONS = ("agent", "manager", "lead", "team", "squad", "district", "shift")
ORG_DIMENSIONS = DIMENSIONS[1:]

METRIC_COLUMNS = DIMENSIONS + (
    "date_reference",
    "date_granularity",
    "metric",
    "numerator",
    "denominator",
    "metric_value",
)

METRIC_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DIMENSIONS]
    + [
        T.StructField("date_reference", T.DateType()),
        T.StructField("date_granularity", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("numerator", T.DoubleType()),
        T.StructField("denominator", T.DoubleType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)

RUN_REGISTRY_SCHEMA = (
    "run_id STRING, run_ts TIMESTAMP, layer STRING, table_name STRING, snapshot_table STRING, "
    "period_start DATE, period_end DATE, row_count BIGINT, status STRING, notes STRING"
)

RULE_TABLE_SCHEMA = (
    "rule_id BIGINT, rule_kind STRING, scope STRING, agent STRING, lead STRING, squad STRING, "
    "team STRING, date_from DATE, date_to DATE, minute_from INT, minute_to INT, "
    "new_label STRING, queues STRING, job_text STRING, shift_hours INT, component STRING, "
    "day_pattern STRING"
)
