-- Everything recorded about each agent, numbered within their day.
WITH records AS (
    SELECT DISTINCT agent, make_timestamp(slot_start_local_unix * 1000000) AS start_time, make_timestamp(slot_end_local_unix * 1000000) AS end_time,
           'slot' AS source, slot_id AS record_id, activity_label AS label FROM slot_schedule
    UNION ALL
    SELECT agent, CAST(event_ts AS TIMESTAMP) - INTERVAL 6 HOUR, CAST(next_event_ts AS TIMESTAMP) - INTERVAL 6 HOUR, 'status', interval_id, status FROM (
        SELECT * FROM ({status_versions})
        QUALIFY row_number() OVER (PARTITION BY actor_id, event_ts ORDER BY next_event_ts DESC NULLS LAST, interval_id DESC) = 1)
    UNION ALL
    SELECT DISTINCT agent, local_start_time, local_stop_time, 'queue_job', job_id, job_type FROM queue_job
    UNION ALL
    SELECT DISTINCT agent, local_start_time, local_stop_time, 'offqueue_job', job_id, job_classification FROM offqueue_job
    UNION ALL
    SELECT DISTINCT {agent_key}, case_assignment_time, case_unassignment_time, 'case', assignment_id, case_number FROM case_assignment
    WHERE {agent_key} IS NOT NULL
)
SELECT agent, CAST(start_time AS DATE) AS date,
       row_number() OVER (PARTITION BY agent, CAST(start_time AS DATE) ORDER BY start_time, source, record_id) AS position,
       start_time, end_time, source, record_id, label
FROM records
