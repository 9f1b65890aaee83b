-- Records of agents without an active roster row in the month.
WITH roster AS ({monthly_roster}),
e AS (
    SELECT 'slots' AS kind, agent, date, slot_id AS id FROM (SELECT DISTINCT * FROM slot_schedule)
    UNION ALL SELECT 'queue_jobs', agent, date, job_id FROM (SELECT DISTINCT * FROM queue_job)
    UNION ALL SELECT 'offqueue_jobs', agent, date, job_id FROM (SELECT DISTINCT * FROM offqueue_job)
    UNION ALL SELECT 'nps_responses', {agent_key}, case_closed_date, response_id FROM (SELECT DISTINCT * FROM nps_response)
    UNION ALL SELECT 'commendations', {agent_key}, CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date_text) AS DATE) END,
                     commendation_id FROM (SELECT DISTINCT * FROM commendation)
    UNION ALL SELECT DISTINCT 'evaluations', {agent_key}, CAST(date_trunc('month', created_at) AS DATE), hash(source, evaluation_id) FROM evaluation
), c AS (
    SELECT agent, CAST(date_trunc('month', date) AS DATE) AS month, kind FROM e WHERE agent IS NOT NULL AND date IS NOT NULL
)
SELECT c.agent, c.month, CASE WHEN r.agent IS NULL THEN 'missing' ELSE 'inactive' END AS reason,
       count(*) FILTER (WHERE kind = 'slots') AS slots, count(*) FILTER (WHERE kind = 'queue_jobs') AS queue_jobs,
       count(*) FILTER (WHERE kind = 'offqueue_jobs') AS offqueue_jobs, count(*) FILTER (WHERE kind = 'evaluations') AS evaluations,
       count(*) FILTER (WHERE kind = 'nps_responses') AS nps_responses, count(*) FILTER (WHERE kind = 'commendations') AS commendations
FROM c LEFT JOIN roster r ON r.agent = c.agent AND r.snapshot_month = c.month
WHERE r.is_active IS NOT TRUE
GROUP BY ALL
