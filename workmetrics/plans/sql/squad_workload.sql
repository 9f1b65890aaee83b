-- Jobs per month, squad on the month's first day and kind of job.
WITH ranges AS ({validity_ranges}),
jobs AS (
    SELECT 'queue' AS source, job_id, agent, date, net_time_spent_seconds AS seconds FROM (SELECT DISTINCT * FROM queue_job)
    UNION ALL SELECT 'offqueue', job_id, agent, date, net_time_spent_seconds FROM (SELECT DISTINCT * FROM offqueue_job)
)
SELECT CAST(date_trunc('month', j.date) AS DATE) AS month, r.squad, j.source, count(*) AS jobs,
       count(DISTINCT j.agent) AS agents, CAST(coalesce(sum(j.seconds), 0) AS BIGINT) AS handled_seconds
FROM jobs j LEFT JOIN ranges r
  ON r.agent = j.agent AND r.valid_from <= date_trunc('month', j.date) AND date_trunc('month', j.date) < r.valid_to
GROUP BY ALL
