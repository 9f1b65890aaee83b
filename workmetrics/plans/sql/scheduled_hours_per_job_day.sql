-- Scheduled flag and hours (slots / 2) for every agent, day and activity type that has queue jobs.
WITH j AS (SELECT DISTINCT agent, date, activity_type FROM (SELECT DISTINCT * FROM queue_job)),
c AS (
    SELECT agent, date, activity_type_required AS activity_type, count(*) AS n
    FROM (SELECT DISTINCT * FROM slot_schedule) WHERE activity_type_required IS NOT NULL GROUP BY ALL
)
SELECT j.agent, j.date, j.activity_type, CASE WHEN c.n IS NULL THEN 0 ELSE 1 END AS scheduled_flag,
       coalesce(c.n / 2.0, 0.0) AS scheduled_hours
FROM j LEFT JOIN c USING (agent, date, activity_type)
