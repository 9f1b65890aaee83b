-- Handovers, covered and waiting time of each case; covered time is measured between neighbouring points in time.
WITH a AS (
    SELECT assignment_id, case_number, nullif(split_part(split_part(lower(trim(agent_email)), '@', 1), '+', 1), '') AS agent,
           date_trunc('second', case_assignment_time) AS s, date_trunc('second', case_unassignment_time) AS e,
           coalesce(lower(trim(unassignment_reason)) = 'solved', false) AS solved
    FROM (SELECT DISTINCT * FROM case_assignment)
), v AS (
    SELECT *, row_number() OVER o AS place, lag(agent) OVER o AS before FROM a WHERE s <= e
    WINDOW o AS (PARTITION BY case_number ORDER BY s, e, assignment_id)
), points AS (
    SELECT case_number, t, lead(t) OVER (PARTITION BY case_number ORDER BY t) AS following
    FROM (SELECT case_number, s AS t FROM v UNION SELECT case_number, e FROM v)
), covered AS (
    SELECT p.case_number, sum(date_diff('second', p.t, p.following)) AS seconds FROM points p
    WHERE EXISTS (SELECT 1 FROM v WHERE v.case_number = p.case_number AND v.s <= p.t AND v.e >= p.following)
    GROUP BY ALL
), again AS (
    SELECT DISTINCT x.case_number FROM v x JOIN v y USING (case_number) WHERE y.solved AND x.s >= y.e AND x.assignment_id <> y.assignment_id
)
SELECT v.case_number, count(*) AS assignments, count(DISTINCT agent) AS agents,
       count(*) FILTER (WHERE place > 1 AND agent IS DISTINCT FROM before) AS handovers,
       min(s) AS first_assigned, max(e) AS last_released, CAST(coalesce(any_value(c.seconds), 0) AS BIGINT) AS worked_seconds,
       CAST(date_diff('second', min(s), max(e)) - coalesce(any_value(c.seconds), 0) AS BIGINT) AS waiting_seconds,
       v.case_number IN (SELECT case_number FROM again) AS reopened
FROM v LEFT JOIN covered c ON c.case_number = v.case_number
GROUP BY v.case_number
