-- Work sessions: each agent's connected intervals (NULL ends dropped) merged while the next start is at
-- or before the latest end so far, in the plain form: one running maximum over the agent's whole history.
WITH logins AS (
    SELECT actor_id, agent FROM (
        SELECT actor_id, agent, row_number() OVER (PARTITION BY actor_id ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
        FROM roster_snapshot WHERE actor_id IS NOT NULL
    ) WHERE rn = 1
), iv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY actor_id, event_ts ORDER BY next_event_ts DESC NULLS LAST, interval_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM status_interval)
    ) WHERE rn = 1
), hist AS (
    SELECT actor_id, changed_at, change_id, lower(trim(status)) AS st FROM status_change WHERE status IS NOT NULL
), filled AS (
    SELECT l.agent, i.active_jobs,
           CAST(floor(epoch(i.event_ts)) AS BIGINT) AS start_unix,
           CAST(floor(epoch(i.next_event_ts)) AS BIGINT) AS end_unix,
           coalesce(lower(trim(i.raw_status)),
                    (SELECT h.st FROM hist h WHERE h.actor_id = i.actor_id AND h.changed_at <= i.event_ts
                     ORDER BY h.changed_at DESC, h.change_id DESC LIMIT 1)) AS status
    FROM iv i JOIN logins l ON l.actor_id = i.actor_id
), conn AS (
    SELECT agent, start_unix, end_unix FROM filled
    WHERE end_unix IS NOT NULL
      AND (status IN ('available', 'offqueue', 'training') OR active_jobs > 0
           OR (status IS NULL AND floor(start_unix / 86400) >= (DATE '2026-01-22' - DATE '1970-01-01')))
), marked AS (
    SELECT agent, start_unix, end_unix,
           CASE WHEN start_unix <= max(end_unix) OVER (PARTITION BY agent ORDER BY start_unix, end_unix
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 0 ELSE 1 END AS opens
    FROM conn
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY agent ORDER BY start_unix, end_unix ROWS UNBOUNDED PRECEDING) AS sid
    FROM marked
)
SELECT agent, make_timestamp(min(start_unix) * 1000000) AS session_start,
       make_timestamp(max(end_unix) * 1000000) AS session_end,
       max(end_unix) - min(start_unix) AS busy_seconds, count(*) AS intervals
FROM numbered
GROUP BY agent, sid
