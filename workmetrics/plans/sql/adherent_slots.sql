-- Adherent slots: summed overlap of connected activity with each eligible slot, in the naive
-- inequality-join form (every interval of the agent is compared with every slot).
WITH roster AS (
    SELECT * FROM (
        SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month,
               row_number() OVER (PARTITION BY agent, date_trunc('month', snapshot_date)
                                  ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM roster_snapshot WHERE squad IS NOT NULL)
    ) WHERE rn = 1
), logins AS (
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
    WHERE end_unix IS NOT NULL AND end_unix >= start_unix
      AND (status IN ('available', 'offqueue', 'training') OR active_jobs > 0
           OR (status IS NULL AND floor(start_unix / 86400) >= (DATE '2026-01-22' - DATE '1970-01-01')))
), sl AS (
    SELECT DISTINCT * FROM slot_schedule
    WHERE activity_type_required IS NOT NULL AND squad IS NOT NULL
      AND squad NOT IN ('wfm-ops', 'training-pool', 'floor-support')
      AND (activity_label IS NULL OR activity_label NOT IN ('MEETING', 'TRAINING', 'COACHING', 'SICK LEAVE'))
), ov AS (
    SELECT s.slot_id, count(c.agent) AS matches,
           sum(greatest(0, least(c.end_unix, s.slot_start_local_unix + 21600 + 1800)
                           - greatest(c.start_unix, s.slot_start_local_unix + 21600))) AS overlap
    FROM sl s LEFT JOIN conn c
      ON c.agent = s.agent AND c.end_unix >= s.slot_start_local_unix + 21600
     AND c.start_unix < s.slot_start_local_unix + 21600 + 1800
    GROUP BY s.slot_id
), scored AS (
    SELECT s.*, CASE WHEN o.matches > 0 THEN least(1800, o.overlap)
                     WHEN s.date < DATE '2026-07-01' THEN 1800 ELSE 0 END AS adh,
           DATE '1970-01-01' + CAST(floor((s.slot_start_local_unix - 43200) / 86400) AS INTEGER) AS moved
    FROM sl s JOIN ov o ON o.slot_id = s.slot_id
), dated AS (
    SELECT sc.*, CASE WHEN lower(trim(r.shift)) = 'night' AND sc.date >= DATE '2026-07-01' AND sc.moved >= DATE '2026-07-01'
                      THEN sc.moved ELSE sc.date END AS bdate
    FROM scored sc LEFT JOIN roster r ON r.agent = sc.agent AND r.snapshot_month = CAST(date_trunc('month', sc.date) AS DATE)
)
SELECT d.agent, r.manager, r.lead, r.team, r.squad, r.district, r.shift, d.bdate AS date,
       printf('%02d:%02d:%02d', (d.slot_start_local_unix % 86400) // 3600, (d.slot_start_local_unix % 3600) // 60,
              d.slot_start_local_unix % 60) AS slot_time,
       d.activity_type_required, d.activity_label, 30.0 AS required_minutes, d.adh / 60.0 AS adherent_minutes
FROM dated d JOIN roster r
  ON r.agent = d.agent AND r.snapshot_month = CAST(date_trunc('month', d.bdate) AS DATE)
 AND lower(trim(r.status)) = 'active'
