-- Shrinkage flags per slot, classified on the calendar date, dated for night shifts, for active agents.
WITH sl AS (
    SELECT DISTINCT * FROM slot_schedule
    WHERE activity_type_required IS NOT NULL AND squad IS NOT NULL
      AND squad NOT IN ('wfm-ops', 'training-pool', 'floor-support', 'backoffice-docs', 'email-escalations', 'social-public')
), flagged AS (
    SELECT *,
           CASE WHEN activity_label IN ('MEETING', 'TRAINING', 'COACHING', 'SICK LEAVE', 'TIME OFF', 'BREAK')
                  OR (activity_label = 'INVALID NOTATION' AND date >= DATE '2026-03-01') THEN 1 ELSE 0 END AS shrinkage_flag,
           CASE WHEN activity_label IN ('SICK LEAVE', 'TIME OFF') THEN 1 ELSE 0 END AS uncontrollable_flag,
           DATE '1970-01-01' + CAST(floor((slot_start_local_unix - 43200) / 86400) AS INTEGER) AS moved
    FROM sl
), dated AS (
    SELECT f.*, CASE WHEN lower(trim(r.shift)) = 'night' AND f.date >= DATE '2026-07-01' AND f.moved >= DATE '2026-07-01'
                     THEN f.moved ELSE f.date END AS bdate
    FROM flagged f LEFT JOIN ({night_roster}) r ON r.agent = f.agent AND r.snapshot_month = CAST(date_trunc('month', f.date) AS DATE)
)
SELECT d.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift, d.bdate AS date,
       printf('%02d:%02d:%02d', (d.slot_start_local_unix % 86400) // 3600, (d.slot_start_local_unix % 3600) // 60,
              d.slot_start_local_unix % 60) AS slot_time,
       d.activity_type_required, d.activity_label, d.shrinkage_flag,
       d.shrinkage_flag - d.uncontrollable_flag AS controllable_flag, d.uncontrollable_flag
FROM dated d JOIN ({active_roster}) a ON a.agent = d.agent AND a.snapshot_month = CAST(date_trunc('month', d.bdate) AS DATE)
