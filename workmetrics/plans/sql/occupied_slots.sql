-- Occupied minutes per eligible slot: the union of same-type jobs started on the slot's date that
-- strictly overlap it, after approved clock-skew corrections; naive join of every job with every slot.
WITH roster AS ({night_roster}),
rules AS ({typed_rules}),
q AS (
    SELECT DISTINCT 'queue' AS source, job_id, agent, date, activity_type AS t, activity_start_unix AS js, activity_end_unix AS je
    FROM queue_job WHERE status IN ('finished', 'transferred', 'skipped')
), o AS (
    SELECT DISTINCT 'offqueue', job_id, agent, date, 'offqueue', activity_start_unix, activity_end_unix FROM offqueue_job
), jobs AS (
    SELECT j.*, r.lead, r.squad, r.team FROM (SELECT * FROM q UNION ALL SELECT * FROM o) j
    LEFT JOIN roster r ON r.agent = j.agent AND r.snapshot_month = CAST(date_trunc('month', j.date) AS DATE)
), shifted AS (
    SELECT f.*, (SELECT r.shift_hours FROM rules r WHERE r.kind = 'clock_skew' AND r.shift_hours IS NOT NULL AND {match}
                 ORDER BY r.rule_id DESC LIMIT 1) AS h
    FROM jobs f
), moved AS (
    SELECT agent, t,
           CASE WHEN h IS NULL THEN date ELSE DATE '1970-01-01' + CAST(floor((js + h * 3600) / 86400) AS INTEGER) END AS date,
           js + coalesce(h, 0) * 3600 AS js, je + coalesce(h, 0) * 3600 AS je
    FROM shifted WHERE js IS NOT NULL AND je IS NOT NULL
), sl AS (
    SELECT *, CASE WHEN activity_label IN ('OFFQUEUE', 'INVALID NOTATION') THEN 'offqueue' ELSE activity_type_required END AS t
    FROM (SELECT DISTINCT * FROM slot_schedule)
    WHERE activity_type_required IS NOT NULL AND squad IS NOT NULL
      AND squad NOT IN ('wfm-ops', 'training-pool', 'floor-support')
      AND (activity_label IS NULL OR activity_label NOT IN ('MEETING', 'TRAINING', 'COACHING', 'SICK LEAVE'))
), pieces AS (
    SELECT s.slot_id, greatest(m.js, s.slot_start_local_unix) AS cs, least(m.je, s.slot_start_local_unix + 1800) AS ce
    FROM sl s JOIN moved m ON m.agent = s.agent AND m.date = s.date AND m.t = s.t
     AND m.je > s.slot_start_local_unix AND m.js < s.slot_start_local_unix + 1800
), ordered AS (
    SELECT slot_id, cs, ce, max(ce) OVER (PARTITION BY slot_id ORDER BY cs, ce ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM pieces
), cov AS (
    SELECT slot_id, sum(greatest(0, ce - greatest(cs, coalesce(prev, cs)))) AS covered FROM ordered GROUP BY slot_id
), scored AS (
    SELECT s.*, least(coalesce(c.covered, 0), 1800) AS occ,
           DATE '1970-01-01' + CAST(floor((s.slot_start_local_unix - 43200) / 86400) AS INTEGER) AS moved_date
    FROM sl s LEFT JOIN cov c ON c.slot_id = s.slot_id
), dated AS (
    SELECT sc.*, CASE WHEN lower(trim(r.shift)) = 'night' AND sc.date >= DATE '2026-07-01' AND sc.moved_date >= DATE '2026-07-01'
                      THEN sc.moved_date ELSE sc.date END AS bdate
    FROM scored sc LEFT JOIN roster r ON r.agent = sc.agent AND r.snapshot_month = CAST(date_trunc('month', sc.date) AS DATE)
)
SELECT d.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift, d.bdate AS date,
       printf('%02d:%02d:%02d', (d.slot_start_local_unix % 86400) // 3600, (d.slot_start_local_unix % 3600) // 60,
              d.slot_start_local_unix % 60) AS slot_time,
       d.t AS activity_type_required, 30.0 AS required_minutes, d.occ / 60.0 AS occupancy_minutes
FROM dated d JOIN ({active_roster}) a ON a.agent = d.agent AND a.snapshot_month = CAST(date_trunc('month', d.bdate) AS DATE)
WHERE NOT coalesce(d.activity_label = 'INVALID NOTATION' AND d.bdate < DATE '2026-07-01' AND lower(trim(a.team)) = 'social', false)
