-- Every queue and off-queue job with its benchmark key, scheduled flag and roster status.
WITH q AS (
    SELECT DISTINCT 'queue' AS source, job_id, agent, CAST(local_start_time AS DATE) AS cdate, local_start_time AS start_time,
           local_stop_time AS end_time, job_type, activity_type, status,
           CASE WHEN job_type IN ('email', 'back_office')
                THEN concat_ws('|', coalesce(job_type, ''), coalesce(queue, ''), coalesce(status, ''))
                ELSE concat_ws('|', coalesce(job_type, ''), coalesce(status, '')) END AS job_key,
           net_time_spent_seconds AS duration_seconds, activity_start_unix
    FROM queue_job
), o AS (
    SELECT DISTINCT 'offqueue' AS source, job_id, agent, CAST(local_start_time AS DATE), local_start_time, local_stop_time,
           'offqueue', 'offqueue', 'finished',
           replace(lower(regexp_replace(job_classification, '^\[CONTENT\] ', '')), ' ', '_'),
           net_time_spent_seconds, activity_start_unix
    FROM offqueue_job
), jobs AS (SELECT * FROM q UNION ALL SELECT * FROM o),
roster AS ({night_roster}),
dated AS (
    SELECT j.*, CASE WHEN lower(trim(r.shift)) = 'night' AND j.cdate >= DATE '2026-07-01'
                      AND DATE '1970-01-01' + CAST(floor((j.activity_start_unix - 43200) / 86400) AS INTEGER) >= DATE '2026-07-01'
                     THEN DATE '1970-01-01' + CAST(floor((j.activity_start_unix - 43200) / 86400) AS INTEGER) ELSE j.cdate END AS date
    FROM jobs j LEFT JOIN roster r ON r.agent = j.agent AND r.snapshot_month = CAST(date_trunc('month', j.cdate) AS DATE)
), slots AS (
    SELECT DISTINCT s.agent, s.activity_type_required,
           CASE WHEN lower(trim(r.shift)) = 'night' AND s.date >= DATE '2026-07-01'
                 AND DATE '1970-01-01' + CAST(floor((s.slot_start_local_unix - 43200) / 86400) AS INTEGER) >= DATE '2026-07-01'
                THEN DATE '1970-01-01' + CAST(floor((s.slot_start_local_unix - 43200) / 86400) AS INTEGER) ELSE s.date END AS date
    FROM (SELECT DISTINCT * FROM slot_schedule WHERE activity_type_required IS NOT NULL) s
    LEFT JOIN roster r ON r.agent = s.agent AND r.snapshot_month = CAST(date_trunc('month', s.date) AS DATE)
)
SELECT d.job_id, d.source, d.agent, r.manager, r.lead, r.team, r.squad, r.district, r.shift, lower(trim(r.status)) AS roster_status,
       d.date, d.start_time, d.end_time, d.job_type, d.activity_type, d.status, d.job_key, d.duration_seconds,
       CASE WHEN EXISTS (SELECT 1 FROM slots s WHERE s.agent = d.agent AND s.date = d.date AND s.activity_type_required = d.activity_type)
            THEN 1 ELSE 0 END AS scheduled_flag
FROM dated d LEFT JOIN roster r
  ON r.agent = d.agent AND r.snapshot_month = greatest(CAST(date_trunc('month', d.date) AS DATE), DATE '2025-12-01')
