-- What each approved rule touches: every row is compared with every rule.
WITH rules AS ({typed_rules}), roster AS ({monthly_roster}), queues AS (
    SELECT rule_id, lower(replace(regexp_replace(trim(unnest(string_split(queues, chr(10)))), '^CX_', ''), '_', '-')) AS q FROM rules
), s AS (
    SELECT x.slot_id AS id, x.agent, x.date, o.lead, o.squad, o.team, (x.slot_start_local_unix % 86400) // 60 AS minute
    FROM (SELECT DISTINCT * FROM slot_schedule) x
    LEFT JOIN roster o ON o.agent = x.agent AND o.snapshot_month = CAST(date_trunc('month', x.date) AS DATE)
), j AS (
    SELECT x.job_id AS id, x.agent, x.date, o.lead, o.squad, o.team, lower(replace(regexp_replace(trim(x.queue), '^CX_', ''), '_', '-')) AS q
    FROM (SELECT DISTINCT * FROM queue_job) x
    LEFT JOIN roster o ON o.agent = x.agent AND o.snapshot_month = CAST(date_trunc('month', x.date) AS DATE)
), t AS (
    SELECT *, source || job_id AS id FROM ({job_facts})
), hits AS (
    SELECT r.rule_id, r.kind, CAST(s.id AS VARCHAR) AS id, s.agent, s.date FROM s JOIN rules r
      ON r.kind NOT IN ('exclude_queue', 'exclude_job_text') AND {match_slot}
    UNION ALL
    SELECT r.rule_id, r.kind, CAST(j.id AS VARCHAR), j.agent, j.date FROM j JOIN rules r ON r.kind = 'exclude_queue' AND {match_queue}
    WHERE j.q <> '' AND (r.rule_id, j.q) IN (SELECT (rule_id, q) FROM queues)
    UNION ALL
    SELECT r.rule_id, r.kind, t.id, t.agent, t.date FROM t JOIN rules r
      ON r.kind = 'exclude_job_text' AND {match_text} AND trim(r.job_text) <> '' AND contains(lower(t.job_key || '|' || t.job_type), lower(r.job_text))
), alone AS (
    SELECT *, count(*) OVER (PARTITION BY kind, id) = 1 AS sole FROM hits
)
SELECT r.rule_id, r.kind AS rule_kind,
       CASE r.kind WHEN 'exclude_queue' THEN 'queue_job' WHEN 'exclude_job_text' THEN 'job' ELSE 'slot' END AS unit,
       count(a.id) AS touched, count(DISTINCT a.agent) AS agents, min(a.date) AS first_date, max(a.date) AS last_date,
       count(*) FILTER (a.sole) AS sole
FROM rules r LEFT JOIN alone a USING (rule_id) GROUP BY ALL
