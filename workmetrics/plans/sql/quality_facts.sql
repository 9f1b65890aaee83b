-- Latest revision of each evaluation (both sources) for active rostered agents.
WITH e AS (
    SELECT DISTINCT * FROM evaluation
    WHERE NOT coalesce(contains(lower(agent_email), '+test'), false)
      AND NOT coalesce(lower(trim(auditor_email)) = 'qa.tester@qa.example', false)
      AND NOT coalesce(source = 'case' AND CAST(timezone('UTC', created_at) AS DATE) < DATE '2026-05-01', false)
), keyed AS (
    SELECT *, nullif(split_part(split_part(lower(trim(agent_email)), '@', 1), '+', 1), '') AS agent,
           CAST(timezone('UTC', created_at) AS DATE) AS date
    FROM e
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, evaluation_id
                                     ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, agent IS NULL,
                                              qa_score DESC NULLS LAST, scorecard_id DESC NULLS LAST,
                                              team_name DESC NULLS LAST, auditor_email DESC NULLS LAST) AS rn
        FROM keyed
    ) WHERE rn = 1
)
SELECT k.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift, k.date, k.created_at, k.evaluation_id,
       k.team_name, k.scorecard_id, k.source, k.qa_score
FROM latest k JOIN ({active_roster}) a ON a.agent = k.agent AND a.snapshot_month = CAST(date_trunc('month', k.date) AS DATE)
