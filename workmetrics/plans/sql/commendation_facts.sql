-- Commendations with a valid ISO date for active rostered agents.
WITH c AS (
    SELECT DISTINCT commendation_id, nullif(split_part(lower(trim(agent_email)), '@', 1), '') AS agent, case_id,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date_text) AS DATE) END AS date
    FROM commendation
)
SELECT c.commendation_id, c.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift, c.date, c.case_id
FROM c JOIN ({active_roster}) a ON a.agent = c.agent AND a.snapshot_month = CAST(date_trunc('month', c.date) AS DATE)
WHERE c.date IS NOT NULL
