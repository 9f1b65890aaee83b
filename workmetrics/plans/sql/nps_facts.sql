-- NPS responses of active rostered agents, dated by case closure.
WITH r AS (
    SELECT DISTINCT *, nullif(split_part(lower(trim(agent_email)), '@', 1), '') AS agent FROM nps_response
)
SELECT r.response_id, r.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift, r.case_closed_date AS date,
       r.case_number, r.survey_response_date, r.survey_score
FROM r JOIN ({active_roster}) a ON a.agent = r.agent AND a.snapshot_month = CAST(date_trunc('month', r.case_closed_date) AS DATE)
