-- Agent key of every feed row with an email: trimmed, lower-cased, cut at '@' then at '+'.
WITH k AS (
    SELECT 'evaluation' AS feed, CAST(evaluation_id AS VARCHAR) AS row_id, agent_email AS email FROM evaluation
    UNION ALL SELECT 'nps_response', CAST(response_id AS VARCHAR), agent_email FROM nps_response
    UNION ALL SELECT 'commendation', CAST(commendation_id AS VARCHAR), agent_email FROM commendation
    UNION ALL SELECT 'csat_response', CAST(response_id AS VARCHAR), requested_by FROM csat_response
)
SELECT feed, row_id, split_part(split_part(lower(trim(email)), '@', 1), '+', 1) AS agent_key
FROM k WHERE nullif(split_part(split_part(lower(trim(email)), '@', 1), '+', 1), '') IS NOT NULL
