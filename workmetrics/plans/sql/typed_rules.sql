-- Approved exception rules with parsed dates, minutes of day and normalised scope fields.
SELECT DISTINCT rule_id, trim(rule_kind) AS kind, lower(trim(scope)) AS scope,
       lower(trim(agent)) AS r_agent, lower(trim(lead)) AS r_lead, lower(trim(squad)) AS r_squad,
       coalesce(list_filter(list_transform(string_split(lower(trim(team)), ','), lambda x: trim(x)), lambda x: x <> ''), []) AS r_teams,
       CASE WHEN regexp_full_match(trim(date_from), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date_from) AS DATE) END AS d_from,
       CASE WHEN regexp_full_match(trim(date_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date_to) AS DATE) END AS d_to,
       CASE WHEN regexp_full_match(trim(time_from), '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN CAST(split_part(trim(time_from), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(time_from), ':', 2) AS INTEGER) END AS m_from,
       CASE WHEN trim(time_to) = '23:59' THEN 1440
            WHEN regexp_full_match(trim(time_to), '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN CAST(split_part(trim(time_to), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(time_to), ':', 2) AS INTEGER) END AS m_to,
       new_label, queues, job_text, shift_hours, trim(component) AS component, note
FROM adjustment_rule
WHERE lower(trim(approved)) = 'yes'
