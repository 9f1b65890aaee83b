-- CSAT responses credited to every active agent of the rated squad in the response month.
WITH months(name, n) AS (VALUES ('enero', 1), ('febrero', 2), ('marzo', 3), ('abril', 4), ('mayo', 5), ('junio', 6),
                                ('julio', 7), ('agosto', 8), ('septiembre', 9), ('octubre', 10), ('noviembre', 11), ('diciembre', 12)),
r AS (
    SELECT DISTINCT *, lower(trim(month_label)) AS lbl FROM csat_response
), dated AS (
    SELECT r.*, coalesce(
               CASE WHEN regexp_full_match(r.lbl, '(enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre)\s+[0-9]{4}')
                    THEN make_date(CAST(regexp_extract(r.lbl, '([0-9]{4})$', 1) AS INTEGER),
                                   (SELECT n FROM months WHERE name = regexp_extract(r.lbl, '^([a-z]+)', 1)), 1) END,
               CAST(date_trunc('month', r.survey_timestamp) - INTERVAL 1 MONTH AS DATE)) AS date,
           CASE lower(trim(r.target_squad)) WHEN 'catalog' THEN 'content-catalog' WHEN 'content moderation' THEN 'content-moderation'
                ELSE trim(r.target_squad) END AS tsquad
    FROM r
), rules AS ({typed_rules}),
credited AS (
    SELECT d.*, a.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift
    FROM dated d JOIN ({active_roster}) a ON a.squad = d.tsquad AND a.snapshot_month = d.date
    WHERE d.date IS NOT NULL
), answers AS (
    SELECT c.*, q.name, q.v FROM credited c,
           LATERAL (VALUES ('q2', c.q2), ('q3', c.q3), ('q4', c.q4), ('q5', c.q5), ('q7', c.q7)) AS q(name, v)
    WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.kind = 'waive_component' AND r.component = q.name AND {match})
)
SELECT c.agent, c.manager, c.lead, c.team, c.squad, c.district, c.shift, c.date, c.response_id, c.tsquad AS target_squad,
       c.requested_by, c.survey_timestamp,
       CAST(coalesce(sum(CASE WHEN a.v >= 4 THEN 1 ELSE 0 END), 0) AS INTEGER) AS promoters,
       CAST(count(a.name) AS INTEGER) AS number_of_questions,
       CASE WHEN count(a.name) > 0 THEN 100.0 * sum(CASE WHEN a.v >= 4 THEN 1 ELSE 0 END) / count(a.name) END AS csat_score
FROM credited c LEFT JOIN answers a ON a.response_id = c.response_id AND a.agent = c.agent
GROUP BY ALL
