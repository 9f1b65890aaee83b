-- Monthly roster in which agents now in the content team are repeated over every month of the others' history.
WITH roster AS ({monthly_roster}),
static AS (
    SELECT * FROM roster r
    WHERE lower(team) = 'content' AND snapshot_month = (SELECT max(x.snapshot_month) FROM roster x WHERE x.agent = r.agent)
), history AS (
    SELECT * FROM roster WHERE agent NOT IN (SELECT agent FROM static)
)
SELECT *, false AS is_static FROM history
UNION ALL
SELECT s.agent, m.snapshot_month, s.actor_id, s.manager, s.lead, 'content', s.squad, s.district, s.status, s.is_active,
       NULL, m.snapshot_month, NULL, NULL, true
FROM static s, (SELECT DISTINCT snapshot_month FROM history) m
