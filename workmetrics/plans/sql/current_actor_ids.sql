-- Largest actor id per agent and the number of distinct ids.
SELECT agent, max(actor_id) AS actor_id, count(DISTINCT actor_id) AS actors
FROM roster_snapshot WHERE actor_id IS NOT NULL GROUP BY agent
