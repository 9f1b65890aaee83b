-- Squad validity ranges per agent: a range starts where the squad changes.
WITH s AS (
    SELECT DISTINCT * FROM roster_snapshot WHERE squad IS NOT NULL
), kept AS (
    SELECT * FROM (
        SELECT *, lag(squad) OVER (PARTITION BY agent ORDER BY snapshot_date, snapshot_id) AS prev FROM s
    ) WHERE prev IS NULL OR prev <> squad
)
SELECT agent, squad, snapshot_date AS valid_from,
       coalesce(lead(snapshot_date) OVER (PARTITION BY agent ORDER BY snapshot_date, snapshot_id), DATE '9999-12-31') AS valid_to
FROM kept
