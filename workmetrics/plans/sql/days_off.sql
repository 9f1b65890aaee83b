-- Agent-days with time off and nothing but lunch, labelled from the newest snapshot.
WITH s AS (SELECT DISTINCT * FROM slot_schedule),
d AS (
    SELECT agent, date, count(*) FILTER (WHERE activity_label = 'TIME OFF') AS time_off_slots,
           count(*) FILTER (WHERE activity_label IS NULL OR activity_label NOT IN ('TIME OFF', 'LUNCH')) AS other
    FROM s GROUP BY agent, date
), newest AS (
    SELECT * FROM (
        SELECT agent, manager, squad, team, row_number() OVER (PARTITION BY agent ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
        FROM roster_snapshot
    ) WHERE rn = 1
)
SELECT d.agent, d.date, d.time_off_slots, n.manager, n.squad, n.team
FROM d LEFT JOIN newest n USING (agent)
WHERE d.time_off_slots > 0 AND d.other = 0
