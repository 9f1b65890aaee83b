-- Monthly roster: latest snapshot per agent and month, active flag, last squad change.
WITH s AS (
    SELECT DISTINCT * FROM roster_snapshot WHERE squad IS NOT NULL
), ranked AS (
    SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month,
           row_number() OVER (PARTITION BY agent, date_trunc('month', snapshot_date)
                              ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
    FROM s
), latest AS (
    SELECT * FROM ranked WHERE rn = 1
)
SELECT agent, snapshot_month, actor_id, manager, lead, team, squad, district,
       lower(trim(status)) AS status,
       coalesce(lower(trim(status)) = 'active', false) AS is_active,
       shift, snapshot_date, hire_start_date,
       CASE WHEN lag(squad) OVER (PARTITION BY agent ORDER BY snapshot_month) IS NOT NULL
             AND lag(squad) OVER (PARTITION BY agent ORDER BY snapshot_month) <> squad
            THEN snapshot_date ELSE hire_start_date END AS last_change_date
FROM latest
