-- Active monthly roster rows (latest snapshot per agent and month, squad present, status 'active').
SELECT * FROM (
    SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month,
           row_number() OVER (PARTITION BY agent, date_trunc('month', snapshot_date)
                              ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM roster_snapshot WHERE squad IS NOT NULL)
) WHERE rn = 1 AND lower(trim(status)) = 'active'
