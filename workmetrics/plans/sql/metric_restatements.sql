-- Adherence of each day from the status rows known two days later and from all of them, choosing versions anew for every day.
WITH slots AS (
    SELECT slot_id, agent, date, slot_date, slot_start_local_unix + 21600 AS ss FROM ({scored_slots})
), versions AS (
    SELECT *, coalesce({connected}, false) AS connected FROM ({status_versions})
), known AS (
    SELECT d.date, v.* FROM (SELECT DISTINCT date FROM slots) d JOIN versions v ON v.ingested_at < d.date + INTERVAL 2 DAY
    QUALIFY row_number() OVER (PARTITION BY d.date, actor_id, event_ts ORDER BY next_event_ts DESC NULLS LAST, interval_id DESC) = 1
), latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY actor_id, event_ts ORDER BY next_event_ts DESC NULLS LAST, interval_id DESC) = 1
), first_sum AS (
    SELECT slot_id, sum(greatest(0, least(k.e, ss + 1800) - greatest(k.s, ss))) AS n
    FROM slots x JOIN known k ON k.agent = x.agent AND k.date = x.date AND k.connected AND k.e >= k.s AND k.e >= ss AND k.s < ss + 1800 GROUP BY ALL
), current_sum AS (
    SELECT slot_id, sum(greatest(0, least(k.e, ss + 1800) - greatest(k.s, ss))) AS n
    FROM slots x JOIN latest k ON k.agent = x.agent AND k.connected AND k.e >= k.s AND k.e >= ss AND k.s < ss + 1800 GROUP BY ALL
), daily AS (
    SELECT x.agent, x.date, count(*) * 1800 AS required_seconds,
           CAST(sum(CASE WHEN f.n IS NOT NULL THEN least(1800, f.n) WHEN slot_date < DATE '2026-07-01' THEN 1800 ELSE 0 END) AS BIGINT) AS first_seconds,
           CAST(sum(CASE WHEN c.n IS NOT NULL THEN least(1800, c.n) WHEN slot_date < DATE '2026-07-01' THEN 1800 ELSE 0 END) AS BIGINT) AS current_seconds
    FROM slots x LEFT JOIN first_sum f USING (slot_id) LEFT JOIN current_sum c USING (slot_id) GROUP BY ALL
)
SELECT *, 100.0 * first_seconds / required_seconds AS first_value, 100.0 * current_seconds / required_seconds AS current_value,
       100.0 * (current_seconds - first_seconds) / required_seconds AS change
FROM daily WHERE first_seconds <> current_seconds
