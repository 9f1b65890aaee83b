-- Scheduled seconds by cause: every part of a slot between two status changes looks up its own winner.
WITH slots AS (
    SELECT slot_id, agent, CAST(date_trunc('month', date) AS DATE) AS month, slot_start_local_unix + 21600 AS ss FROM ({scored_slots})
), spans AS (
    SELECT *, coalesce({connected}, false) AS connected FROM ({status_versions})
    QUALIFY row_number() OVER (PARTITION BY actor_id, event_ts ORDER BY next_event_ts DESC NULLS LAST, interval_id DESC) = 1
), edges AS (
    SELECT slot_id, ss AS t FROM slots UNION SELECT slot_id, ss + 1800 FROM slots
    UNION SELECT slot_id, unnest([p.s, p.e]) FROM slots x JOIN spans p ON p.agent = x.agent AND p.e > x.ss AND p.s < x.ss + 1800
), parts AS (
    SELECT x.*, g.t, lead(g.t) OVER (PARTITION BY slot_id ORDER BY g.t) AS t2
    FROM slots x JOIN edges g USING (slot_id) WHERE g.t BETWEEN x.ss AND x.ss + 1800
), won AS (
    SELECT q.slot_id, q.agent, q.month, q.t2 - q.t AS seconds, p.interval_id, p.status, p.connected
    FROM parts q LEFT JOIN spans p ON p.agent = q.agent AND p.s <= q.t AND p.e > q.t
    WHERE q.t2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.slot_id, q.t ORDER BY p.connected DESC NULLS LAST, p.event_ts DESC NULLS LAST, p.interval_id DESC) = 1
), sums AS (
    SELECT agent, month,
           CASE WHEN interval_id IS NULL THEN 'no_record' WHEN connected THEN 'connected' ELSE coalesce(status, 'unknown') END AS cause,
           CAST(sum(seconds) AS BIGINT) AS seconds
    FROM won GROUP BY ALL
)
SELECT *, 100.0 * seconds / sum(seconds) OVER (PARTITION BY agent, month) AS share FROM sums
