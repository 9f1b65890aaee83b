-- Every version of each status interval, keyed by agent, with missing statuses looked up in the history.
SELECT l.agent, i.*, coalesce(lower(trim(i.raw_status)),
       (SELECT lower(trim(h.status)) FROM status_change h
        WHERE h.status IS NOT NULL AND h.actor_id = i.actor_id AND h.changed_at <= i.event_ts
        ORDER BY h.changed_at DESC, h.change_id DESC LIMIT 1)) AS status,
       CAST(floor(epoch(i.event_ts)) AS BIGINT) AS s, CAST(floor(epoch(i.next_event_ts)) AS BIGINT) AS e
FROM (SELECT DISTINCT * FROM status_interval) i
JOIN (SELECT actor_id, agent FROM roster_snapshot WHERE actor_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY snapshot_date DESC, snapshot_id DESC) = 1) l USING (actor_id)
