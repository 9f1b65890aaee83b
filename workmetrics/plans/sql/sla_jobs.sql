-- Off-queue work against its SLA: per-row types count each job, others are summed per ticket.
WITH j AS (
    SELECT DISTINCT job_id, agent, date, local_start_time, net_time_spent_seconds,
           regexp_replace(job_classification, '^\[CONTENT\] ', '') AS job_type,
           coalesce(nullif(regexp_extract(comment, 'CT-([0-9]{3,})', 1), ''),
                    nullif(regexp_extract(comment, '(?i)TICKET\s+([0-9]{3,})', 1), ''),
                    nullif(regexp_extract(comment, '#([0-9]{3,})', 1), ''),
                    nullif(regexp_extract(trim(ticket_id), '^(?:CT-)?([0-9]{3,})$', 1), '')) AS ticket_id
    FROM offqueue_job
), rows AS (
    SELECT agent, date, job_type, ticket_id, net_time_spent_seconds AS actual_seconds FROM j
    WHERE lower(job_type) IN ('catalog review', 'price update', 'banner approval')
    UNION ALL
    SELECT agent, CAST(min(local_start_time) AS DATE), job_type, ticket_id, sum(net_time_spent_seconds) FROM j
    WHERE lower(job_type) NOT IN ('catalog review', 'price update', 'banner approval') AND ticket_id IS NOT NULL
    GROUP BY agent, job_type, ticket_id
), slamap AS (
    SELECT lower(trim(job_type)) AS k, min(sla_seconds) AS sla_seconds FROM sla_target WHERE sla_seconds > 0 GROUP BY 1
), priced AS (
    SELECT r.*, m.sla_seconds, CASE WHEN r.actual_seconds <= m.sla_seconds THEN 1 ELSE 0 END AS within_sla
    FROM rows r JOIN slamap m ON m.k = lower(trim(r.job_type))
)
SELECT p.agent, a.manager, a.lead, a.team, a.squad, a.district, a.shift, p.date, p.job_type, p.ticket_id,
       CAST(p.actual_seconds AS BIGINT) AS actual_seconds, p.sla_seconds, p.within_sla,
       CASE WHEN p.within_sla = 1 THEN p.sla_seconds ELSE 0 END AS sla_met_seconds
FROM priced p JOIN ({active_roster}) a ON a.agent = p.agent AND a.snapshot_month = CAST(date_trunc('month', p.date) AS DATE)
