-- Ticket number of every off-queue job row: comment patterns first, then the ticket field.
SELECT job_id,
       coalesce(nullif(regexp_extract(comment, 'CT-([0-9]{3,})', 1), ''),
                nullif(regexp_extract(comment, '(?i)TICKET\s+([0-9]{3,})', 1), ''),
                nullif(regexp_extract(comment, '#([0-9]{3,})', 1), ''),
                nullif(regexp_extract(trim(ticket_id), '^(?:CT-)?([0-9]{3,})$', 1), '')) AS ticket
FROM offqueue_job
