WITH sessions AS (
    SELECT first(referrer ORDER BY event_time, referrer NULLS LAST) FILTER (event_type = 'Pageview') AS entry,
           bool_or(event_type = 'Order Completed') AS ordered
    FROM stored_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
    HAVING bool_or(event_type = 'Pageview')
), sites AS (
    SELECT *, regexp_extract(@ascii_lower(entry), '://([^/?#:]*)', 1) AS site FROM sessions
)
SELECT CASE WHEN coalesce(entry, '') = '' THEN '(direct)'
            WHEN site = '' THEN '(unknown)'
            WHEN site IN (SELECT string_split(@ascii_lower(host), ':')[1] FROM stored_events) THEN '(internal)'
            ELSE site END AS source,
       count(*) AS sessions, count(*) FILTER (ordered) AS ordering_sessions,
       count(*) FILTER (ordered) / count(*) AS order_rate
FROM sites
GROUP BY 1
