WITH both_tables AS (
    SELECT host, true AS is_event, session_id FROM stored_events
    UNION ALL
    SELECT host, false, NULL FROM stored_identifies
)
SELECT host, count(*) FILTER (is_event) AS events, count(*) FILTER (NOT is_event) AS identifies,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (session_id IN (SELECT session_id FROM stored_identifies))
           AS identified_sessions
FROM both_tables
GROUP BY host
