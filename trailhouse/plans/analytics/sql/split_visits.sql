WITH moments AS (
    SELECT session_id, event_time, count(*) AS events,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time))
               AS pause
    FROM stored_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id, event_time
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800e6) OVER (PARTITION BY session_id ORDER BY event_time)
                  AS visit_number
    FROM moments
)
SELECT session_id, visit_number, min(event_time) AS started_at, max(event_time) AS ended_at,
       sum(events)::BIGINT AS events, first(pause ORDER BY event_time) // 1000 AS pause_ms
FROM numbered
GROUP BY session_id, visit_number
