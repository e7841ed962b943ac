WITH starts AS (
    SELECT session_id, host, path, min(event_time) AS started_at
    FROM stored_events
    WHERE event_type = 'Form Field Focused' AND session_id IS NOT NULL AND host IS NOT NULL AND path IS NOT NULL
    GROUP BY ALL
), attempts AS (
    SELECT host, path,
           min(epoch_us(event_time) - epoch_us(started_at))
               FILTER (event_type = 'Form Submitted' AND event_time >= started_at) / 1e6 AS seconds
    FROM starts JOIN stored_events USING (session_id, host, path)
    GROUP BY session_id, host, path
)
SELECT host, path, count(*) AS started, count(seconds) AS finished, started - finished AS abandoned,
       abandoned / started AS abandon_rate, median(seconds) AS median_seconds
FROM attempts
GROUP BY host, path
