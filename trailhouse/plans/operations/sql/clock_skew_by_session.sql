WITH offsets AS (
    SELECT session_id, (epoch_us(server_event_time) - epoch_us(client_event_time)) / 1000 AS offset_ms,
           median(offset_ms) OVER (PARTITION BY session_id) AS median_offset_ms
    FROM stored_events
    WHERE session_id IS NOT NULL
)
SELECT session_id, count(*) AS events, median_offset_ms,
       count(*) FILTER (offset_ms - median_offset_ms > 60000) AS delayed_events
FROM offsets
WHERE abs(median_offset_ms) > 60000
GROUP BY session_id, median_offset_ms
