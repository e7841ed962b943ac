WITH signals AS (
    SELECT DISTINCT session_id, host, path, epoch_us(client_event_time) AS micros,
           event_type = 'Form Field Focused' AS is_focus
    FROM stored_events
    WHERE event_type IN ('Form Field Focused', 'Form Field Blurred')
      AND session_id IS NOT NULL AND host IS NOT NULL AND path IS NOT NULL
), dwells AS (
    SELECT *, CASE WHEN NOT lead(is_focus) OVER form THEN (lead(micros) OVER form - micros) / 1000 END AS dwell
    FROM signals
    WINDOW form AS (PARTITION BY session_id, host, path ORDER BY micros, is_focus)
)
SELECT host, path, count(*) AS focuses, count(dwell) AS paired,
       avg(dwell) AS mean_dwell_ms, max(dwell) AS max_dwell_ms
FROM dwells
WHERE is_focus
GROUP BY host, path
