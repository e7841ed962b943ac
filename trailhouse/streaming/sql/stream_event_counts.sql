SELECT @utc_hour(event_time) AS hour_start, event_type, count(*) AS events, max(event_time) AS last_event_time
FROM stored_events
GROUP BY ALL
