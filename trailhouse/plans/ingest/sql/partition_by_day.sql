-- uses: assign_event_time
SELECT table_name, event_day, count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM assign_event_time
GROUP BY ALL
