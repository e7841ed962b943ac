SELECT to_timestamp((floor(epoch(event_time) / 600) - slides_back) * 600) AS window_start, host,
       count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 1, 2]) AS slides_back FROM stored_events WHERE user_id IS NOT NULL)
GROUP BY ALL
