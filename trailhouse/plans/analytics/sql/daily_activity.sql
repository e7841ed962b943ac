SELECT @utc_day(event_time) AS event_day, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM stored_events
GROUP BY ALL
