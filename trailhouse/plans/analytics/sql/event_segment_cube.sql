SELECT grouping(event_type, host, plan)::INTEGER AS grouping_level, event_type, host, plan,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM stored_events
GROUP BY CUBE (event_type, host, plan)
HAVING count(*) > 0
