WITH counted AS (
    SELECT ip_address, event_time, user_id, user_agent,
           count(*) OVER (PARTITION BY ip_address ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS recent
    FROM (SELECT DISTINCT * FROM stored_events WHERE ip_address IS NOT NULL)
)
SELECT ip_address, max(recent) AS peak_events, first(event_time ORDER BY recent DESC, event_time) AS peak_time,
       count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT user_agent) AS user_agents
FROM counted
GROUP BY ip_address
HAVING peak_events >= 30
