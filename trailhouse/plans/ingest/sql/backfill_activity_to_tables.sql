-- uses: actions
WITH stored AS (
    SELECT if(action = 'identify', 'identifies', 'events') AS table_name,
           @utc_day(client_time) AS event_day,
           CASE WHEN action <> 'identify' THEN coalesce(automatic_type, event_type) END AS event_type,
           if(action = 'identify', prev_user_id, user_id) AS user_id, session_id, browser_id
    FROM actions
    WHERE automatic_type IS NOT NULL OR (action IN ('track', 'identify') AND len(reserved) = 0)
)
SELECT table_name, event_day, event_type, count(*) AS row_count,
       count(DISTINCT user_id) + count(DISTINCT browser_id) FILTER (user_id IS NULL) AS users,
       count(DISTINCT session_id) + count(DISTINCT browser_id) FILTER (session_id IS NULL) AS sessions
FROM stored
GROUP BY ALL
