-- uses: actions
WITH calls AS (
    SELECT *,
           list_filter(map_entries(sent), lambda pair: pair.key NOT IN ('host', 'user_agent', 'referrer')) AS others
    FROM actions
    WHERE automatic_type IS NOT NULL OR (action = 'track' AND len(reserved) = 0)
)
SELECT seq, coalesce(automatic_type, event_type) AS event_type, user_id, session_id,
       coalesce(sent['host'] ->> '$', host) AS host, path,
       CASE automatic_type WHEN 'Pageview' THEN referrer ELSE sent['referrer'] ->> '$' END AS referrer,
       coalesce(sent['user_agent'] ->> '$', user_agent) AS user_agent,
       @joined_pairs(others) AS props
FROM calls
