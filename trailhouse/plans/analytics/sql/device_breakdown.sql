WITH agents AS (
    SELECT nullif(user_agent, '') AS agent, @ascii_lower(user_agent) AS folded, user_id, session_id
    FROM stored_events
)
SELECT string_split(agent, '/')[1] AS browser,
       nullif(regexp_extract(agent, '^[^/]*/([0-9]+)', 1), '') AS major_version,
       CASE WHEN agent IS NULL THEN 'unknown'
            WHEN folded LIKE '%bot%' OR folded LIKE '%crawler%' THEN 'bot'
            WHEN folded LIKE '%tablet%' THEN 'tablet'
            WHEN folded LIKE '%mobile%' THEN 'mobile'
            ELSE 'desktop' END AS device,
       count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM agents
GROUP BY ALL
