WITH levels AS (
    SELECT ['path', 'host', NULL, 'total'][grouping(host, path) + 1] AS scope, host, path,
           count(*) AS views, count(DISTINCT user_id) AS users
    FROM stored_events
    WHERE event_type = 'Pageview' AND host IS NOT NULL AND path IS NOT NULL
    GROUP BY ROLLUP (host, path)
)
SELECT scope, host, path,
       CASE scope WHEN 'path' THEN row_number() OVER (PARTITION BY scope, host ORDER BY views DESC, path)
       END::INTEGER AS path_rank,
       views, users
FROM levels
QUALIFY coalesce(path_rank, 1) <= 3
