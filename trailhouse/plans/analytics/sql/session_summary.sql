SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'Pageview') AS page_views, count(DISTINCT user_id) AS users,
       first(path ORDER BY event_time, path) FILTER (path IS NOT NULL) AS first_path,
       last(path ORDER BY event_time, path) FILTER (path IS NOT NULL) AS last_path
FROM stored_events
WHERE session_id IS NOT NULL
GROUP BY session_id
