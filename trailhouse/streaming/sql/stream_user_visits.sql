WITH paused AS (
    SELECT user_id, event_time, event_type,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM stored_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM paused
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'Pageview') AS page_views
FROM numbered
GROUP BY user_id, visit
