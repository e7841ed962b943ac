-- uses: ordered_views
SELECT page, count(*) AS views, count(*) FILTER (place = 1) AS entries,
       count(*) FILTER (next_page IS NULL) AS exits, count(*) FILTER (place = 1 AND next_page IS NULL) AS bounces,
       count(*) FILTER (seconds <= 1800) AS timed_views, avg(seconds) FILTER (seconds <= 1800) AS mean_seconds
FROM (SELECT *, (epoch_us(next_time) - epoch_us(event_time)) / 1e6 AS seconds FROM ordered_views)
GROUP BY page
