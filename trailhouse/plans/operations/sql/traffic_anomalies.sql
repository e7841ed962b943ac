-- uses: calendar
WITH hours AS (
    SELECT timezone('UTC', event_day + to_hours(hour)) AS hour_start, hour
    FROM (SELECT event_day, unnest(range(24)) AS hour FROM calendar)
), counts AS (
    SELECT host, hour_start, hour, count(event_time) AS events
    FROM (SELECT *, unnest((SELECT list(DISTINCT host) FROM stored_events WHERE host IS NOT NULL)) AS host FROM hours)
    LEFT JOIN (SELECT host, @utc_hour(event_time) AS hour_start, event_time FROM stored_events)
        USING (host, hour_start)
    GROUP BY ALL
), baselines AS (
    SELECT *, list(events::DOUBLE) OVER (
               PARTITION BY host, hour ORDER BY hour_start ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM counts
    QUALIFY len(baseline) = 14
), scored AS (
    SELECT host, hour_start, events, expected,
           (events - expected)
               / greatest(1, 1.4826 * list_median(list_transform(baseline, lambda n: abs(n - expected)))) AS score
    FROM (SELECT *, list_median(baseline) AS expected FROM baselines)
)
SELECT *, CASE WHEN score > 3 THEN 'surge' WHEN score < -3 THEN 'drop' ELSE 'normal' END AS verdict FROM scored
