-- uses: screened_requests
SELECT @utc_day(received_at) AS event_day, count(*) AS requests,
       count(*) FILTER (reason = 'preflight') AS preflights,
       count(*) FILTER (reason NOT IN ('preflight', 'accepted')) AS refused,
       count(*) FILTER (reason = 'accepted' AND client_event_time IS NULL) AS quarantined,
       count(client_event_time) FILTER (reason = 'accepted' AND route = '/track') AS events,
       count(client_event_time) FILTER (reason = 'accepted' AND route = '/identify') AS identifies
FROM screened_requests
GROUP BY event_day
