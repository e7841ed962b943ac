-- uses: valid_gateway_requests
WITH hours AS (
    SELECT unnest(generate_series(min(@utc_hour(received_at)), max(received_at), INTERVAL 1 HOUR)) AS hour_start
    FROM valid_gateway_requests
), accepted AS (
    SELECT MAP {'/track': 'events', '/identify': 'identifies'}[resource_path] AS table_name,
           @utc_hour(received_at) AS hour_start, count(*) AS calls
    FROM valid_gateway_requests
    WHERE http_method = 'POST' AND status = 200
    GROUP BY ALL
), stored AS (
    SELECT 'events' AS table_name, @utc_hour(event_time) AS hour_start,
           count(*) AS all_rows, count(DISTINCT stored_events) AS distinct_rows
    FROM stored_events
    GROUP BY ALL
    UNION ALL
    SELECT 'identifies', @utc_hour(event_time), count(*), count(DISTINCT stored_identifies)
    FROM stored_identifies
    GROUP BY ALL
)
SELECT table_name, hour_start, coalesce(calls, 0) AS accepted, coalesce(all_rows, 0) AS stored_rows,
       coalesce(all_rows - distinct_rows, 0) AS repeated, coalesce(calls, 0) - coalesce(distinct_rows, 0) AS missing
FROM (SELECT unnest(['events', 'identifies']) AS table_name, hour_start FROM hours)
LEFT JOIN accepted USING (table_name, hour_start)
LEFT JOIN stored USING (table_name, hour_start)
