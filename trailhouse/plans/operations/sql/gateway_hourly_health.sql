-- uses: valid_gateway_requests
SELECT @utc_hour(received_at) AS hour_start,
       if(resource_path IN ('/track', '/identify'), resource_path, 'other') AS endpoint,
       count(*) AS requests, count(*) FILTER (http_method = 'OPTIONS') AS preflights,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (integration_error_message NOT IN ('', '-')) AS handler_faults,
       coalesce(sum(try_cast(regexp_extract(response_length, '^\d{1,12}$') AS BIGINT)), 0)::BIGINT
           AS response_bytes,
       (client_errors + server_errors) / requests AS error_rate
FROM valid_gateway_requests
GROUP BY hour_start, endpoint
