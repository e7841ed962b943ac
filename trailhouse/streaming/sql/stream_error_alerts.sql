-- uses: valid_gateway_requests
SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start, count(*) AS requests,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, server_errors / requests AS error_rate
FROM valid_gateway_requests
WHERE http_method = 'POST'
GROUP BY window_start
HAVING server_errors >= 2 AND 5 * server_errors >= requests
