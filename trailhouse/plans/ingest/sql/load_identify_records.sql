-- uses: decoded_records
SELECT server_event_time AS event_time, data['prev_user_id'] ->> '$' AS prev_user_id,
       data['new_user_id'] ->> '$' AS new_user_id, data['session_id'] ->> '$' AS session_id,
       client_event_time, server_event_time, data['ip_address'] ->> '$' AS ip_address,
       data['host'] ->> '$' AS host, data['path'] ->> '$' AS path, data['referrer'] ->> '$' AS referrer,
       data['user_agent'] ->> '$' AS user_agent
FROM decoded_records
WHERE verdict = 'identify'
