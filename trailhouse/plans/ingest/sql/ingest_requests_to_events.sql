-- uses: screened_requests
WITH stored AS (
    SELECT *, date_trunc('millisecond', received_at) AS event_time, @custom_entries(fields) AS properties
    FROM screened_requests
    WHERE reason = 'accepted' AND route = '/track' AND client_event_time IS NOT NULL
)
SELECT event_time, fields['event_type'] ->> '$' AS event_type, partition_key AS user_id,
       fields['session_id'] ->> '$' AS session_id, client_event_time, event_time AS server_event_time,
       source_ip AS ip_address, fields['host'] ->> '$' AS host, fields['path'] ->> '$' AS path,
       fields['referrer'] ->> '$' AS referrer, fields['user_agent'] ->> '$' AS user_agent,
       @joined_pairs(properties) AS props
FROM stored
