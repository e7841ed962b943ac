-- Each request with its parsed body, its key and the reason for the collector's answer.
WITH parsed AS (
    SELECT *, @strict_object(body) AS fields,
           if(route = '/track', 'user_id', 'prev_user_id') AS key_field,
           if(route = '/track', 'event', 'identify') AS record_type,
           CASE WHEN method = 'OPTIONS' THEN 'preflight'
                WHEN method <> 'POST' THEN 'bad_method'
                WHEN route IS NULL OR route NOT IN ('/track', '/identify') THEN 'bad_route' END AS unrouted
    FROM api_requests
), keyed AS (
    SELECT *, fields[key_field] ->> '$' AS partition_key, fields['client_event_time'] ->> '$' AS sent_time
    FROM parsed
)
SELECT *, @iso_time(sent_time) AS client_event_time,
       CASE WHEN unrouted IS NOT NULL THEN unrouted
            WHEN body IS NULL THEN 'no_body'
            WHEN fields IS NULL THEN 'bad_body'
            WHEN NOT map_contains(fields, key_field) THEN 'no_key'
            WHEN json_type(fields[key_field]) = 'VARCHAR' AND partition_key <> '' THEN 'accepted'
            ELSE 'bad_key' END AS reason
FROM keyed
