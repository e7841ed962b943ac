WITH keyed AS (
    SELECT *, json_merge_patch(
               to_json(stored_events), '{"event_time": null, "server_event_time": null, "ip_address": null}'
           )::VARCHAR AS as_sent
    FROM stored_events
)
SELECT event_time, event_type, user_id, session_id, client_event_time, ip_address, host, path,
       count(*) OVER (PARTITION BY as_sent) AS copies
FROM keyed
QUALIFY row_number() OVER (PARTITION BY as_sent ORDER BY event_time, ip_address NULLS LAST) = 1
