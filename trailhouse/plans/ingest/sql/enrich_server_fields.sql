-- uses: screened_requests
WITH enriched AS (
    SELECT request_id, map_entries(map_concat(fields, MAP {
               'server_event_time': to_json(@iso_text(received_at)), 'ip_address': to_json(source_ip)
           })) AS entries
    FROM screened_requests
    WHERE reason = 'accepted'
)
SELECT request_id, @joined_pairs(entries) AS members FROM enriched
