WITH stored AS (
    SELECT *, to_json(stored_events)::MAP(VARCHAR, JSON) AS cells FROM stored_events
)
SELECT event_time, event_type, user_id, session_id, client_event_time, server_event_time,
       ip_address, host, path, referrer, user_agent, @joined_pairs(further_cells) AS props
FROM (SELECT *, @custom_entries(cells) AS further_cells FROM stored)
