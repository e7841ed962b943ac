SELECT event_time, event_type, user_id, session_id, client_event_time, host, path
FROM stored_events
WHERE event_time >= TIMESTAMPTZ '2025-04-07 12:00:00+00' AND event_time < TIMESTAMPTZ '2025-04-10 06:00:00+00'
