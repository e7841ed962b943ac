-- uses: requested_rows
SELECT table_name, event_time, user_id, session_id FROM requested_rows WHERE is_requested
