-- uses: actions
SELECT seq, prev_user_id, new_user_id, session_id, client_event_time, host, path
FROM actions
WHERE action = 'identify'
