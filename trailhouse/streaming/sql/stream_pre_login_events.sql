-- uses: id_changes
SELECT s.*, e.event_time, e.event_type, e.path
FROM (SELECT DISTINCT session_id, prev_user_id, new_user_id, event_time AS identified_at FROM id_changes) s
JOIN stored_events e
  ON e.session_id = s.session_id AND e.user_id = s.prev_user_id
 AND e.event_time BETWEEN identified_at - INTERVAL 30 MINUTE AND identified_at
WHERE s.session_id <> ''
