SELECT e.event_time, e.event_type, e.user_id, e.session_id,
       coalesce(i.new_user_id, e.user_id) AS stitched_user_id, i.event_time AS identified_at
FROM stored_events e
ASOF LEFT JOIN (
    SELECT prev_user_id, event_time, min(new_user_id) AS new_user_id
    FROM stored_identifies
    WHERE new_user_id <> ''
    GROUP BY ALL
) i ON e.user_id = i.prev_user_id AND e.event_time <= i.event_time
