-- The rows of both tables, and whether the erasure requests cover each.
WITH listed AS (
    SELECT user_id FROM erasure_requests WHERE user_id <> ''
)
SELECT 'events' AS table_name, event_time, user_id, session_id,
       user_id IN (FROM listed) OR EXISTS (
           FROM stored_identifies i
           WHERE i.session_id = e.session_id AND i.prev_user_id = e.user_id AND i.new_user_id IN (FROM listed)
       ) AS is_requested
FROM stored_events e
UNION ALL
SELECT 'identifies', event_time, prev_user_id, session_id,
       prev_user_id IN (FROM listed) OR new_user_id IN (FROM listed)
FROM stored_identifies
