WITH steps AS (
    SELECT session_id, client_event_time, user_id AS new_user_id,
           lag(user_id) OVER (PARTITION BY session_id ORDER BY client_event_time, user_id) AS prev_user_id
    FROM stored_events
    WHERE session_id <> '' AND user_id <> ''
)
SELECT session_id, prev_user_id, new_user_id, count(*) AS switches, min(client_event_time) AS first_switch
FROM steps ANTI JOIN stored_identifies USING (session_id, prev_user_id, new_user_id)
WHERE prev_user_id <> new_user_id
GROUP BY ALL
