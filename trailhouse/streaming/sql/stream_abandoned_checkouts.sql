SELECT session_id, event_time AS started_at, min(user_id) AS user_id
FROM stored_events checkout
WHERE event_type = 'Checkout Started' AND session_id IS NOT NULL
  AND event_time + INTERVAL 60 MINUTE < (SELECT max(event_time) FROM stored_events)
  AND NOT EXISTS (
      FROM stored_events later
      WHERE later.event_type = 'Order Completed' AND later.session_id = checkout.session_id
        AND later.event_time BETWEEN checkout.event_time AND checkout.event_time + INTERVAL 60 MINUTE)
GROUP BY session_id, event_time
