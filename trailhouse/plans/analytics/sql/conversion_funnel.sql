WITH by_user AS (
    SELECT user_id AS subject, event_type, event_time FROM stored_events
)
SELECT step, event_type, subjects AS users,
       subjects / nullif(lag(subjects) OVER (ORDER BY step), 0) AS share_of_previous, median_seconds
FROM @purchase_runs(by_user)
