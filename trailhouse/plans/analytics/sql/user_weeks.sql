-- The weeks in which each user was active, beside the first of them.
SELECT DISTINCT user_id, @utc_week(event_time) AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
FROM stored_events
WHERE user_id IS NOT NULL
