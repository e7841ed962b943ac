WITH shifted AS (
    SELECT *, event_time - INTERVAL 6 HOUR AS clock FROM stored_events
), sign_ins AS (
    SELECT DISTINCT @utc_week(clock) AS week, new_user_id
    FROM (SELECT *, event_time - INTERVAL 6 HOUR AS clock FROM stored_identifies)
)
SELECT timezone('UTC', e.week + INTERVAL 6 HOUR) AS period_start, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT new_user_id) AS signed_in_users
FROM (SELECT *, @utc_week(clock) AS week FROM shifted) e
LEFT JOIN sign_ins s ON e.week = s.week AND user_id = new_user_id
GROUP BY ALL
