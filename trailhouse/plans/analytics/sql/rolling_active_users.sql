-- uses: calendar
SELECT event_day,
       count(DISTINCT user_id) FILTER (day = event_day) AS daily_users,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar
LEFT JOIN (SELECT DISTINCT user_id, @utc_day(event_time) AS day FROM stored_events)
       ON day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
