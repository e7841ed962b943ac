-- uses: calendar, user_weeks
WITH presence AS (
    SELECT week_start, user_id, min(cohort_week) = week_start AS is_new,
           bool_or(week = week_start) AS this_week, bool_or(week < week_start) AS week_before
    FROM (SELECT DISTINCT week_start FROM calendar)
    LEFT JOIN user_weeks ON week BETWEEN week_start - 7 AND week_start
    GROUP BY week_start, user_id
)
SELECT week_start, count(*) FILTER (this_week) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (this_week AND week_before) AS retained_users,
       count(*) FILTER (this_week AND NOT week_before AND NOT is_new) AS revived_users,
       count(*) FILTER (week_before AND NOT this_week) AS lost_users
FROM presence
GROUP BY week_start
