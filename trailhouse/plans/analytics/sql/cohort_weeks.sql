-- uses: calendar, user_weeks
-- Each cohort with its size, once for every week from its own to the last.
SELECT cohort_week, week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_users
FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM user_weeks GROUP BY ALL)
JOIN (SELECT DISTINCT week_start AS week FROM calendar) ON week >= cohort_week
