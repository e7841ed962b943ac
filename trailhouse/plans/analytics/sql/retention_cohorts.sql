-- uses: cohort_weeks
SELECT cohort_week, week_offset, cohort_users, count(user_id) AS active_users,
       count(user_id) / cohort_users AS retention
FROM cohort_weeks LEFT JOIN user_weeks USING (cohort_week, week)
GROUP BY cohort_week, week_offset, cohort_users
