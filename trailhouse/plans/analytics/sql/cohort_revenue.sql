-- uses: first_order_rows, cohort_weeks
WITH kept AS (
    SELECT cohort_week, currency, @utc_week(event_time) AS order_week, amount
    FROM first_order_rows JOIN (SELECT DISTINCT user_id, cohort_week FROM user_weeks) USING (user_id)
    WHERE amount IS NOT NULL AND currency IS NOT NULL
)
SELECT cohort_week, currency, week_offset,
       coalesce(sum(amount) FILTER (order_week <= week), 0)::DECIMAL(28, 2) AS cumulative_revenue,
       cohort_users, cumulative_revenue::DOUBLE / cohort_users AS revenue_per_user
FROM cohort_weeks JOIN kept USING (cohort_week)
GROUP BY cohort_week, currency, week_offset, cohort_users
