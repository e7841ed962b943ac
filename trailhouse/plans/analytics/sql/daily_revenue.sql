-- uses: first_order_rows
SELECT @utc_day(event_time) AS event_day, currency, count(*) AS orders,
       count(*) - count(amount) AS invalid_amounts, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM first_order_rows
GROUP BY event_day, currency
