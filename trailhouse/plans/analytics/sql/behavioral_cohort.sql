WITH adders AS (
    SELECT user_id, count(DISTINCT product_id) AS products, max(event_time) AS last_added
    FROM stored_events
    WHERE event_type = 'Product Added' AND product_id IS NOT NULL
      AND @utc_day(event_time) > (SELECT max(@utc_day(event_time)) - 28 FROM stored_events)
    GROUP BY user_id
    HAVING products >= 2
)
SELECT user_id, products, last_added, max(event_time) AS last_seen
FROM adders JOIN stored_events USING (user_id)
GROUP BY user_id, products, last_added
HAVING count(*) FILTER (event_type = 'Order Completed' AND event_time >= last_added) = 0
