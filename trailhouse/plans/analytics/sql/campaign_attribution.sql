-- uses: first_order_rows
WITH touches AS (
    SELECT DISTINCT user_id, event_time, campaign FROM stored_events WHERE campaign <> ''
), credited AS (
    SELECT campaign, row_number() OVER (PARTITION BY order_id ORDER BY t.event_time, campaign) AS place,
           count(*) OVER (PARTITION BY order_id) AS touches
    FROM first_order_rows o
    LEFT JOIN touches t
           ON t.user_id = o.user_id AND t.event_time BETWEEN o.event_time - INTERVAL 720 HOUR AND o.event_time
)
SELECT campaign, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touches) AS last_touch,
       sum(1 / touches) AS linear_credit
FROM credited
GROUP BY campaign
