-- Each order as first reported, its currency in upper case and an invalid amount as null.
SELECT order_id, event_time, user_id,
       translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
       CASE WHEN regexp_full_match(amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN amount::DECIMAL(14, 2) END AS amount
FROM stored_events e
WHERE event_type = 'Order Completed' AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, e.amount, e.currency, user_id) = 1
