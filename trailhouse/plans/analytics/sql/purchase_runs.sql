-- From a table of events keyed by "subject": every start and end of a run through the purchase steps.
WITH RECURSIVE runs AS (
    SELECT subject, 1 AS step, epoch_us(event_time) AS started, epoch_us(event_time) AS ended
    FROM $1
    WHERE event_type = 'Pageview' AND subject IS NOT NULL
    UNION
    SELECT subject, step + 1, started, epoch_us(event_time)
    FROM runs JOIN $1 USING (subject)
    WHERE event_type = ['Product Added', 'Checkout Started', 'Order Completed'][step]
      AND epoch_us(event_time) > ended AND epoch_us(event_time) - started <= 86400e6
)
SELECT step, event_type, count(subject) AS subjects, median(seconds) AS median_seconds
FROM (VALUES (1, 'Pageview'), (2, 'Product Added'), (3, 'Checkout Started'), (4, 'Order Completed'))
     AS steps (step, event_type)
LEFT JOIN (SELECT subject, step, min(ended - started) / 1e6 AS seconds FROM runs GROUP BY ALL) USING (step)
GROUP BY step, event_type
